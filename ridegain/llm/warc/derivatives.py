"""Derive metadata and plain-text conversion records from WARC response records."""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.llm import markup
from ridegain.llm.batches import use_small_batches
from ridegain.llm.warc import responses
from ridegain.llm.warc.records import (
    RECORD_SCHEMA,
    Record,
    to_arrow_batches,
    field,
    parse_headers,
    iter_rows,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")
DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "base": "href",
    "img": "src",
    "form": "action",
}
# Headers specific to the response record or its capture. All other headers are copied to the derived records.
OWN_FIELDS = frozenset(
    "warc-type warc-record-id warc-refers-to warc-concurrent-to warc-warcinfo-id warc-ip-address warc-block-digest "
    "warc-payload-digest warc-identified-payload-type warc-segment-number content-type content-length".split()
)


def derive(records: DataFrame) -> DataFrame:
    """Build a `metadata` record for each response, plus a `conversion` record if its content is text.

    Both reference the response in WARC-Refers-To, copy its URI, date and custom headers, and include a digest of
    their own block. The metadata is JSON containing all WARC and HTTP headers in order, the declared and computed
    digests, the page's title, meta tags and links, and the ID of the conversion record, which holds the visible text.

    IDs are deterministic, so task retries and duplicate responses produce identical records. A response without an
    ID is assigned one based on its content. Errors such as a digest mismatch are reported in `problem` and do not
    fail the job. Rows with a null `head` are skipped, and a null `block` is treated as empty.
    """
    use_small_batches(records.sparkSession)
    problem = (
        F.col("problem") if "problem" in records.columns else F.lit(None).cast("string")
    )
    response_records = records.filter(F.lower(field("WARC-Type")) == "response")

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_arrow_batches(
            derived
            for row in iter_rows(batches)
            for derived in _derive_records(Record(*row))
        )

    sources = response_records.select(
        "head", F.coalesce("block", F.lit(b"")), problem
    ).toDF(*Record._fields)
    return sources.mapInArrow(derive_partition, RECORD_SCHEMA)


def _derive_records(source: Record) -> Iterator[Record]:
    headers = parse_headers(source.head)
    headers_by_name = {name.lower(): value for name, value in reversed(headers)}
    response = responses.parse(source.block)
    problems = [source.problem] if source.problem else []
    digests = {}
    for part, content in (("block", source.block), ("payload", response.payload)):
        declared = headers_by_name.get(f"warc-{part}-digest")
        computed = _compute_digest(content)
        digests[part] = {"declared": declared, "computed": computed}
        if declared and declared != computed and _is_digest_mismatch(declared, content):
            problems.append(f"wrong {part} digest")

    content_type = (
        response.header("content-type")
        if response.status
        else headers_by_name.get("content-type", "")
    )
    body = responses.decode_body(response)
    if body is None:
        problems.append("unreadable content encoding")
    text, html_metadata = _extract_content(body, content_type)

    source_id = headers_by_name.get("warc-record-id") or _make_record_id(
        source.head, digests["block"]["computed"]
    )
    metadata = {
        "warc_headers": headers,
        "http_status": response.status,
        "http_headers": response.headers,
        "payload_length": len(response.payload),
        "digests": digests,
        "html": html_metadata,
        "conversion_id": (
            None if text is None else _make_record_id(source_id, "conversion")
        ),
        "problems": problems,
    }
    inherited_headers = [
        f"{name}: {value}" for name, value in headers if name.lower() not in OWN_FIELDS
    ]

    def build_record(record_type: str, media_type: str, content: str) -> Record:
        block = content.encode(errors="replace")
        header_lines = [
            "WARC/1.1",
            f"WARC-Type: {record_type}",
            f"WARC-Record-ID: {_make_record_id(source_id, record_type)}",
            f"WARC-Refers-To: {source_id}",
            *inherited_headers,
            f"WARC-Block-Digest: {_compute_digest(block)}",
            f"Content-Type: {media_type}",
            f"Content-Length: {len(block)}",
        ]
        return Record("\r\n".join(header_lines), block, "; ".join(problems) or None)

    yield build_record("metadata", "application/json", json.dumps(metadata))
    if text is not None:
        yield build_record("conversion", "text/plain; charset=utf-8", text)


def _extract_content(
    body: bytes | None, content_type: str
) -> tuple[str | None, dict | None]:
    """Return the body's plain text and HTML metadata, each None if not applicable."""
    media_type = content_type.partition(";")[0].strip().lower()
    if body is None:
        return None, None
    if media_type in HTML_TYPES or (not media_type and body.lstrip().startswith(b"<")):
        return _parse_html(responses.text(body, content_type))
    return (
        responses.text(body, content_type) if media_type == "text/plain" else None
    ), None


def _parse_html(html: str) -> tuple[str, dict]:
    blocks: list[list[str]] = [[]]
    metadata: dict = {"title": None, "language": None, "metas": [], "links": []}
    for token_type, tag, data in markup.tokens(html):
        if token_type == markup.TEXT:
            blocks[-1].append(markup.decode_entities(data))
        elif token_type == markup.RAW:
            if tag == "title" and metadata["title"] is None:
                metadata["title"] = markup.as_line([markup.decode_entities(data)])
        elif blocks[-1] and tag not in markup.INLINE_ELEMENTS:
            blocks.append([])
        if token_type == markup.OPEN and data:
            _collect_tag_metadata(tag, data, metadata)
    return "\n".join(filter(None, map(markup.as_line, blocks))), metadata


def _collect_tag_metadata(tag: str, raw_attributes: str, metadata: dict) -> None:
    if tag in LINK_ATTRIBUTES:
        if url := markup.attributes(raw_attributes).get(LINK_ATTRIBUTES[tag]):
            metadata["links"].append({"element": tag, "url": url})
    elif tag == "meta":
        metadata["metas"].append(markup.attributes(raw_attributes))
    elif tag == "html":
        metadata["language"] = markup.attributes(raw_attributes).get("lang")


def _make_record_id(*parts: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '#'.join(parts)).urn}>"


def _compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _is_digest_mismatch(declared: str, content: bytes) -> bool:
    """Return True if a hex or Base32 digest does not match the content. Unknown algorithms return False."""
    algorithm, _, value = declared.lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value != digest.hex() and value.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
