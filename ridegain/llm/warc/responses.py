"""Parse the HTTP response in a WARC record and decode its transfer encoding, content encoding and charset."""

import codecs
import re
import zlib
from typing import NamedTuple

from ridegain.llm.warc.records import parse_headers

HEAD = re.compile(rb"HTTP/[0-9.]+ +(?P<status>[0-9]{3}).*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\n]*)?\r?\n")
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Per the HTML standard, scan this many bytes for a charset declaration and treat Latin-1 and ASCII as Windows-1252.
SNIFFED_BYTES = 1024
ENCODING_OVERRIDES = {"iso8859-1": "cp1252", "ascii": "cp1252"}
# A body that decompresses to more than this is treated as a decompression bomb.
MAX_DECOMPRESSED_BYTES = 256 << 20


class Response(NamedTuple):
    """A parsed HTTP response. `payload` is the raw body; for non-HTTP data it is the whole block and `status` is None."""

    status: int | None
    headers: list[tuple[str, str]]
    payload: bytes

    def header(self, name: str) -> str:
        """Return a header's first value, or an empty string if it is missing. `name` must be lowercase."""
        return next((value for key, value in self.headers if key.lower() == name), "")


def parse(block: bytes) -> Response:
    """Parse a record's block into HTTP status, headers and payload."""
    head_match = HEAD.match(block)
    if not head_match:
        return Response(None, [], block)
    return Response(
        int(head_match["status"]),
        parse_headers(head_match[0].decode("latin-1")),
        block[head_match.end() :],
    )


def decode_body(response: Response) -> bytes | None:
    """Dechunk and decompress the payload. Return None if the encoding is unsupported or decompression fails."""
    payload = response.payload
    if "chunked" in response.header("transfer-encoding").lower() and CHUNK_SIZE.match(
        payload
    ):
        payload = _decode_chunked(payload)
    content_encoding = response.header("content-encoding").lower()
    if content_encoding in ("", "identity") or not payload:
        return payload
    return (
        _decompress(payload)
        if content_encoding in ("gzip", "x-gzip", "deflate")
        else None
    )


def text(content: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset, in-page charset or UTF-8, in that order. Invalid bytes become U+FFFD."""
    bom_encodings = [
        encoding
        for bom, encoding in BYTE_ORDER_MARKS.items()
        if content.startswith(bom)
    ]
    for encoding in (
        bom_encodings
        or CHARSET.findall(content_type)
        or CHARSET.findall(content[:SNIFFED_BYTES].decode("latin-1"))
    ):
        try:
            return content.decode(
                ENCODING_OVERRIDES.get(codecs.lookup(encoding).name, encoding),
                "replace",
            )
        except (LookupError, ValueError):
            continue
    return content.decode("utf-8", "replace")


def _decode_chunked(payload: bytes) -> bytes:
    chunks, offset = [], 0
    while (size_match := CHUNK_SIZE.match(payload, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = size_match.end() + size
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks)


def _decompress(compressed: bytes) -> bytes | None:
    auto_detect_wbits = 32 + zlib.MAX_WBITS
    raw_deflate_wbits = -zlib.MAX_WBITS
    for wbits in (auto_detect_wbits, raw_deflate_wbits):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(compressed, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        return None if decompressor.unconsumed_tail else content
    return None
