"""All WARC records in these tests are synthetic, including the corrupted ones."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from ridegain.llm import warc
from ridegain.session import with_defaults
from tests.support import create_df, rows, collect_sorted_tuples

RECORD_SCHEMA = "head string, block binary"
SAMPLE_HTML = """<html lang="fr"><title>Un &amp; deux</title><meta name="author" content="A"><script>x = "<p>"</script>
<p>Café <b>noir</b></p><a href="/suite?a=1&amp;b=2">Suite</a>"""


def sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_record(record_id, block, record_type="response", *extra_headers):
    headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        "WARC-Date: 2026-01-06T00:00:00Z",
        *extra_headers,
    ]
    return "\r\n".join(["WARC/1.0", *headers, f"Content-Length: {len(block)}"]), block


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def serialize_record(head, block):
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def get_derived_records(spark, records):
    derived_df = warc.derive(create_df(spark, RECORD_SCHEMA, records))
    with_headers_df = derived_df.withColumns(
        {
            name: warc.field(f"warc-{name}")
            for name in ("type", "refers-to", "record-id")
        }
    )
    return {
        (row["refers-to"][10:-1], row["type"]): row for row in rows(with_headers_df)
    }


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_write_read_round_trip(spark, tmp_path, compression):
    nested_block = (
        b"before\r\n\r\n" + serialize_record(*make_warc_record("inner", b"x")) * 2
    )
    blocks = [
        b"",
        b"\r\n",
        b"ends\r\n\r\n",
        bytes(range(256)) * 20_000,
        nested_block,
        b"WARC/1.0\r\n",
        b"last\n",
    ]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    warc.write(
        create_df(spark, RECORD_SCHEMA, [*records, (None, b"x")]).coalesce(2),
        str(tmp_path / "out"),
        compression,
    )
    assert collect_sorted_tuples(warc.read(spark, str(tmp_path / "out"))) == [
        (*record, None) for record in records
    ]


@pytest.mark.parametrize("split_bytes", [97, 400, 1_500])
def test_reads_complete_records_across_input_splits(spark, tmp_path, split_bytes):
    nested_block = (
        b"before\r\n"
        + serialize_record(*make_warc_record("inner", b"x" * 50)) * 6
        + b"WARC/1.x is prose\n" * 9
        + b"\xff after"
    )
    valid_records = [
        make_warc_record(record_id, block)
        for record_id, block in enumerate(
            [b"first", nested_block, b"", b"y" * 500, nested_block]
        )
    ]
    head, block = make_warc_record("cut", b"x" * 300)
    content = b"".join(
        serialize_record(*record)
        for record in [*valid_records[:3], (head, block[:9]), *valid_records[3:]]
    )
    files = {
        "a.warc": content,
        "b.warc": b"\r\n" * 20 + content,
        "c.warc.gz": gzip.compress(content),
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    with with_defaults(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        assert spark.read.text(str(tmp_path / "a.warc")).rdd.getNumPartitions() > 1
        actual = collect_sorted_tuples(warc.read(spark, str(tmp_path)))
    expected = [
        *((*record, None) for record in valid_records),
        (head, block[:9], "wrong length"),
    ]
    assert actual == [record for record in expected for _ in files]


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [
        make_warc_record("a", b""),
        make_warc_record("huge", b"x" * (17 << 20)),
        make_warc_record("b", bytes(range(256))),
    ]
    warc.write(
        create_df(spark, RECORD_SCHEMA, records).coalesce(1), str(tmp_path / "out")
    )
    (part_file,) = (tmp_path / "out").glob("part-*.warc.gz")
    members, remaining = [], part_file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [
        serialize_record(*record) for record in records
    ]
    assert collect_sorted_tuples(
        warc.read(spark, str(part_file)), "head", "problem"
    ) == sorted((head, None) for head, _ in records)


def test_flags_corrupt_records_and_reads_valid_ones(spark, tmp_path):
    valid_records = [make_warc_record(record_id, b"content") for record_id in "abc"]
    head, block = make_warc_record("cut", b"x" * 150)
    members = [
        b"junk\r\n",
        serialize_record(*valid_records[0]),
        serialize_record(head, block[:9]),
        serialize_record(*valid_records[1]),
        serialize_record(*valid_records[2]),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    actual = collect_sorted_tuples(warc.read(spark, str(tmp_path)), "problem", "head")
    assert actual == [
        *((None, record[0]) for record in valid_records),
        ("not a record", ""),
        ("wrong length", head),
    ]


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    body = SAMPLE_HTML.encode("latin-1")
    block = make_http_response(
        body, "Content-Type: text/html; charset=ISO-8859-1", "X-Twice: 1", "X-Twice: 2"
    )
    digest_headers = [
        f"WARC-Block-Digest: {sha1_digest(block)}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}",
    ]
    source_record = make_warc_record(
        "a",
        block,
        "response",
        *digest_headers,
        "WARC-Target-URI: http://a.invalid/",
        "Crawl: one\r\n two",
    )
    derived = get_derived_records(
        spark, [source_record, make_warc_record("b", b"GET / HTTP/1.1", "request")]
    )
    assert derived.keys() == {("a", "metadata"), ("a", "conversion")}
    for row in derived.values():
        expected_headers = [
            "WARC-Target-URI: http://a.invalid/",
            "Crawl: one two",
            f"WARC-Block-Digest: {sha1_digest(row['block'])}",
        ]
        assert {*expected_headers, f"Content-Length: {len(row['block'])}"} <= set(
            row["head"].split("\r\n")
        )
        assert row["problem"] is None

    assert derived["a", "conversion"]["block"].decode() == "Café noir\nSuite"
    metadata = json.loads(derived["a", "metadata"]["block"])
    assert metadata["conversion_id"] == derived["a", "conversion"]["record-id"]
    assert metadata["digests"]["block"] == {
        "declared": sha1_digest(block),
        "computed": sha1_digest(block),
    }
    assert metadata["http_headers"][1:] == [["X-Twice", "1"], ["X-Twice", "2"]]
    assert ["WARC-Record-ID", "<urn:test:a>"] in metadata["warc_headers"]
    assert metadata["html"] == {
        "title": "Un & deux",
        "language": "fr",
        "metas": [{"name": "author", "content": "A"}],
        "links": [{"element": "a", "url": "/suite?a=1&b=2"}],
    }


def test_handles_http_encodings_and_edge_case_responses(spark):
    gzipped_body = gzip.compress(b"<p>packed</p>")
    chunked_body = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped_body[:5],
        len(gzipped_body) - 5,
        gzipped_body[5:],
    )
    records = [
        make_warc_record(
            "packed",
            make_http_response(
                chunked_body, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
            ),
        ),
        make_warc_record(
            "plain",
            make_http_response(
                b"a <b>\xff", "Content-Type: text/plain; charset=nonsense"
            ),
        ),
        make_warc_record(
            "long", make_http_response(b"<p>a" * 100_000, "Content-Type: text/html")
        ),
        make_warc_record(
            "image", make_http_response(b"\x89PNG", "Content-Type: image/png")
        ),
        make_warc_record(
            "broken", make_http_response(b"\xff not packed", "Content-Encoding: gzip")
        ),
        make_warc_record(
            "altered",
            make_http_response(b"<p>x"),
            "response",
            f"WARC-Payload-Digest: {sha1_digest(b'<p>y')}",
        ),
        (make_warc_record("null", b"")[0], None),
        (None, b"x"),
    ]
    derived = get_derived_records(spark, records)
    assert {
        record_id: row["block"].decode()
        for (record_id, record_type), row in derived.items()
        if record_type == "conversion"
    } == {
        "packed": "packed",
        "plain": "a <b>�",
        "long": "\n".join("a" * 100_000),
        "altered": "x",
    }
    assert {
        record_id: row["problem"]
        for (record_id, record_type), row in derived.items()
        if record_type == "metadata"
    } == {
        **dict.fromkeys(["packed", "plain", "long", "image", "null"]),
        "broken": "unreadable content encoding",
        "altered": "wrong payload digest",
    }


def test_handles_duplicate_records_and_empty_input(spark, tmp_path):
    record_without_id = ("WARC/1.1\r\nwarc-type: Response", make_http_response(b"<p>x"))
    duplicates_df = create_df(spark, RECORD_SCHEMA, [record_without_id] * 2).selectExpr(
        "*", "1 AS value"
    )
    derived = collect_sorted_tuples(warc.derive(duplicates_df))
    assert len(derived) == 4 and len(set(derived)) == 2
    warc.write(duplicates_df.limit(0), str(tmp_path / "out"))
    assert warc.derive(warc.read(spark, str(tmp_path / "out"))).collect() == []
