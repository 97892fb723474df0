"""Read and write WARC files as DataFrames of records.

Each record is a row with `head` (the version line and headers exactly as stored), `block` (the content) and
`problem` (an error description, if any). I/O uses Spark's text data source, so files are streamed rather than
loaded whole, and can be on any file system, uncompressed or gzipped.
"""

import gzip
import re
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegain.llm.batches import make_row_udf, use_small_batches
from ridegain.sources.files import Location

RECORD_SCHEMA = "head string, block binary, problem string"
ARROW_RECORD_SCHEMA = pa.schema(
    [("head", pa.string()), ("block", pa.binary()), ("problem", pa.string())]
)
SPLIT_KEYS = ["file", "split"]
MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})", re.IGNORECASE)
HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
BATCH_BYTES = 2 << 20
# Limit the lookahead so that an invalid Content-Length cannot make a task buffer the rest of its file.
MAX_LOOKAHEAD_BYTES = 128 << 20
SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
GZIP_LEVEL = 6
PARALLEL_RENAMES = 32


class Record(NamedTuple):
    """A single WARC record, matching `RECORD_SCHEMA`."""

    head: str
    block: bytes
    problem: str | None = None


def field(name: str) -> Column:
    """Extract a header's first value from `head` by case-insensitive name, or null if missing or empty."""
    value = F.regexp_extract(
        "head", rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*(?:\r\n[ \t][^\r\n]*)*+)", 1
    )
    return F.nullif(
        F.trim(F.regexp_replace(value, HEADER_FOLD.pattern, " ")), F.lit("")
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from a file, directory or glob. Malformed records are kept and flagged in `problem`.

    Files are divided into fragments at lines starting with the WARC version prefix, and a block containing such a
    line is reassembled using its Content-Length. Spark splits large uncompressed files across tasks, so an extra
    scan finds the splits that such a block spans. Only those splits are shuffled into a single task, and the
    result is independent of split boundaries. Gzipped files are never split.
    """
    use_small_batches(spark)
    fragments = spark.read.text(path, lineSep=f"\n{MAGIC.decode()}").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary"),
    )
    is_gzipped = F.col("file").endswith(".gz")
    uncompressed = fragments.filter(~is_gzipped)
    # Small enough to broadcast: at most one row per split. A broadcast join also preserves fragment order.
    linked_splits = F.broadcast(_find_linked_splits(uncompressed))
    unshuffled = fragments.filter(is_gzipped).unionByName(
        uncompressed.join(linked_splits, SPLIT_KEYS, "left_anti")
    )
    shuffled = (
        uncompressed.withColumn("place", F.monotonically_increasing_id())
        .join(linked_splits, SPLIT_KEYS)
        .repartition("file", "first_split")
        .sortWithinPartitions(*SPLIT_KEYS, "place")
        .select("file", "first_split", "value")
    )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_arrow_batches(
            record
            for _, group in _iter_splits(batches)
            for record in _assemble_records(group)
        )

    return unshuffled.mapInArrow(assemble_partition, RECORD_SCHEMA).union(
        shuffled.mapInArrow(assemble_partition, RECORD_SCHEMA)
    )


def write(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to a new directory.

    Rows without a `head` are skipped, and a null `block` is treated as empty. With "gzip", each record is a
    separate gzip member, as the standard recommends, so indexers and replay tools can seek to any record. Files get
    their final suffix only after Spark commits them, so a directory that still contains `.txt` files is incomplete.

    Raises:
        ValueError: If the compression is neither "gzip" nor "none".
    """
    if compression not in SUFFIXES:
        raise ValueError(
            f"compression must be one of {list(SUFFIXES)}, not {compression!r}"
        )
    record = F.concat(
        F.col("head").cast("binary"), F.lit(BLANK_LINE), F.coalesce("block", F.lit(b""))
    )
    line, line_sep = (
        (make_row_udf(_encode_gzip_member, "binary")(record), b"\0")
        if compression == "gzip"
        else (record, BLANK_LINE)
    )
    records.filter(F.col("head") != "").select(line.cast("string")).write.text(
        path, "none", lineSep=line_sep.decode()
    )

    output_dir = Location(records.sparkSession, path)
    stems = [
        name.removesuffix(".txt")
        for name in output_dir.names()
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(
            pool.map(
                lambda stem: (output_dir / f"{stem}.txt").rename(
                    stem + SUFFIXES[compression]
                ),
                stems,
            )
        )


def parse_headers(head: str) -> list[tuple[str, str]]:
    """Parse WARC or HTTP headers into ordered (name, value) pairs, skipping the first line and joining folded lines."""
    parts = (line.partition(":") for line in HEADER_FOLD.sub(" ", head).split("\n")[1:])
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over the rows of Arrow batches as tuples."""
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def to_arrow_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of approximately `BATCH_BYTES`."""
    buffer, size = [], 0
    for record in records:
        buffer.append(record)
        size += len(record.head) + len(record.block)
        if size >= BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), ARROW_RECORD_SCHEMA)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), ARROW_RECORD_SCHEMA)


def _encode_gzip_member(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the final zero byte that the text sink adds as its line separator.

    That byte is the most significant byte of the uncompressed size (ISIZE). It is nonzero for records of 16 MiB or
    more, in which case an empty member is appended.
    """
    member = gzip.compress(record + BLANK_LINE, GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[bytes]]]:
    """Yield each split's (file, start offset) and fragments, restoring the delimiters that the reader stripped."""
    for (file, start), rows in groupby(iter_rows(batches), key=itemgetter(0, 1)):
        yield (file, start), (
            (MAGIC if start or index else b"") + row[2] + b"\n"
            for index, row in enumerate(rows)
        )


def _find_linked_splits(fragments: DataFrame) -> DataFrame:
    """Find splits linked by a Content-Length that crosses a boundary, each with the `first_split` of its group.

    No earlier Content-Length extends into a group's first split, so its first fragment never continues a record.
    """

    def compute_split_extents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, start), split_fragments in _iter_splits(batches):
            size = max_end_offset = 0
            for fragment in split_fragments:
                _, body, length = _parse_fragment(fragment)
                size += len(fragment)
                if length is not None and length <= MAX_LOOKAHEAD_BYTES:
                    max_end_offset = max(max_end_offset, size - len(body) + length)
            yield pa.RecordBatch.from_pylist(
                [{"file": file, "split": start, "size": size, "reach": max_end_offset}]
            )

    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first = F.coalesce(
        F.max(F.col("offset") + F.col("reach")).over(preceding_window), F.lit(-1)
    ) < F.col("offset")
    return (
        fragments.mapInArrow(
            compute_split_extents, "file string, split long, size long, reach long"
        )
        .withColumn("offset", F.sum("size").over(file_window) - F.col("size"))
        .withColumn("is_first", is_first)
        .withColumn(
            "first_split",
            F.max(F.when(F.col("is_first"), F.col("split"))).over(file_window),
        )
        .withColumn(
            "n_splits", F.count("*").over(Window.partitionBy("file", "first_split"))
        )
        .filter(F.col("n_splits") > 1)
        .select(*SPLIT_KEYS, "first_split")
    )


def _parse_fragment(fragment: bytes) -> tuple[bytes, bytes, int | None]:
    """Return a fragment's header, body and Content-Length. The length is None if missing or not in a WARC header."""
    head, _, body = fragment.partition(BLANK_LINE)
    length_match = CONTENT_LENGTH.search(head)
    return (
        head,
        body,
        int(length_match[1]) if length_match and head.startswith(MAGIC) else None,
    )


def _assemble_records(fragments: Iterator[bytes]) -> Iterator[Record]:
    """Reassemble records from consecutive fragments of a file."""
    lookahead: deque[bytes] = deque()
    while (
        fragment := lookahead.popleft() if lookahead else next(fragments, None)
    ) is not None:
        head, body, length = _parse_fragment(fragment)
        if length is None:
            if fragment.strip():
                yield Record("", fragment, "not a record")
            continue
        parts, size = [body], len(body)
        while size <= length <= MAX_LOOKAHEAD_BYTES and (
            next_fragment := lookahead.popleft() if lookahead else next(fragments, None)
        ):
            parts.append(next_fragment)
            size += len(next_fragment)
        content = b"".join(parts)
        if size > length and not content[length:].strip(b"\r\n"):
            yield Record(head.decode(errors="replace"), content[:length])
        else:
            lookahead.extendleft(reversed(parts[1:]))
            yield Record(
                head.decode(errors="replace"), body.rstrip(b"\r\n"), "wrong length"
            )
