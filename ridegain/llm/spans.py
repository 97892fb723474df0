"""Find and mask text spans with built-in Spark functions.

All functions operate on arrays within a row, so no shuffle is needed. Cost is close to linear in the text length,
regardless of the number of spans. Offsets are zero-based code point indices, and end offsets are exclusive.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
CHUNK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it for use in `body`. Otherwise Spark recomputes it on every lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def build_keyword_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex that matches any of the words when not adjacent to another letter."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match is a struct of `start`, `end`, `value`, and up to `CONTEXT_CHARS` characters of context `before` and
    `after` it. The context may overlap other matches. Null text yields an empty array.
    """

    def build_matches(values: Column, gaps: Column, chunks: Column) -> Column:
        def get_context(start: Column, length: Column) -> Column:
            chunk = F.coalesce(
                F.get(chunks, (start / CHUNK_CHARS).cast("int")), F.lit("")
            )
            return F.substr(chunk, start % CHUNK_CHARS + 1, length)

        def build_match(end: Column, index: Column) -> Column:
            start = end - F.length(values[index])
            before_length = F.least(start, F.lit(CONTEXT_CHARS))
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                get_context(start - before_length, before_length).alias("before"),
                get_context(end, F.lit(CONTEXT_CHARS)).alias("after"),
            )

        end_deltas = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(end_deltas, lambda left, right: left + right), build_match
        )

    def build_matches_or_empty(values: Column) -> Column:
        text_chunks = split_into_chunks(text, overlap=CONTEXT_CHARS)
        matches = let(
            F.split(text, pattern),
            lambda gaps: let(
                text_chunks, lambda chunks: build_matches(values, gaps, chunks)
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array of non-negative integers in log n stride-doubling passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda x, index: combine(
                x, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
        )

    return let(numbers.cast("array<int>"), scan)


def split_into_chunks(text: Column, overlap: int = 0) -> Column:
    """Split text into chunks of `CHUNK_CHARS` characters, each extended by `overlap` characters from the next.

    Spark has to scan a string from the start to reach an offset, and an array of single characters costs about 60
    bytes per character. Chunks also allow indexed access, while using little more memory than the text itself.
    """
    return F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{1,{CHUNK_CHARS + overlap}}})).{{1,{CHUNK_CHARS}}}"), 1
    )


def mask_spans(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """Replace each span with its mask. Spans must be sorted by `start`; overlapping spans share the first one's mask."""

    def build_masked_text(
        bound_spans: Column, chunks: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                (offset / CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            joined_chunks = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.substr(joined_chunks, start % CHUNK_CHARS + 1, end - start)

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask(span)),
            )

        suffix = slice_text(F.array_max(max_ends), F.size(chunks) * CHUNK_CHARS)
        return F.concat(
            F.array_join(F.transform(bound_spans, build_segment), ""), suffix
        )

    def apply_masks(bound_spans: Column) -> Column:
        max_ends = prefix_scan(bound_spans["end"], F.greatest)
        masked = let(
            split_into_chunks(text),
            lambda chunks: let(
                max_ends, lambda ends: build_masked_text(bound_spans, chunks, ends)
            ),
        )
        return F.when(F.size(bound_spans) > 0, masked).otherwise(text)

    return let(spans, apply_masks)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    items = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(items, ",")
