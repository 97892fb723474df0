"""Convert texts to distinct shingle sets, pruning those with too few shared shingles to meet the threshold."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.llm.batches import use_small_batches
from ridegain.llm.jaccard.rule import Rule
from ridegain.llm.keys import filter_by_keys
from ridegain.llm.ragged import (
    find,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_lists,
)
from ridegain.llm.words import WHITESPACE_BYTE_CLASSES, hash_ngrams, hash_words, mix64
from ridegain.operators.joins import lookup_join
from ridegain.session import run_concurrently, get_shuffle_partitions, with_defaults
from ridegain.sources.scratch import stage

POSTINGS_PER_BUCKET = 1_000_000
BUCKETS_PER_PARTITION = 4
# A shingle is hot if its total count over the batches in which it recurs reaches HOT_COUNT. This affects only the
# bucketing of its postings and its sort order, never which links are found.
RECURRING_IN_BATCH = 3
HOT_COUNT = 256
MAX_HOT_SHINGLES = 1_000_000
HOT_SHINGLE_SORT_OFFSET = 1 << 40
# The postings are the join's only large shuffle. Clean up the shuffle files right after use to free disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SKETCH_SCHEMA = "doc_id long, text_key long, size long, digest binary, recurring array<long>, recurrences array<long>"


@dataclass(frozen=True)
class ShingledCorpus:
    """A corpus represented as shingle sets.

    Attributes:
        documents: One row per doc_id with `n_rows`, its set's `size`, and `set_id`, the minimum doc_id with an
            identical set. Each document with no words gets its own `set_id`.
        sets: One row per candidate set with its `set_id`, `size`, number of `copies`, and the `shingles` it
            shares with other sets, rarest first.
    """

    documents: DataFrame
    sets: DataFrame


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
    hashes, counts = hash_ngrams(*hash_words(texts, WHITESPACE_BYTE_CLASSES), words)
    hashes = hashes.view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, offsets))


def shingle(docs: DataFrame, rule: Rule) -> ShingledCorpus:
    """Shingle the texts in two passes: find identical sets and hot shingles, then count shingles in distinct sets."""
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    sketches = stage(
        texts.mapInArrow(
            lambda batches: (_sketch(batch, rule) for batch in batches), SKETCH_SCHEMA
        ),
        "sketches",
    )
    (documents, distinct_sets), hot = run_concurrently(
        spark, lambda: _deduplicate_sets(sketches), lambda: _find_hot_shingles(sketches)
    )

    is_duplicate = F.col("doc_id") != F.col("set_id")
    drop_keys = F.when(is_duplicate, F.col("text_keys")).otherwise(
        F.slice("text_keys", 2, F.size("text_keys"))
    )
    canonical = filter_by_keys(
        texts,
        documents.select("doc_id", F.explode(drop_keys).alias("text_key")),
        "left_anti",
    )

    n_postings = distinct_sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
        math.ceil(n_postings / POSTINGS_PER_BUCKET),
    )
    counter = _ShingleCounter(rule, n_buckets, *hot)
    sets = (
        canonical.mapInArrow(
            counter.deal, "bucket int, shingles array<long>, id_steps array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda postings: counter.shared(postings),
            "set_id long, frequency long, shingle long",
        )
        .repartition("set_id")
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("frequency", "shingle")).alias("shared"))
        .join(distinct_sets.drop("digest"), "set_id")
        .filter(rule.suffices(F.size("shared").cast("long"), F.col("size")))
        .select(
            "set_id",
            "size",
            "copies",
            F.array_distinct(F.sort_array("shared")["shingle"]).alias("shingles"),
        )
    )
    with with_defaults(spark, SHUFFLE_CLEANUP_CONF):
        return ShingledCorpus(documents.drop("text_keys"), stage(sets, "shared-sets"))


def _sketch(batch: pa.RecordBatch, rule: Rule) -> pa.RecordBatch:
    """Compute each set's size and digest. The first row also stores the shingles that recur in the batch's sets."""
    hashes, sizes = shingle_sets(batch["text"], rule.words)
    offsets = lengths_to_offsets(sizes)
    digests = [
        hashlib.sha256(hashes[start:end]).digest()[:16]
        for start, end in zip(offsets, offsets[1:])
    ]
    distinct_rows = list({digest: row for row, digest in enumerate(digests)}.values())
    sorted_hashes = np.sort(
        hashes[concat_ranges(offsets[distinct_rows], sizes[distinct_rows])]
    )
    starts, counts = find_runs(sorted_hashes)
    is_recurring = counts >= RECURRING_IN_BATCH
    list_lengths = np.where(np.arange(len(sizes)) == 0, is_recurring.sum(), 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text_key": batch["text_key"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "recurring": to_lists(sorted_hashes[starts[is_recurring]], list_lengths),
            "recurrences": to_lists(counts[is_recurring], list_lengths),
        }
    )


def _deduplicate_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their set ids, and the distinct sets. Each doc_id uses its lowest `text_key`."""
    per_doc = sketches.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"),
        F.sort_array(F.collect_set("text_key")).alias("text_keys"),
        F.min_by(F.struct("size", "digest"), "text_key").alias("chosen"),
    )
    unique_docs = stage(
        per_doc.select("doc_id", "n_rows", "text_keys", "chosen.*"), "versions"
    )
    by_digest = unique_docs.filter(F.col("size") > 0).groupBy("digest", "size")
    sets = stage(
        by_digest.agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies")),
        "copy-classes",
    )
    documents = lookup_join(
        unique_docs, sets.select("digest", "set_id"), "digest", spread_by="doc_id"
    )
    return (
        stage(
            documents.withColumn("set_id", F.coalesce("set_id", "doc_id")).drop(
                "digest"
            ),
            "documents",
        ),
        sets,
    )


def _find_hot_shingles(sketches: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `MAX_HOT_SHINGLES` hot shingles in ascending order, and their observed recurrence counts."""
    hot = (
        sketches.select(F.inline(F.arrays_zip("recurring", "recurrences")))
        .groupBy("recurring")
        .agg(F.sum("recurrences").alias("total"))
        .filter(F.col("total") >= HOT_COUNT)
        .orderBy(F.desc("total"))
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("recurring")
    )
    return hot["recurring"].to_numpy(), hot["total"].to_numpy()


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles by hash-partitioning their postings into buckets of bounded size.

    Hot shingles need no exact count, so their postings are salted across all buckets. Postings are shuffled as one
    pair of arrays per batch and bucket, with delta-encoded ids that compress to about a byte each.
    """

    rule: Rule
    buckets: int
    hot: np.ndarray
    hot_counts: np.ndarray

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shingle each batch of texts and partition its postings into buckets."""
        for batch in batches:
            ids, rows = np.unique(batch["doc_id"].to_numpy(), return_index=True)
            hashes, sizes = shingle_sets(batch["text"].take(rows), self.rule.words)
            set_ids = np.repeat(ids, sizes)
            salted = np.where(find(self.hot, hashes)[0], hashes + set_ids, hashes)
            buckets = (mix64(salted.view(np.uint64)) % self.buckets).astype(
                np.min_scalar_type(self.buckets)
            )
            order = np.argsort(buckets, kind="stable")
            starts, lengths = find_runs(buckets[order])
            id_deltas = np.diff(set_ids[order], prepend=0)
            id_deltas[starts] = set_ids[order[starts]]
            yield pa.record_batch(
                {
                    "bucket": buckets[order[starts]].astype(np.int32),
                    "shingles": to_lists(hashes[order], lengths),
                    "id_steps": to_lists(id_deltas, lengths),
                }
            )

    def shared(self, postings: pa.Table) -> pa.Table:
        """Return a bucket's postings for shingles that occur in multiple sets, with each shingle's frequency."""
        hashes, lengths = from_lists(postings["shingles"])
        prefix_sums = lengths_to_offsets(from_lists(postings["id_steps"])[0])
        set_ids = prefix_sums[1:] - np.repeat(
            prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
        )
        order = np.argsort(hashes)
        starts, counts = find_runs(hashes[order])
        frequencies = counts.copy()
        is_hot, hot_indices = find(self.hot, hashes[order[starts]])
        frequencies[is_hot] = HOT_SHINGLE_SORT_OFFSET + self.hot_counts[hot_indices]
        is_shared = frequencies > 1
        shared_indices = order[concat_ranges(starts[is_shared], counts[is_shared])]
        frequency = np.repeat(frequencies[is_shared], counts[is_shared])
        return pa.table(
            {
                "set_id": set_ids[shared_indices],
                "frequency": frequency,
                "shingle": hashes[shared_indices],
            }
        )
