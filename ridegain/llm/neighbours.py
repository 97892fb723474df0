"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

Vectors are encoded as 64-bit codes using a rotation learned with iterative quantisation (Gong and Lazebnik, 2011).
Each code is split into four substrings, each keying its own hash table. Codes within Hamming radius r differ by at
most r / 4 bits in at least one substring, so probing those buckets finds every such code (Norouzi et al., 2012).
The candidates are then reranked by exact inner product.

The index is partitioned into shards and the queries into blocks, which bounds the rows of each that a task holds
and distributes duplicate vectors across all shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ridegain.llm.batches import make_batch_udf
from ridegain.llm.ragged import from_lists, lengths_to_offsets, concat_ranges
from ridegain.sources.scratch import stage

SUBSTRINGS, SUBSTRING_BITS = 4, 16
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS
ROTATION_STEPS = 30
HITS_SCHEMA = "query_id long, vec_id long, score double, distance int"


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes whose Hamming distance decreases as the inner product increases.

    Indexed vectors are divided by the maximum norm, `scale`, and augmented with one component that brings them to
    unit length. Queries are normalised and padded with a zero, so ranking by angle matches ranking by inner product.
    """

    scale: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, scale: float) -> "Coder":
        """Fit a PCA projection, then learn a rotation that minimises the binary quantisation error."""
        lifted = _lift_to_unit_sphere(sample / scale)
        centre = lifted.sum(axis=0) / max(len(lifted), 1)
        centred = lifted - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        reduced = centred @ axes
        rotation = _orthonormalise(
            np.random.default_rng(0).standard_normal((axes.shape[1], CODE_BITS))
        )
        for _ in range(ROTATION_STEPS):
            rotation = _orthonormalise(reduced.T @ np.sign(reduced @ rotation))
        return cls(scale, centre, axes @ rotation)

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return len(self.centre) - 1

    def of_indexed(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors for storage in the index."""
        signs = (
            _lift_to_unit_sphere(vectors / self.scale) - self.centre
        ) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Encode query vectors for probing the index."""
        return self.of_indexed(
            vectors * self.scale / np.linalg.norm(vectors, axis=1, keepdims=True)
        )


class SubstringTables:
    """Hash tables over one shard's codes, with one table per substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        keys = codes.view(np.uint16).reshape(-1, SUBSTRINGS).T
        self._rows = np.argsort(keys, axis=1, kind="stable")
        self._counts = [np.bincount(key, minlength=1 << SUBSTRING_BITS) for key in keys]
        self._starts = [lengths_to_offsets(counts) for counts in self._counts]
        self._is_filled = [counts > 0 for counts in self._counts]
        weights = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self._flips = np.argsort(weights, kind="stable")
        self._flips_below = lengths_to_offsets(np.bincount(weights))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance `radius` of `code`, in ascending order."""
        is_hit = np.zeros(len(self._codes), bool)
        for table, key in enumerate(np.array([code]).view(np.uint16)):
            substring_radius = (radius - table) // SUBSTRINGS
            buckets = self._flips[: self._flips_below[substring_radius + 1]] ^ key
            buckets = buckets[self._is_filled[table][buckets]]
            is_hit[
                self._rows[table][
                    concat_ranges(
                        self._starts[table][buckets], self._counts[table][buckets]
                    )
                ]
            ] = True
        candidates = np.flatnonzero(is_hit)
        return candidates[np.bitwise_count(self._codes[candidates] ^ code) <= radius]


@dataclass(frozen=True)
class Index:
    """An index of encoded vectors. Both the input vectors and the queries are DataFrames of `vec_id` and `embedding`.

    Rows on either side are ignored if their id is null, or their vector is null, zero, has a null or non-finite
    component, or differs from the most common dimension. Duplicate ids keep the lexicographically smallest vector.
    A query never matches the row with its own id.
    """

    rows: DataFrame
    coder: Coder

    @classmethod
    def build(cls, vectors: DataFrame, max_sample: int = 10_000) -> "Index":
        """Encode all valid rows. The rotation is learned from the `max_sample` rows with the smallest id hashes."""
        valid_df = _filter_valid_vectors(vectors)
        norm = F.sqrt(
            F.aggregate(
                "embedding", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
            )
        )
        dim_stats = valid_df.groupBy(F.size("embedding").alias("length")).agg(
            F.max(norm), F.count("*").alias("rows")
        )
        dimension, scale, _ = dim_stats.orderBy(F.desc("rows"), "length").first() or (
            1,
            1.0,
            0,
        )
        deduped_df = _deduplicate_vectors(valid_df, dimension)
        sample = _sample(deduped_df, max_sample, seed=0).toArrow().sort_by("vec_id")
        coder = Coder.fit(_to_matrix(sample["embedding"], dimension), scale)
        encode = make_batch_udf(
            lambda lists: pa.array(
                coder.of_indexed(_to_matrix(lists, dimension)).view(np.int64)
            ),
            "long",
        )
        return cls(
            stage(deduped_df.withColumn("code", encode("embedding")), "vector-index"),
            coder,
        )

    def search(
        self, queries: DataFrame, k: int, radius: int, *, tile_rows: int = 32_768
    ) -> DataFrame:
        """Return each query's top `k` rows within the Hamming radius as (query_id, rank, vec_id, score, distance).

        Ties are broken by the smaller id. The radius is widened for a query that would get fewer than `k` rows.

        Args:
            tile_rows: Approximate maximum rows per shard and queries per block. Every shard is replicated to every
                block, so blocks are split further only as needed to keep all cores busy.
        """
        queries = stage(self._queries(queries), "vector-queries")
        num_shards = max(1, math.ceil(self.rows.count() / max(tile_rows, 8 * k)))
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        num_blocks = math.ceil(
            max(queries.count() / tile_rows, parallelism / num_shards)
        )

        def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
            tiles = df.withColumn("shard", shard).withColumn("block", block)
            with_tile_id = tiles.withColumn(
                "tile", F.col("shard") * num_blocks + F.col("block")
            )
            return with_tile_id.drop("shard", "block").groupBy("tile")

        shards = group_by_tile(
            self.rows, _hash_bucket(num_shards), _explode_buckets(num_blocks)
        )
        blocks = group_by_tile(
            queries, _explode_buckets(num_shards), _hash_bucket(num_blocks)
        )
        probe = _Probe(self.coder, k, radius, math.ceil(k / num_shards))
        return _top_k_hits(
            shards.cogroup(blocks).applyInArrow(
                lambda shard, block: probe.run(shard, block), HITS_SCHEMA
            ),
            k,
        )

    def radius_for(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.97,
        max_sample: int = 200,
    ) -> int:
        """Return the smallest Hamming radius that reaches `target_recall` on a sample of the queries."""
        distances = (
            self._brute_force(queries, k, max_sample, seed=1)
            .toArrow()["distance"]
            .to_numpy()
        )
        return (
            int(np.quantile(distances, target_recall, method="higher"))
            if len(distances)
            else 0
        )

    def recall_of(
        self, results: DataFrame, queries: DataFrame, k: int, max_sample: int = 200
    ) -> float:
        """Estimate recall@k on a different query sample than `radius_for` uses. Return 1 if no neighbours exist."""
        exact = stage(
            self._brute_force(queries, k, max_sample, seed=2).select(
                "query_id", "vec_id"
            ),
            "neighbours",
        )
        total = exact.count()
        return (
            results.join(F.broadcast(exact), exact.columns, "left_semi").count() / total
            if total
            else 1.0
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_vectors(
            _filter_valid_vectors(queries), self.coder.dimension
        )

    def _brute_force(
        self, queries: DataFrame, k: int, max_sample: int, seed: int
    ) -> DataFrame:
        """Find the exact nearest neighbours of up to `max_sample` queries in one full scan of the index."""
        coder = self.coder
        sample = _sample(self._queries(queries), max_sample, seed).toArrow()
        query_ids = sample["vec_id"].to_numpy()
        query_vecs = _to_matrix(sample["embedding"], coder.dimension)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard = _Shard.of(pa.table(batch), coder.dimension)
                hits = []
                for query_id, code, scores in zip(
                    query_ids,
                    coder.of_queries(query_vecs),
                    query_vecs @ shard.vectors.T,
                ):
                    candidates = np.flatnonzero(shard.ids != query_id)
                    hits.append(
                        shard.best(query_id, code, candidates, scores[candidates], k)
                    )
                yield from _table(hits).to_batches()

        return _top_k_hits(self.rows.mapInArrow(scan_partition, HITS_SCHEMA), k)


@dataclass(frozen=True)
class _Shard:
    """One shard of the index, sorted by ascending id."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimension: int) -> "_Shard":
        table = table.sort_by("vec_id")
        codes = table["code"].to_numpy().view(np.uint64)
        return cls(
            table["vec_id"].to_numpy(), _to_matrix(table["embedding"], dimension), codes
        )

    def best(
        self,
        query_id: int,
        code: np.uint64,
        rows: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple:
        """Return the `HITS_SCHEMA` columns for the top `k` of `rows`, which must be ascending row indices."""
        candidates = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        top_rows = rows[top_k]
        distances = np.bitwise_count(self.codes[top_rows] ^ code)
        return (
            np.full(len(top_rows), query_id),
            self.ids[top_rows],
            scores[top_k],
            distances,
        )


@dataclass(frozen=True)
class _Probe:
    """Searches one shard for a block of queries, widening the radius to find at least `quota` candidates per query."""

    coder: Coder
    k: int
    radius: int
    quota: int

    def run(self, indexed: pa.Table, queries: pa.Table) -> pa.Table:
        if not (len(indexed) and len(queries)):
            return _table([])
        shard = _Shard.of(indexed, self.coder.dimension)
        query_vecs = _to_matrix(queries["embedding"], self.coder.dimension)
        tables, hits = SubstringTables(shard.codes), []
        for query_id, vector, code in zip(
            queries["vec_id"].to_numpy(), query_vecs, self.coder.of_queries(query_vecs)
        ):
            for radius in range(min(self.radius, CODE_BITS), CODE_BITS + 1):
                rows = tables.within(code, radius)
                rows = rows[shard.ids[rows] != query_id]
                if len(rows) >= self.quota:
                    break
            # Unlike a BLAS product, einsum sums every row in the same order, so duplicate vectors get identical scores.
            hits.append(
                shard.best(
                    query_id,
                    code,
                    rows,
                    np.einsum("ij,j->i", shard.vectors[rows], vector),
                    self.k,
                )
            )
        return _table(hits)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_zero = F.forall("embedding", lambda value: value == 0)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite & ~is_zero)


def _deduplicate_vectors(df: DataFrame, dimension: int) -> DataFrame:
    return (
        df.filter(F.size("embedding") == dimension)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` rows by id hash. Ids are selected first to avoid shuffling unsampled vectors."""
    sampled_ids = (
        df.select("vec_id").orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(size)
    )
    return df.join(F.broadcast(sampled_ids), "vec_id", "left_semi")


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "distance"
    ).filter(F.col("rank") <= k)


def _table(hits: list[tuple]) -> pa.Table:
    empty_columns = [
        np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int32)
    ]
    columns = [np.concatenate(column) for column in zip(empty_columns, *hits)]
    return pa.table(columns, ["query_id", "vec_id", "score", "distance"])


def _to_matrix(lists: pa.Array, dimension: int) -> np.ndarray:
    return (
        from_lists(lists)[0].astype(np.float64).reshape(-1, dimension)
        if len(lists)
        else np.zeros((0, dimension))
    )


def _lift_to_unit_sphere(scaled_vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [scaled_vectors, np.sqrt(np.maximum(1 - (scaled_vectors**2).sum(axis=1), 0))]
    )


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal rows."""
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right
