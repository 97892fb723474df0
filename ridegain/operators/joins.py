"""Union and join helpers, with handling for data skew caused by hot keys or null keys."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegain.session import get_broadcast_threshold, get_shuffle_partitions

SKEW_SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows are too rare to estimate reliably or to overload a task.
MIN_SAMPLED_ROWS = 10
MIN_SALTS_FOR_ALL_ROWS = 128
SALT = "_salt"
# Bloom filter size in 64-bit words. Gives a false positive rate of about 5% at ten million keys.
FILTER_WORDS = 2**20
FILTER_BITS_PER_KEY = 4

# Returns a mapping from each hot key's hash to its share of the rows.
SkewProbe = Callable[[], dict[int, float]]


class BloomSplit(NamedTuple):
    """Rows split by a Bloom filter into possible matches and definite non-matches."""

    possible: DataFrame
    absent: DataFrame


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str,
    probe: DataFrame | SkewProbe | None = None,
) -> DataFrame:
    """Join rows to a lookup with at most one row per key, handling skew. The result matches a regular join.

    The lookup is broadcast if its sources fit the session's broadcast threshold. Otherwise it is shuffled, and each
    hot key is salted in proportion to its share of the rows. Only lookup rows for hot keys are replicated; on a
    cluster, the total number of copies is less than four times the partition count.

    Args:
        how: 'left', 'inner' or 'left_semi'.
        spread_by: A column or expression of `rows` that varies within a key. The salt is its hash rather than
            a random number, so partitioning is deterministic across task retries.
        probe: Used to detect hot keys when `rows` is streaming or expensive to recompute. Either a DataFrame
            with the same key columns and skew, or a probe from `build_skew_probes`.
    """
    if how not in ("left", "inner", "left_semi"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), join_keys, how)

    key_hash = _key_hash(rows, join_keys)
    hot_key_shares = (
        probe()
        if callable(probe)
        else _hot_shares(rows if probe is None else probe, [key_hash])[0]
    )
    if not hot_key_shares:
        return rows.join(lookup, join_keys, how)

    num_salts = _salts(
        key_hash, hot_key_shares, get_shuffle_partitions(rows.sparkSession)
    )
    salted_lookup = lookup.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        rows.withColumn(SALT, F.pmod(F.hash(spread_by), num_salts))
        .join(salted_lookup, [*join_keys, SALT], how)
        .drop(SALT)
    )


def split_by_bloom_filter(rows: DataFrame, keys: DataFrame) -> BloomSplit:
    """Split `rows` without shuffling them, using a Bloom filter built from `keys`. Null is treated as a regular key.

    Only the filter is broadcast, and its size is bounded. More keys cause more false positives, never false negatives.
    Follow this with an inner or outer join: Spark would push a semi or anti join below the filter.
    """
    key_hash = _key_hash(rows, keys.columns)
    # The hash's low bits select the word, and each group of six high bits selects a bit position within it.
    word_index = F.pmod("_hash", F.lit(FILTER_WORDS))
    bit_positions = (
        f"int(shiftright(_hash, {58 - 6 * i}) & 63)" for i in range(FILTER_BITS_PER_KEY)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = (
        keys.withColumn("_hash", key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    joined = rows.withColumn("_hash", key_hash).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return BloomSplit(
        *(
            joined.filter(condition).drop("_hash", "_word", "_bits")
            for condition in (might_match, ~might_match)
        )
    )


def among(rows: DataFrame, keys: DataFrame, *, spread_by: Column | str) -> DataFrame:
    """Filter to rows whose key is in `keys`, which must be distinct. Few non-matching rows are shuffled."""
    candidates = (
        rows if fits_broadcast(keys) else split_by_bloom_filter(rows, keys).possible
    )
    return lookup_join(candidates, keys, keys.columns, "inner", spread_by=spread_by)


def mostly_among(
    rows: DataFrame,
    keys: DataFrame,
    *,
    spread_by: Column | str,
    probe: SkewProbe | None = None,
) -> DataFrame:
    """Filter like `among`, optimised for when most rows match. Shuffles few matches, but reads `rows` three times."""
    if fits_broadcast(keys):
        return among(rows, keys, spread_by=spread_by)
    candidates, matched = split_by_bloom_filter(
        rows,
        rows.select(*keys.columns).distinct().join(keys, keys.columns, "left_anti"),
    )
    return matched.unionByName(
        lookup_join(
            candidates, keys, keys.columns, "inner", spread_by=spread_by, probe=probe
        )
    )


def salt_with_input_split(column: str) -> Column:
    """Build a `spread_by` for rows read directly from a scan, using the input split to also spread exact duplicates."""
    return F.hash(column, F.spark_partition_id())


def build_skew_probes(table: DataFrame, *columns: str) -> dict[str, SkewProbe]:
    """Build a skew probe for each key column. The probes share a single scan, run lazily on first use."""
    get_shares = cache(
        lambda: dict(
            zip(
                columns, _hot_shares(table, list(map(F.xxhash64, columns))), strict=True
            )
        )
    )
    return {column: lambda column=column: get_shares()[column] for column in columns}


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup's source tables together fit the broadcast threshold, or False if any size is unknown.

    A lookup only filters, aggregates or matches source rows, so this upper bound holds where an estimate might not.
    """
    leaves = lookup._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return total_bytes <= get_broadcast_threshold(lookup.sparkSession)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _hot_shares(rows: DataFrame, hashes: Sequence[Column]) -> list[dict[int, float]]:
    """Estimate each hot key's share of the rows from a sample, for each hash expression.

    A key is hot if it would fill over half an average partition, so there are fewer than two per partition.
    Sampling only affects partitioning, never the join result.
    """
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    sampled = rows.sample(SKEW_SAMPLE_FRACTION, seed=0).select(
        F.posexplode(F.array(*hashes)).alias("key", "value")
    )
    counts = sampled.groupingSets([["key"], ["key", "value"]], "key", "value").count()
    top_counts = (
        counts.filter(F.col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .take(len(hashes) * (max_hot_keys + 1))
    )
    sample_size = max((count for _, _, count in top_counts), default=0)
    shares: list[dict[int, float]] = [{} for _ in hashes]
    for hash_index, hash_value, count in top_counts:
        if hash_value is not None and count * max_hot_keys > sample_size:
            shares[hash_index][hash_value] = count / sample_size
    return shares


def _salts(
    key_hash: Column, hot_key_shares: dict[int, float], num_partitions: int
) -> Column:
    """Return the number of salts for each key. Counts are powers of two, so only a few set lookups are needed."""
    hashes_by_salt_count = defaultdict(list)
    for hash_value, share in hot_key_shares.items():
        hashes_by_salt_count[
            2
            ** math.ceil(
                math.log2(share * max(2 * num_partitions, MIN_SALTS_FOR_ALL_ROWS))
            )
        ].append(hash_value)
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        ),
        F.lit(1),
    )
