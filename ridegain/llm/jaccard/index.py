"""Inverted index over family prefixes, probed with block skipping.

Two sets can link only if their first common shingle occurs early enough in both for the shingles from there on to
meet the threshold. Each posting list is therefore split into blocks by set size and sorted by position. For a given
probe, a block's set size determines the last position that can still match: blocks that start after it are skipped
entirely, and the others are read only up to that position.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegain.llm.jaccard.rule import Rule

BLOCK_ENTRIES = 256


def candidate_pairs(families: DataFrame, rule: Rule) -> DataFrame:
    """Return the family pairs (left < right) that may contain a link, excluding pairs with the same `label`."""
    prefixes = _explode_prefixes(families, "label")
    size = F.col("size")
    remaining = F.col("size") - F.col("position")
    max_match_size = F.floor((100 + rule.percent) * remaining / rule.percent) - size
    probes = prefixes.groupBy(
        "shingle", F.col("family").alias("prober"), F.col("label").alias("prober_label")
    ).agg(
        F.min(size).alias("smallest"),
        F.max(F.least(size, max_match_size)).alias("largest_partner"),
    )
    # Probes only look for sets of equal or smaller size, so index only the prefix needed for an equal-size match.
    blocks = _build_posting_blocks(prefixes.filter(rule.links(remaining, size, size)))

    def can_match(position: Column) -> Column:
        return rule.links(size - position, size, F.greatest("smallest", size))

    labels_differ = F.col("label") != F.col("prober_label")
    matched_blocks = probes.join(blocks, "shingle").filter(
        labels_differ
        & (size <= F.col("largest_partner"))
        & can_match(F.col("first_position"))
    )
    candidates = F.slice(
        "families", 1, _count_leading_matches(F.col("positions"), can_match)
    )
    return _normalise_pairs(
        matched_blocks.select("prober", F.explode(candidates).alias("family")),
        "prober",
        "family",
    )


def leader_pairs(families: DataFrame) -> DataFrame:
    """Pair each family with the leader (minimum id) of each of its posting lists, to connect large groups cheaply."""
    prefixes = _explode_prefixes(families).select("shingle", "family")
    list_bounds = prefixes.groupBy("shingle").agg(
        F.min("family").alias("leader"), F.max("family").alias("last")
    )
    with_leaders = prefixes.join(
        list_bounds.filter(F.col("leader") < F.col("last")), "shingle"
    )
    return _normalise_pairs(
        with_leaders.filter(F.col("leader") < F.col("family")), "leader", "family"
    )


def _explode_prefixes(families: DataFrame, *extra_cols: str) -> DataFrame:
    columns = (
        F.col(f"prefix_{name}s").alias(name) for name in ("shingle", "size", "position")
    )
    return families.select("family", *extra_cols, F.inline(F.arrays_zip(*columns)))


def _build_posting_blocks(postings: DataFrame) -> DataFrame:
    keys = ["shingle", "size", "label"]
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("position", "family")
    )
    return (
        postings.withColumn("block", F.floor((row_number - 1) / BLOCK_ENTRIES))
        .groupBy(*keys, "block")
        .agg(
            F.min("position").alias("first_position"),
            F.sort_array(F.collect_list(F.struct("position", "family"))).alias(
                "entries"
            ),
        )
        .withColumns(
            {
                "positions": F.col("entries.position"),
                "families": F.col("entries.family"),
            }
        )
        .drop("block", "entries")
    )


def _count_leading_matches(
    positions: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading sorted `positions` that satisfy a monotonic (true, then false) predicate by binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            predicate(F.get(positions, count + stride - 1)), count + stride
        ).otherwise(count)

    strides = [1 << bit for bit in reversed(range(BLOCK_ENTRIES.bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _normalise_pairs(pairs: DataFrame, col_a: str, col_b: str) -> DataFrame:
    return pairs.select(
        F.least(col_a, col_b).alias("left"), F.greatest(col_a, col_b).alias("right")
    ).distinct()
