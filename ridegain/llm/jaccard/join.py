"""Similarity join entry points: group near duplicates, count links, and deduplicate a corpus.

Each document is represented by the distinct shingles of its full text, after lowercasing A to Z and splitting on
ASCII whitespace. A text shorter than one shingle becomes a single shingle. Null texts and texts with no words have
an empty set and no links. Rows with the same doc_id count as one document; if their texts differ, the text with
the lowest hash is used. Rows with a null doc_id are excluded from matching.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.llm.components import find_connected_components
from ridegain.llm.jaccard.families import (
    FAMILY_FIELDS,
    GROUP_SETS,
    Family,
    build_families,
    label_components,
)
from ridegain.llm.jaccard.index import candidate_pairs, leader_pairs
from ridegain.llm.jaccard.rule import Rule
from ridegain.llm.jaccard.shingles import shingle
from ridegain.llm.keys import filter_by_keys
from ridegain.operators.joins import lookup_join, build_skew_probes
from ridegain.sources.scratch import stage

# Reduces the link matrix between two families to two numeric columns.
Summary = Callable[[Family, Family, np.ndarray], tuple[np.ndarray, np.ndarray]]


def near_duplicates(
    docs: DataFrame, rule: Rule = Rule(), *, group_sets: int = GROUP_SETS
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the minimum connected doc_id), `set_id` and `n_rows` for each doc_id.

    Families are first compared with the leaders of their posting lists. Families linked to the same leader are
    already connected and need no pairwise comparison, so a very large group of near duplicates takes linear work.

    Args:
        group_sets: Approximate maximum number of sets per family. Bounds task memory without affecting the result.
    """
    corpus = shingle(docs, rule)
    return _with_components(
        corpus.documents, build_families(corpus.sets, rule, group_sets), rule
    )


def link_counts(
    docs: DataFrame, rule: Rule = Rule(), *, group_sets: int = GROUP_SETS
) -> DataFrame:
    """Return the `near_duplicates` output plus `n_links`, the number of other documents directly linked to each.

    Every candidate family pair is compared, so the cost for a group of similar but distinct texts is
    quadratic in its number of families.
    """
    corpus = shingle(docs, rule)
    families = build_families(corpus.sets, rule, group_sets)
    pairs = candidate_pairs(families.withColumn("label", F.col("family")), rule)
    same_set = corpus.documents.groupBy("set_id").agg((F.count("*") - 1).alias("links"))
    same_family = families.select(F.inline(F.arrays_zip("set_ids", "inner_links")))
    cross_family = _compare(
        pairs, families, rule, _count_linked_documents, "set_id", "links"
    )
    totals = (
        same_set.union(same_family)
        .union(cross_family)
        .groupBy("set_id")
        .agg(F.sum("links").alias("n_links"))
    )
    components = _with_components(corpus.documents, families, rule)
    with_counts = lookup_join(
        components, totals, "set_id", spread_by="doc_id", probe=corpus.documents
    )
    return with_counts.select(*components.columns, "n_links")


def drop_near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Keep one unmodified row for the minimum doc_id of each group, plus all rows with a null doc_id."""
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates = stage(
        near_duplicates(docs, rule).filter(~is_canonical | (F.col("n_rows") > 1)),
        "duplicates",
    )
    unaffected = filter_by_keys(docs, duplicates.select("doc_id"), "left_anti").select(
        docs["*"]
    )
    repeated_ids = duplicates.filter(is_canonical).select("doc_id")
    if repeated_ids.isEmpty():
        return unaffected
    first_row = F.min_by(F.struct(docs["*"]), F.xxhash64("text")).alias("row")
    return unaffected.union(
        filter_by_keys(docs, repeated_ids, "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def _with_components(
    documents: DataFrame, families: DataFrame, rule: Rule
) -> DataFrame:
    initial_pairs = leader_pairs(families.filter("is_connected"))
    leader_edges = stage(
        _compare(initial_pairs, families, rule, _spanning_forest_edges, "high", "low"),
        "leader-links",
    )
    labels = leader_edges.groupBy(F.col("high").alias("family")).agg(
        F.min("low").alias("label")
    )
    labelled = families.join(labels, "family", "left").withColumn(
        "label", F.coalesce("label", "family")
    )
    remaining_edges = _compare(
        candidate_pairs(labelled, rule),
        families,
        rule,
        _spanning_forest_edges,
        "high",
        "low",
    )
    components = find_connected_components(leader_edges.union(remaining_edges))

    members = families.select(
        F.inline(
            F.arrays_zip(F.col("set_ids").alias("set_id"), F.col("roots").alias("node"))
        )
    )
    roots = members.join(components, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("reached")
    )
    return lookup_join(documents, roots, "set_id", spread_by="doc_id").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("reached", "set_id").alias("component_id"),
        "set_id",
        "n_rows",
    )


def _compare(
    pairs: DataFrame, families: DataFrame, rule: Rule, summarise: Summary, *names: str
) -> DataFrame:
    """Join each pair to its two families and summarise the links between them."""
    pairs = joined = stage(pairs, "family-pairs")
    skew_probes = build_skew_probes(pairs, "left", "right")
    for side, other_side in (("left", "right"), ("right", "left")):
        family_lookup = families.select(
            F.col("family").alias(side),
            F.struct(*FAMILY_FIELDS).alias(f"{side}_family"),
        )
        joined = lookup_join(
            joined,
            family_lookup,
            side,
            "inner",
            spread_by=other_side,
            probe=skew_probes[side],
        )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            family_pairs = zip(
                _unpack_families(batch["left_family"]),
                _unpack_families(batch["right_family"]),
            )
            summaries = [
                summarise(left, right, left.links(right, rule))
                for left, right in family_pairs
            ]
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*summaries)], list(names)
            )

    schema = ", ".join(f"{name} long" for name in names)
    return joined.select("left_family", "right_family").mapInArrow(
        compare_batches, schema
    )


def _unpack_families(structs: pa.StructArray) -> Iterator[Family]:
    return (
        Family(*(row[name].values.to_numpy() for name in FAMILY_FIELDS))
        for row in structs
    )


def _spanning_forest_edges(
    left: Family, right: Family, linked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the links, as edges from each family root to its component's minimum root."""
    roots, nodes = np.unique(
        np.concatenate([left.roots, right.roots]), return_inverse=True
    )
    rows, columns = np.nonzero(linked)
    adjacency = np.zeros((len(roots), len(roots)), bool)
    adjacency[nodes[rows], nodes[len(left.roots) + columns]] = True
    component_ids = label_components(roots, adjacency | adjacency.T)
    return roots[component_ids < roots], component_ids[component_ids < roots]


def _count_linked_documents(
    left: Family, right: Family, linked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of sets with links and each one's count of linked documents in the other family."""
    set_ids = np.concatenate([left.set_ids, right.set_ids])
    counts = np.concatenate([linked @ right.copies, left.copies @ linked])
    return set_ids[counts > 0], counts[counts > 0]
