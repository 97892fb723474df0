"""Families: clusters of similar sets whose overlaps are computed incrementally from a pivot set.

As binary vectors, each member is its family's pivot plus a sparse signed difference. For R = P + a and S = Q + b,

    R . S  =  P . Q  +  P . b  +  a . Q  +  a . b

so two families are compared by intersecting their pivots once and adjusting the result for the differences.
Families are bounded in member and shingle count; larger groups of near duplicates are split into several.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridegain.llm.jaccard.rule import Rule
from ridegain.llm.ragged import (
    find,
    from_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from ridegain.operators.joins import lookup_join
from ridegain.sources.scratch import stage

GROUP_SETS = 512
GROUP_SHINGLES = 500_000
COLUMNS_PER_BATCH = 4_096


@dataclass(frozen=True)
class Family:
    """A cluster of sets stored as differences from a pivot set.

    Attributes:
        set_ids, sizes, copies: One value per member, sorted by set id.
        roots: For each member, the minimum set id in its connected component within the family.
        pivot: The pivot's shingles in ascending order.
        differences, difference_counts: Each member's symmetric difference with the pivot, and its size.
    """

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    roots: np.ndarray
    pivot: np.ndarray
    differences: np.ndarray
    difference_counts: np.ndarray

    def take(self, mask: np.ndarray) -> "Family":
        """Return a family with only the members selected by a boolean mask."""
        return Family(
            *(
                values[mask]
                for values in (self.set_ids, self.sizes, self.copies, self.roots)
            ),
            self.pivot,
            self.differences[np.repeat(mask, self.difference_counts)],
            self.difference_counts[mask],
        )

    def links(self, other: "Family", rule: Rule) -> np.ndarray:
        """Return a boolean matrix of links between the members of both families, excluding self-links."""
        pivot_overlap = np.count_nonzero(find(self.pivot, other.pivot)[0])
        base_overlaps = pivot_overlap + other._gains_on(self.pivot)
        overlaps = (
            base_overlaps
            + self._gains_on(other.pivot)[:, None]
            + self._difference_products(other)
        )
        return rule.links(overlaps, self.sizes[:, None], other.sizes) & (
            self.set_ids[:, None] != other.set_ids
        )

    def _signs(self) -> np.ndarray:
        return np.where(find(self.pivot, self.differences)[0], -1, 1)

    def _gains_on(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted `shingles`, minus the pivot's overlap with them."""
        deltas = self._signs() * find(shingles, self.differences)[0]
        return np.bincount(
            lengths_to_parent_indices(self.difference_counts), deltas, len(self.set_ids)
        ).astype(np.int64)

    def _difference_products(self, other: "Family") -> np.ndarray:
        if other is self:
            shingles, counts = np.unique(self.differences, return_counts=True)
            common = shingles[counts > 1]
        else:
            common = np.intersect1d(self.differences, other.differences)
        products = np.zeros((len(self.set_ids), len(other.set_ids)), np.int64)
        if len(common):
            for left, right in zip(
                self._difference_columns(common), other._difference_columns(common)
            ):
                products += (left @ right.T).astype(np.int64)
        return products

    def _difference_columns(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the members' signed differences over the sorted `shingles` as dense matrices, batched by column."""
        found, columns = find(shingles, self.differences)
        rows = lengths_to_parent_indices(self.difference_counts)[found]
        signs = self._signs()[found]
        for start in range(0, len(shingles), COLUMNS_PER_BATCH):
            matrix = np.zeros(
                (len(self.set_ids), min(COLUMNS_PER_BATCH, len(shingles) - start)),
                np.float32,
            )
            in_batch = (start <= columns) & (columns < start + COLUMNS_PER_BATCH)
            matrix[rows[in_batch], columns[in_batch] - start] = signs[in_batch]
            yield matrix


FAMILY_FIELDS = [field.name for field in fields(Family)]
LIST_COLUMNS = [
    *FAMILY_FIELDS,
    "inner_links",
    "prefix_shingles",
    "prefix_sizes",
    "prefix_positions",
]
FAMILY_SCHEMA = pa.schema(
    [
        ("family", pa.int64()),
        ("is_connected", pa.bool_()),
        *((name, pa.list_(pa.int64())) for name in LIST_COLUMNS),
    ]
)


def build_families(
    sets: DataFrame, rule: Rule, group_sets: int = GROUP_SETS
) -> DataFrame:
    """Assign each set to one family and self-join each family. Return a staged DataFrame with `FAMILY_SCHEMA`.

    Sets are grouped by the minimum hash of their more frequent shingles, which near duplicates usually share.
    Oversized groups are split by id. Separating similar sets costs a family comparison later but never loses a link.

    A family's id is its minimum set id. `inner_links` counts each member's linked documents within the family.
    """
    length = F.size("shingles")
    frequent_half = F.slice("shingles", F.floor(length / 2).cast("int") + 1, length)
    keyed = sets.withColumn("key", F.array_min(frequent_half))
    load_factor = F.greatest(F.count("*") / group_sets, F.sum(length) / GROUP_SHINGLES)
    splits = stage(
        keyed.groupBy("key")
        .agg(F.ceil(load_factor).alias("parts"))
        .where(F.col("parts") > 1),
        "splits",
    )
    grouped = (
        lookup_join(keyed, splits, "key", spread_by="set_id")
        .withColumn("part", F.pmod(F.xxhash64("set_id"), F.coalesce("parts", F.lit(1))))
        .groupBy("key", "part")
    )

    def build_family_table(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_build_family_rows(group.sort_by("set_id"), rule)), FAMILY_SCHEMA
        )

    return stage(
        grouped.applyInArrow(build_family_table, from_arrow_schema(FAMILY_SCHEMA)),
        "families",
    )


def label_components(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Label each id with its connected component's minimum id, given sorted ids and a symmetric adjacency matrix."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        seed = unvisited.argmax()
        frontier = np.array([seed])
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[seed], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _build_family_rows(group: pa.Table, rule: Rule) -> Iterator[dict]:
    """For each cluster, yield one family for its largest connected component and one for any remaining members."""
    set_ids, sizes, copies = (
        group[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    shingles, lengths = from_lists(group["shingles"])
    starts = lengths_to_offsets(lengths)
    for members in _iter_clusters(shingles, lengths):
        hashes = shingles[concat_ranges(starts[members], lengths[members])]
        counts = lengths[members]
        ids = set_ids[members]
        pivot = np.sort(hashes[: counts[0]])
        family = Family(
            ids,
            sizes[members],
            copies[members],
            ids,
            pivot,
            *_diff_against_pivot(pivot, hashes, counts),
        )
        adjacency = family.links(family, rule)
        family = replace(family, roots=label_components(ids, adjacency))
        inner_links = adjacency @ family.copies
        roots, root_counts = np.unique(family.roots, return_counts=True)
        in_largest_component = family.roots == roots[root_counts.argmax()]
        for mask in filter(np.any, (in_largest_component, ~in_largest_component)):
            subfamily = family.take(mask)
            yield {
                "family": subfamily.set_ids[0],
                "is_connected": (subfamily.roots == subfamily.roots[0]).all(),
                **vars(subfamily),
                "inner_links": inner_links[mask],
                **_compute_prefixes(
                    hashes[np.repeat(mask, counts)], counts[mask], subfamily.sizes, rule
                ),
            }


def _iter_clusters(shingles: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield greedy clusters: the first unassigned set and those overlapping it by more than half of the larger set."""
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    starts = lengths_to_offsets(lengths)
    unassigned = np.ones(len(lengths), bool)
    while unassigned.any():
        seed = unassigned.argmax()
        in_seed = np.zeros(len(vocabulary), np.int32)
        in_seed[codes[starts[seed] : starts[seed + 1]]] = 1
        overlaps = np.add.reduceat(in_seed[codes], starts[:-1])
        members = np.flatnonzero(
            unassigned & (2 * overlaps > np.maximum(lengths, lengths[seed]))
        )
        unassigned[members] = False
        yield members


def _diff_against_pivot(
    pivot: np.ndarray, shingles: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    set_indices = lengths_to_parent_indices(lengths)
    in_pivot, pivot_indices = find(pivot, shingles)
    is_missing = np.ones((len(lengths), len(pivot)), bool)
    is_missing[set_indices[in_pivot], pivot_indices] = False
    missing_set_indices, missing_pivot_indices = np.nonzero(is_missing)
    set_indices = np.concatenate([set_indices[~in_pivot], missing_set_indices])
    differences = np.concatenate([shingles[~in_pivot], pivot[missing_pivot_indices]])
    return differences[np.argsort(set_indices, kind="stable")], np.bincount(
        set_indices, minlength=len(lengths)
    )


def _compute_prefixes(
    shingles: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, rule: Rule
) -> dict[str, np.ndarray]:
    """Return the shingles that could be a link's first common shingle, with their earliest position per set size.

    Positions are zero-based within the full set, where shingles unique to that set sort first.
    """
    remaining = concat_ranges(lengths, lengths, step=-1)
    sizes = np.repeat(sizes, lengths)
    in_prefix = rule.suffices(remaining, sizes)
    entries = np.stack(
        [shingles[in_prefix], sizes[in_prefix], (sizes - remaining)[in_prefix]]
    )
    entries = entries[:, np.lexsort(entries[::-1])]
    is_first = np.ones(entries.shape[1], bool)
    is_first[1:] = (entries[:2, 1:] != entries[:2, :-1]).any(axis=0)
    return dict(
        zip(
            ("prefix_shingles", "prefix_sizes", "prefix_positions"),
            entries[:, is_first],
        )
    )
