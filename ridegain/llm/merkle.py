"""Fingerprint documents with Merkle trees of sections, paragraphs and sentences.

A paragraph is a line plus its trailing line breaks, so the leaves cover the text exactly and two roots match only
if the texts do. A section ends at a blank line, or after a paragraph whose digest marks a boundary. With this
content-defined chunking, boundaries do not depend on position, so an insertion leaves other sections unchanged.
Sentence-level leaves localise edits in texts that are one long paragraph. A stored tree is enough to diff a text
against a later version.
"""

import re
from collections import Counter
from collections.abc import Iterable
from hashlib import sha256
from itertools import accumulate, chain, pairwise

from pyspark.sql import Column, DataFrame

from ridegain.llm.batches import make_row_udf

PARAGRAPH = re.compile(r"[^\n]+(?:\n[\r\n]*)?|\n[\r\n]*")
SENTENCE = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
BLANK_LINES = ("\n\n", "\n\r\n")
MEAN_PARAGRAPHS_PER_SECTION = 8
DIGEST_BYTES = 16

# Each level stores its nodes' concatenated digests and their sizes: the child count, or code point count for a leaf.
TREE_SCHEMA = (
    "struct<root: string, levels: array<struct<digests: binary, sizes: array<int>>>>"
)
SPANS_SCHEMA = "array<struct<start: long, end: long>>"
DIFF_SCHEMA = (
    f"struct<likeness: double, removed: {SPANS_SCHEMA}, added: {SPANS_SCHEMA}>"
)


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree (`TREE_SCHEMA`): a hex root and top-down levels. Null is treated as empty text."""
    return make_row_udf(_build_tree, TREE_SCHEMA, once=True)(text)


def diff_trees(old_tree: Column | str, new_tree: Column | str) -> Column:
    """Diff two trees, traversing only the branches that differ. Return null if either is null.

    `removed` and `added` are the end-exclusive code point spans of sentences found only in the old or only in the
    new text. Moved sentences are not edits, and duplicates are matched one to one. `likeness` is the fraction of
    both texts outside those spans: 1 for identical texts, including empty ones, and 0 if they share no sentence.
    """
    return make_row_udf(_compare, DIFF_SCHEMA)(old_tree, new_tree)


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add or replace the columns `tree` (the Merkle tree of the full `text`) and `fingerprint` (its root hash).

    Null and empty texts both get the root of an empty tree. Duplicate rows are kept; empty input gives empty output.
    """
    with_trees = docs.withColumn("tree", merkle_tree("text"))
    return with_trees.withColumn("fingerprint", with_trees["tree"]["root"])


def _hash_parents(children: list[bytes], sizes: list[int]) -> list[bytes]:
    """Hash each group of children. Separate node and leaf prefixes stop text from colliding with a digest list."""
    groups = (
        children[start:end] for start, end in pairwise(accumulate(sizes, initial=0))
    )
    return [
        sha256(b"node" + b"".join(group)).digest()[:DIGEST_BYTES] for group in groups
    ]


def _build_tree(text: str | None) -> dict:
    sentences = list(map(SENTENCE.findall, PARAGRAPH.findall(text or "")))
    leaves = [
        sha256(b"leaf" + sentence.encode()).digest()[:DIGEST_BYTES]
        for sentence in chain(*sentences)
    ]
    paragraph_sizes = list(map(len, sentences))
    paragraphs = _hash_parents(leaves, paragraph_sizes)
    section_ends = [
        index
        for index, (digest, group) in enumerate(zip(paragraphs, sentences), start=1)
        if digest[0] % MEAN_PARAGRAPHS_PER_SECTION == 0
        or group[-1].endswith(BLANK_LINES)
        or index == len(paragraphs)
    ]
    section_sizes = [end - start for start, end in pairwise([0, *section_ends])]
    sections = _hash_parents(paragraphs, section_sizes)
    levels = [
        (sections, section_sizes),
        (paragraphs, paragraph_sizes),
        (leaves, list(map(len, chain(*sentences)))),
    ]
    return {
        "root": _hash_parents(sections, [len(sections)])[0].hex(),
        "levels": [
            {"digests": b"".join(digests), "sizes": sizes} for digests, sizes in levels
        ],
    }


def _compare(old: dict | None, new: dict | None) -> dict | None:
    """Diff two trees level by level. After the leaf level, the unmatched ranges are code point spans."""
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    removed, added = ([range(len(tree["levels"][0]["sizes"]))] for tree in (old, new))
    for old_level, new_level in zip(old["levels"], new["levels"]):
        old_nodes = _get_node_digests(old_level, removed)
        new_nodes = _get_node_digests(new_level, added)
        removed = _get_child_ranges(
            old_level, _find_unmatched_nodes(old_nodes, Counter(new_nodes.values()))
        )
        added = _get_child_ranges(
            new_level, _find_unmatched_nodes(new_nodes, Counter(old_nodes.values()))
        )
    total_length = sum(old["levels"][-1]["sizes"]) + sum(new["levels"][-1]["sizes"])
    return {
        "likeness": 1 - sum(map(len, removed + added)) / total_length,
        "removed": [{"start": span.start, "end": span.stop} for span in removed],
        "added": [{"start": span.start, "end": span.stop} for span in added],
    }


def _get_node_digests(level: dict, node_ranges: list[range]) -> dict[int, bytes]:
    digests = level["digests"]
    return {
        index: digests[index * DIGEST_BYTES : (index + 1) * DIGEST_BYTES]
        for index in chain(*node_ranges)
    }


def _find_unmatched_nodes(nodes: dict[int, bytes], digest_counts: Counter) -> list[int]:
    """Return the indices of nodes with no matching digest. Each match decrements `digest_counts`."""
    unmatched = []
    for index, digest in nodes.items():
        if digest_counts.get(digest):
            digest_counts[digest] -= 1
        else:
            unmatched.append(index)
    return unmatched


def _get_child_ranges(level: dict, node_indices: Iterable[int]) -> list[range]:
    """Return the nodes' child ranges, merging adjacent ones. `node_indices` must be in ascending order."""
    offsets = list(accumulate(level["sizes"], initial=0))
    bounds = []
    for index in node_indices:
        if bounds and bounds[-1] == offsets[index]:
            bounds[-1] = offsets[index + 1]
        else:
            bounds += offsets[index : index + 2]
    return list(map(range, bounds[::2], bounds[1::2]))
