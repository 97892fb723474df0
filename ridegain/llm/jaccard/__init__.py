"""Exact Jaccard similarity self-join on word shingle sets, using set relations to skip comparisons.

Implements Wang et al. (2017), "Leveraging set relations in exact set similarity join":

1. `shingles`: deduplicate identical sets and sort shingles by ascending corpus frequency. A shingle unique to one
   set cannot be in any intersection, so sets with too many unique shingles are pruned.
2. `families`: cluster similar sets around a pivot and store them as differences from it. Their overlaps are
   derived from the pivot's.
3. `index`: build an inverted index on each set's rarest shingles. Posting lists are split into blocks by set size
   and sorted by position. Probes skip whole blocks, or block tails, in which no match can start.
4. `join`: compare the candidate family pairs and return a spanning forest or counts, never the matching pairs.

The only approximation is that shingles are compared by their 64-bit hashes.
"""

from ridegain.llm.jaccard.join import drop_near_duplicates, link_counts, near_duplicates
from ridegain.llm.jaccard.rule import Rule

__all__ = ["Rule", "drop_near_duplicates", "link_counts", "near_duplicates"]
