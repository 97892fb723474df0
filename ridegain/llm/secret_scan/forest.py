"""A random forest trained with Spark MLlib and evaluated as a column expression.

A column expression can score array elements directly, so candidates don't need to be exploded into separate rows.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODES_SCHEMA = "array<struct<feature: int, threshold: double, below: int, above: int, vote: double>>"
# Matches the node lines in a fitted model's `toDebugString`, which lists each tree in turn, in preorder.
NODE_LINE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<vote>\S+)"
)


@dataclass(frozen=True)
class Forest:
    """Trees flattened into one JSON-serialisable node list (see `NODES_SCHEMA`). Leaves point to themselves."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(cls, examples: DataFrame, n_trees: int, depth: int, seed: int) -> "Forest":
        """Fit a forest on a DataFrame with columns `features` (array of doubles) and `label` (0 or 1)."""
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="0.4", seed=seed
        )
        model = classifier.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        matches = NODE_LINE.finditer(model.toDebugString)
        nodes = []
        return cls(
            nodes, [_parse_subtree(matches, nodes) for _ in range(n_trees)], depth
        )

    def votes(self, features: Column) -> Column:
        """Return the fraction of trees predicting label 1. `features` is read many times, so bind it with `let`."""
        nodes = F.from_json(F.lit(json.dumps(self.nodes)), NODES_SCHEMA)

        def descend(node: Column, _: Column) -> Column:
            is_below = features[node["feature"]] <= node["threshold"]
            return nodes[F.when(is_below, node["below"]).otherwise(node["above"])]

        def add_vote(acc: Column, root: Column) -> Column:
            return (
                acc
                + F.aggregate(
                    F.array_repeat(F.lit(0), self.depth), nodes[root], descend
                )["vote"]
            )

        return F.aggregate(F.lit(self.roots), F.lit(0.0), add_vote) / len(self.roots)


def _parse_subtree(matches: Iterator[re.Match], nodes: list[dict]) -> int:
    match, node_index = next(matches), len(nodes)
    node = {
        "feature": 0,
        "threshold": 0.0,
        "below": node_index,
        "above": node_index,
        "vote": float(match["vote"] or 0),
    }
    nodes.append(node)
    if match["feature"]:
        node.update(feature=int(match["feature"]), threshold=float(match["threshold"]))
        node.update(
            below=_parse_subtree(matches, nodes), above=_parse_subtree(matches, nodes)
        )
    return node_index
