"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count or collects adjacency lists. A path graph converges in about log n steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegain.operators.joins import lookup_join
from ridegain.sources.scratch import stage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` connected to a smaller node, given edges (high, low) with high > low."""
    edges = stage(edges.select("high", "low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges), "edges")), "edges")
    return edges.toDF("node", "component")


def _with_min_neighbour(
    edges: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    """Add a `least` column with the minimum id among the node in `node_col` and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
    return lookup_join(
        edges, min_neighbours, node_col, spread_by=neighbour_col
    ).withColumn("least", F.coalesce("least", node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "low", "high").select(
        "high", F.col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(edges, "high", "low")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0
