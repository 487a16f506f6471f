"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a pre-aggregated minimum followed by a join, so no task collects all neighbours of a
high-degree node. The number of steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for the edges (a, b), where component is the minimum reachable id.

    The root (minimum id) of each component is omitted from the result.
    """
    ordered = links.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialise(ordered.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return materialise(
        edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    source = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(source.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).count() == 0
