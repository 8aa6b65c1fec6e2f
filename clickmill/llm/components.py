"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.frames import HOT_KEY_BYTES, with_looked_up
from clickmill.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component`` (the minimum connected node), omitting the minimum nodes themselves.

    ``edges`` has two columns of the same type. Self-loops, duplicates and edges with a null endpoint are
    ignored. Neighbours are reduced by partial aggregation, so the edges of a high-degree node are never
    shuffled to a single partition. The number of iterations grows logarithmically with component size.
    """
    src, dst = edges.columns
    oriented = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    current_edges = materialize(oriented.filter("high != low").distinct())
    while True:
        adjacency = current_edges.union(current_edges.select("low", "high")).toDF(
            "node", "neighbour"
        )
        nodes = materialize(
            adjacency.groupBy("node").agg(
                F.least(F.min("neighbour"), "node").alias("lowest"),
                F.count("*").alias("neighbours"),
            )
        )
        if nodes.filter("lowest < node AND neighbours > 1").isEmpty():
            return current_edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        current_edges = _small_star(_large_star(current_edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = with_looked_up(
        edges,
        nodes.withColumnRenamed("node", "low"),
        "low",
        "neighbours",
        HOT_KEY_BYTES,
    )
    return materialize(joined.select("high", F.col("lowest").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    parents = materialize(
        edges.groupBy("high").agg(
            F.min("low").alias("parent"), F.count("*").alias("neighbours")
        )
    )
    non_parent_edges = with_looked_up(
        edges, parents, "high", "neighbours", HOT_KEY_BYTES
    ).filter("low != parent")
    new_edges = parents.select("high", "parent").union(
        non_parent_edges.select("low", "parent")
    )
    return materialize(new_edges.toDF("high", "low").distinct())
