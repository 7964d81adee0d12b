"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, a chain
of n nodes takes about log n iterations, and a node's neighbours are never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.llm.support.frames import materialize, with_summary


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, `root`. Edges are (node, other) of any sortable type."""
    edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    while True:
        edges = materialize(edges.filter("node != other").distinct(), "component-edges")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    is_leaf = F.bool_or(F.col("other") < F.col("node")).alias("leaf")
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("n"), is_leaf)
    )
    return nodes.filter("leaf AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    edges_with_min = with_summary(
        _symmetrize_edges(edges), "node", "other", F.min("other").alias("least")
    )
    return edges_with_min.filter("other > node").select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    edges_with_min = with_summary(edges, "node", "other", F.min("other").alias("least"))
    relinked_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return edges_with_min.select(
        relinked_node.alias("node"), F.col("least").alias("other")
    )
