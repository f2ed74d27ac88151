"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths shrink
geometrically, and every step is an aggregate and a join, so no task holds all of a node's edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least

from offerlens.primitives.joins import join_aggregates
from offerlens.session import checkpoint


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``component``, the minimum node id in its connected component.

    The minimum nodes themselves, and nodes with only self-loops, are omitted from the result.
    """
    oriented_edges = checkpoint(
        edges.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .filter(col("high") != col("low"))
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint(_small_star(_large_star(oriented_edges)))
    return oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_aggregates(edges, min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return (
        join_aggregates(edges, _min_neighbours(edges), "high")
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg((bool_or("is_high") & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
