"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
steps grows with the logarithm of a component's size, not with its diameter, and the number of
edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.skew import salted_join
from tickwright.sources.scratch import stage


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, ignoring self-loops."""
    oriented_df = stage(
        edges_df.filter(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
    )
    while not _is_star_forest(oriented_df):
        oriented_df = stage(_small_star(stage(_large_star(oriented_df))))
    leaves_df = oriented_df.toDF("node", "component")
    return leaves_df.union(leaves_df.select("component", "component").distinct())


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = salted_join(
        edges_df, min_neighbours_df, ["low"], spread_by=["high"], how="left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = salted_join(
        edges_df, _min_neighbours(edges_df), ["high"], spread_by=["low"]
    )
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    not_converged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
