"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The edge count never
grows, and no iteration collects a node's neighbours: each needs only their minimum and a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.frames import skew_join_aggregate, checkpoint_and_release_shuffle


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join_aggregate(
        edges, _get_min_parents(edges).toDF("parent", "lowest"), "parent", "left"
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join_aggregate(edges, _get_min_parents(edges), "node")
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` to its `component` root, the smallest node reachable from it."""
    edges = checkpoint_and_release_shuffle(
        pairs.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("parent"),
        )
        .filter("node != parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_release_shuffle(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
