"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Label propagation needs as many iterations as the graph's diameter.
These steps shorten every path geometrically and never increase the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake.operators.skew import join_hot_keys
from notelake.scratch import stage


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    min_grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_hot_keys(edges, min_grandparents, ["parent"], "left")
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_hot_keys(edges, _get_min_parents(edges), ["node"])
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in the two-column `pairs` to its `root`, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoint_columns = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("parent"),
    )
    edges = stage(edges.filter(F.col("node") != F.col("parent")).distinct())
    while not _has_converged(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
