"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path, and the number of edges never increases. Both steps
are a per-node minimum and a join, so no node's adjacency list is collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` to its `component`, identified by its root (minimum) node."""
    parent_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    ).where(F.col("node") != F.col("parent"))
    while True:
        parent_edges = materialize(parent_edges.distinct())
        if _is_star_forest(parent_edges):
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = _small_star(_large_star(parent_edges))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("lowest")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges.join(_get_min_parents(edges), "node").select(
        node.alias("node"), F.col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "end")
    )
    role_count = F.count_if(F.col("is_parent") == 0) + F.max("is_parent")
    return (
        endpoints.groupBy("end")
        .agg(role_count.alias("roles"))
        .where("roles > 1")
        .isEmpty()
    )
