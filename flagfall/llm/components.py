"""Connected components of a large graph, using alternating large-star and small-star steps."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.frames import staged
from flagfall.storage.scratch import drop_materialized


def compute_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's smallest node."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce edges from a `node` to a smaller `parent` to one edge per node, pointing to its root.

    The root is the smallest node in a component and has no row of its own. The iteration count is
    logarithmic in the component size. Only minima are aggregated, so no task collects a node's
    adjacency list. Each staged edge table is dropped once the next iteration has replaced it.
    """
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = staged(_small_star(_large_star(edges_df)), "links")
        drop_materialized(previous_df)
    return edges_df


def _min_parents(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's children to its smallest parent."""
    joined_df = edges_df.join(_min_parents(edges_df, "parent"), "parent", "left")
    return joined_df.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = edges_df.join(_min_parents(edges_df, "node"), "node")
    return joined_df.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    nodes_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = nodes_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees_df.filter("is_child = 1 AND n > 1").count() == 0
