"""Connected components of an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given edges (a, b), return (node, root) for every non-root node. The root is the component's smallest node.

    In each iteration a node takes its smallest neighbour as parent and shortcuts to its grandparent, and its other
    edges move to the parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve, so few iterations are
    needed. The edges of a high-degree node are only processed in a partial aggregation and in joins that Spark splits
    on skew. Every iteration is materialized in the shared scratch directory.
    """
    oriented = edge_list.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(
        oriented.where(F.col("node") != F.col("root"))
        .distinct()
        .withColumn("moved", F.lit(True))
    )
    while not edges.where("moved").isEmpty():
        edges = materialize(_contract_edges(edges))
    return edges.drop("moved")


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
    with_parents = edges.join(parents, "node").join(
        parents.toDF("root", "above"), "root", "left"
    )
    is_parent_edge = F.col("root") == F.col("parent")
    src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
    dst = F.coalesce("above", "root")
    changed = ~is_parent_edge | F.col("above").isNotNull()
    return (
        with_parents.where(src != dst)
        .groupBy(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .agg(F.max(changed).alias("moved"))
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute connected components in memory, returning the root of each node from 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
