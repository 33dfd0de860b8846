"""Distributed connected components for the near-duplicate operators."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from basketindex.skew import join_lookup
from basketindex.sources.workspace import materialize


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's smallest node.

    Connectivity is preserved, and a dense component is emitted as a star instead of all its pairs.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, component_id)`` from edges ``(node, parent)`` with ``parent < node``.

    The component id is its smallest node, which has no output row. Each iteration hooks every
    node to its smallest parent, shortcuts it to its grandparent, and moves its other edges up to
    the parents (Liu and Tarjan, 2019). Path lengths halve, and the loop runs until every
    component is a star. The centre of a large star is a hot key; `join_lookup` handles the skew.
    """
    is_min_parent = col("parent") == col("hook")
    src = when(is_min_parent, col("node")).otherwise(col("hook"))
    dst = coalesce("grandparent", "parent")
    edges, changed = _checkpoint_with_min_parent(
        edges.select("node", "parent", lit(True).alias("changed"))
    )
    while changed:
        grandparents = edges.filter(is_min_parent).selectExpr(
            "node AS parent", "hook AS grandparent"
        )
        updated_edges = join_lookup(
            edges, grandparents, ["parent"], "node", "left"
        ).select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("parent"),
            (~is_min_parent | col("grandparent").isNotNull()).alias("changed"),
        )
        edges, changed = _checkpoint_with_min_parent(
            updated_edges.filter("node != parent")
        )
    return edges.select("node", col("parent").alias("component_id"))


def _checkpoint_with_min_parent(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint distinct edges with each node's smallest parent and report whether any changed."""
    distinct_edges = edges.groupBy("node", "parent").agg(
        bool_or("changed").alias("changed")
    )
    min_parent = F.min("parent").over(Window.partitionBy("node"))
    checkpointed = materialize(distinct_edges.withColumn("hook", min_parent))
    return checkpointed, not checkpointed.filter("changed").isEmpty()
