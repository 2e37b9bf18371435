"""Connected components of a graph represented as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from rimewatch.partitioning.joins import salted_join
from rimewatch.runtime import ScratchSpace


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``num_nodes`` - 1 of an in-memory graph to their component's smallest node."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def find_component_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to its component's smallest node, given edges to a smaller ``root``.

    In each iteration a node keeps only the edge to its smallest neighbour, reattaches its other
    neighbours to that one, and applies pointer jumping. The edge count never grows, and paths
    shrink geometrically. A large component's root is a hot key only in the pointer-jumping join,
    so that join is salted. The result is stored in ``scratch``.
    """
    node, root, parent, grandparent = map(col, ("node", "root", "lowest", "beyond"))
    edges = scratch.store(edges.distinct().withColumn("changed", lit(True)))
    while not edges.filter("changed").isEmpty():
        parents = edges.groupBy(node).agg(F.min(root).alias("lowest"))
        previous_edges = edges
        grandparents = parents.toDF("lowest", "beyond")
        edges = scratch.store(
            salted_join(edges.join(parents, "node"), grandparents, ["lowest"], "node")
            .select(
                when(root == parent, node).otherwise(root).alias("node"),
                coalesce(grandparent, parent).alias("root"),
                ((root != parent) | grandparent.isNotNull()).alias("changed"),
            )
            .groupBy(node, root)
            .agg(bool_or("changed").alias("changed"))
        )
        scratch.release(previous_edges)
    return edges.drop("changed")
