"""Connected components, computed over an edge DataFrame or locally within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import skew_aware_join
from staylens.storage import stage, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it. Root nodes are omitted.

    ``edges`` has the columns ``one`` and ``other``, of any orderable type. Edges are undirected; duplicates,
    self-loops and edges with a null endpoint are ignored.

    Each iteration makes a node's smallest neighbour its parent and reconnects every edge to its endpoints' parents,
    halving the depth of every tree, until only star graphs remain. Each iteration starts from a materialised table.
    """
    with temporary_tables(edges.sparkSession) as materialise:
        while True:
            oriented_edges = edges.selectExpr(
                "greatest(one, other) AS high", "least(one, other) AS low"
            )
            distinct_edges = materialise(
                oriented_edges.filter("high != low").distinct()
            )
            parents = materialise(
                distinct_edges.groupBy("high").agg(F.min("low").alias("parent"))
            )
            low_parents = parents.toDF("low", "low_parent")
            with_parents = materialise(
                skew_aware_join(distinct_edges, low_parents, ["low"]).join(
                    parents, "high"
                )
            )
            if with_parents.filter("low != parent OR low_parent IS NOT NULL").isEmpty():
                return stage(distinct_edges.toDF("node", "component"))
            edges = with_parents.selectExpr(
                "if(low = parent, high, parent) AS one",
                "coalesce(low_parent, low) AS other",
            )


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a local union-find forest, where ``roots[node]`` is the smallest node in its component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
