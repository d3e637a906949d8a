"""Distributed connected components (Kiveris et al., "Connected components in MapReduce and beyond")."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barflow.operators.skew import salted_join_groups, aggregate_salt_mask
from barflow.sources.folders import materialise, create_scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Large-star and small-star steps alternate until every component is a star, which
    takes a logarithmic number of iterations in practice. No step collects a node's neighbours or increases the edge
    count. Joins on high-degree nodes are salted, and each iteration's edges are materialised to the shared folder.
    """
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    edges = non_loop_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    previous_folder = None
    while True:
        folder = create_scratch_folder(edges.sparkSession, "components")
        edges = materialise(edges.distinct(), folder)
        if previous_folder:
            previous_folder.remove()
        if (
            _aggregate_neighbours(edges)
            .filter("smaller > 1 OR smaller = 1 AND larger > 0")
            .isEmpty()
        ):
            return edges
        edges = _small_star(_large_star(edges))
        previous_folder = folder


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (root, neighbour)"
    )
    return symmetric_edges.groupBy("root").agg(
        expr("least(root, min(neighbour)) AS lowest"),
        expr("count_if(neighbour < root) AS smaller"),
        expr("count_if(neighbour > root) AS larger"),
        aggregate_salt_mask("neighbour").alias("salts"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = (
        _aggregate_neighbours(edges)
        .filter("larger > 0")
        .select("root", "lowest", "salts")
    )
    return salted_join_groups(edges, min_neighbours, ["root"], "node").selectExpr(
        "node", "lowest AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), aggregate_salt_mask("root").alias("salts")
    )
    joined = salted_join_groups(edges, min_neighbours, ["node"], "root")
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find and return each node's root, the smallest index in its component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
