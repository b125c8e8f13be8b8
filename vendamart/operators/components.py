"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
No step increases the edge count or collects a node's neighbours in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.operators.joins import skew_join
from vendamart.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the minimum node ID in it."""
    oriented_edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.selectExpr("other AS node", "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "lowest")
    return skew_join(edges, min_neighbours, "other", "left").selectExpr(
        "node", "coalesce(lowest, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    return (
        skew_join(edges, min_neighbours, "node")
        .selectExpr("if(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    has_extra_edges = F.expr("count(*) > 1 AND any(points)").alias("unsettled")
    return endpoints.groupBy("node").agg(has_extra_edges).filter("unsettled").isEmpty()
