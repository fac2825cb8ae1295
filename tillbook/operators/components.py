"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and even a path of length n converges in about log2(n) iterations.
An edge is a row ``(node, neighbour)`` with ``neighbour < node``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import prepare_for_skew_join
from tillbook.sources.scratch import IterationCheckpoint


def link_by_shared_value(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build edges from each ``node`` to the minimum node with the same values in ``key_cols``.

    The edge count is linear rather than quadratic in the number of nodes that share a key.
    """
    shared_keys = (
        df.groupBy(*key_cols)
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    edges = df.join(prepare_for_skew_join(shared_keys), list(key_cols)).filter(
        "node != neighbour"
    )
    return edges.select("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with the minimum node of its ``component``."""
    checkpoint = IterationCheckpoint(edges.sparkSession)
    edges = checkpoint.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.store(_small_star(_large_star(edges)))
    roots = edges.select("neighbour").distinct().select("neighbour", "neighbour")
    return edges.union(roots).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbour = F.min("neighbour").alias("lowest")
    return edges.groupBy("node").agg(min_neighbour, F.count("*").alias("edges"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _min_neighbours(_symmetrize_edges(edges))
        .filter("lowest < node AND edges > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).selectExpr("node AS neighbour", "lowest")
    joined = edges.join(prepare_for_skew_join(min_neighbours), "neighbour", "left")
    return joined.selectExpr("node", "coalesce(lowest, neighbour) AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(prepare_for_skew_join(_min_neighbours(edges)), "node")
    return joined.selectExpr(
        "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    ).distinct()
