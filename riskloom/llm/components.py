"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import ScratchStorage


def connected_components(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return ``(node, root)`` rows for an edge list, where ``root`` is the component's minimum id. Roots are omitted.

    Adjacency lists are never collected. Each step is a partial aggregation and a plain join, so
    adaptive query execution can split the edges of a high-degree node across tasks.
    """
    edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    edges = edges.filter("high != low")
    for iteration in count():
        edges = scratch.store(f"edges-{iteration}", edges.distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    # Rebalance because Spark only splits a skewed join if neither side inherits its partitioning from an aggregation.
    return (
        edges.groupBy("high")
        .agg(F.min("low"))
        .toDF(node_col, "smallest")
        .hint("rebalance")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_get_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_get_min_neighbours(edges, "high"), "high")
    return joined.selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_leaf) AND count(1) > 1 AS is_tangled")
    )
    return nodes.filter("is_tangled").count() == 0
