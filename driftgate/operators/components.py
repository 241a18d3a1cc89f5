"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of edges never grows, and a path of n nodes converges in about log2(n) iterations.
Adjacency lists are never collected: each node's minimum neighbour is aggregated and joined back.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from driftgate.operators.frames import aggregate
from driftgate.operators.skew import lookup, salted_lookup
from driftgate.session import reset_size_estimate, checkpoint_and_clean_shuffle


def connected_components(edges: DataFrame, salted: bool = False) -> DataFrame:
    """Map each ``node`` of a two-column edge table to the smallest node it can reach, its ``root``.

    Nodes that are their own root are omitted. Set ``salted`` if one component may contain much of
    the graph: its root's edges are then spread over all tasks, at the cost of two extra shuffles.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    edges = reset_size_estimate(checkpoint_and_clean_shuffle(edges))
    while not _is_star_forest(edges):
        edges = reset_size_estimate(
            checkpoint_and_clean_shuffle(_small_star(_large_star(edges, salted)))
        )
    return edges.toDF("node", "root")


def _get_parents(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["high"], "min(low) AS parent")


def _large_star(edges: DataFrame, salted: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    join_fn = partial(salted_lookup, spread_by=["high"]) if salted else lookup
    joined_df = join_fn(
        edges, _get_parents(edges).withColumnRenamed("high", "low"), ["low"], how="left"
    )
    return joined_df.selectExpr("high", "coalesce(parent, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _get_parents(edges), ["high"])
    return joined_df.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    nodes_df = aggregate(
        endpoints_df, ["node"], "max(is_high) = 1 AND count(*) > 1 AS is_inner"
    )
    return nodes_df.filter("is_inner").isEmpty()
