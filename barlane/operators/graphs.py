"""Iterative graph algorithms. Both converge in a logarithmic number of checkpointed iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlane.functions.sql import to_aliased_columns
from barlane.operators.partitioning import prepare_for_skew_join
from barlane.workspace import materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return each `node` with the `last` node of its chain and the number of `steps` to reach it.

    `links` must be acyclic, with one row per `node` and its `successor` (null at the end of a
    chain). Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    paths = materialize(
        links.selectExpr(
            "node",
            "nvl(successor, node) AS last",
            "int(successor IS NOT NULL) AS steps",
            "successor IS NULL AS arrived",
        )
    )
    while not paths.filter("NOT arrived").isEmpty():
        next_hops = paths.selectExpr(
            "node AS last", "struct(last, steps, arrived) AS onward"
        )
        paths = materialize(
            paths.join(next_hops, "last").selectExpr(
                "node", "onward.last", "steps + onward.steps AS steps", "onward.arrived"
            )
        )
    return paths.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its smallest reachable node as `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count, and a node's neighbours
    are only ever aggregated, so high-degree nodes do not become a bottleneck.
    """
    directed_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )
    links = materialize(directed_edges.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    roots = links.selectExpr("lower AS node", "lower").distinct()
    return links.unionByName(roots).selectExpr("node", "lower AS component")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        links.groupBy("node").agg(*to_aliased_columns(lowest="min(lower)"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        links.join(
            _min_neighbours(links).selectExpr("node AS lower", "lowest"),
            "lower",
            "left",
        )
        .selectExpr("node", "nvl(lowest, lower) AS lower")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        links.join(_min_neighbours(links), "node")
        .selectExpr("if(lower = lowest, node, lower) AS node", "lowest AS lower")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    symmetric_edges = links.selectExpr(
        "stack(2, node, lower, lower, node) AS (node, neighbour)"
    )
    degrees = symmetric_edges.groupBy("node").agg(
        *to_aliased_columns(
            neighbours="count(*)", has_lower="bool_or(neighbour < node)"
        )
    )
    return degrees.filter("has_lower AND neighbours > 1").isEmpty()
