"""Connected components and ancestor closure, using joins that double the path length covered per iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import explode_rows, aliased_columns
from holdfast.operators.joins import with_group_totals
from holdfast.session import spill


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges ``(a, b)`` with their component's smallest node.

    Returns ``node`` and ``component`` for every node except the smallest of each component. Implements
    the alternating large-star and small-star contraction of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014): the edge list never grows, and a chain of n nodes converges in
    O(log n) iterations. Neighbourhoods are salted so that a giant component does not cause skew.
    """
    oriented_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    oriented_edges = spill(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = spill(_small_star(_large_star(oriented_edges)))
    return oriented_edges.selectExpr("high AS node", "low AS component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        explode_rows(
            [{"node": "high", "other": "low"}, {"node": "low", "other": "high"}]
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], "other", smallest=("min", "other")
    )
    new_edges = neighbours.where("other > node").selectExpr(
        "other AS high", "least(node, smallest) AS low"
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    neighbours = with_group_totals(edges, ["high"], "low", smallest=("min", "low"))
    return neighbours.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = _symmetrize_edges(edges).groupBy("node")
    degrees = degrees.agg(
        *aliased_columns(degree="count(*)", is_spoke="bool_or(other < node)")
    )
    return degrees.where("is_spoke AND degree > 1").isEmpty()


def ancestor_closure(nodes: DataFrame) -> DataFrame:
    """Return all ``(node, ancestor)`` pairs of a hierarchy, given each unique ``node`` and its ``parent``.

    Each node is also paired with itself. An unknown parent ends the path, and each member of a
    cycle counts once. Every iteration extends a node's path by the known path of its furthest
    ancestor, so the search depth doubles and each pair is derived at most twice.
    """
    valid_parents = nodes.selectExpr("node AS parent")
    edges = nodes.join(valid_parents, "parent", "left_semi").where("node <> parent")
    paths = nodes.selectExpr("node", "node AS ancestor", "0 AS hops").unionByName(
        edges.selectExpr("node", "parent AS ancestor", "1 AS hops")
    )
    depth = max_hops = 1
    while max_hops == depth:
        frontier = paths.where(f"hops = {depth}").selectExpr(
            "node AS origin", "ancestor AS node"
        )
        new_paths = frontier.join(paths, "node").selectExpr(
            "origin AS node", "ancestor", f"hops + {depth} AS hops"
        )
        paths = spill(
            paths.unionByName(new_paths)
            .groupBy("node", "ancestor")
            .agg(*aliased_columns(hops="min(hops)"))
        )
        depth = 2 * depth
        max_hops = paths.selectExpr("max(hops)").first()[0]
    return paths.drop("hops")
