"""Iterative graph operators, built from joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartloom.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, lookup_join
from chartloom.session import max_group_rows
from chartloom.sources.storage import RollingCheckpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a ``source``-``target`` edge list.

    Returns ``node`` and ``component``, the smallest node in its component. These root nodes have no row of their own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and even a long chain converges in a logarithmic number of steps.
    """
    oriented = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    checkpoint = RollingCheckpoint()
    edges = checkpoint.store(oriented.where("high != low").distinct())
    while True:
        not_converged, max_degree = _check_convergence(edges)
        if not not_converged:
            return edges.selectExpr("high AS node", "low AS component")
        hot = None if max_degree > max_group_rows(edges.sparkSession) else NO_HOT_KEYS
        edges = checkpoint.store(_small_star(_large_star(edges, hot), hot))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _check_convergence(edges: DataFrame) -> tuple[bool, int]:
    """Return whether any node has yet to converge (is neither a root nor a root's leaf), and the maximum degree."""
    agg_exprs = [F.expr("count(*) AS degree"), F.expr("any(neighbour < node) AS below")]
    node_stats = _symmetrize_edges(edges).groupBy("node").agg(*agg_exprs)
    return tuple(
        node_stats.selectExpr("any(below AND degree > 1)", "max(degree)").first()
    )


def _with_min_neighbour(adjacency: DataFrame, hot: HotKeys | None) -> DataFrame:
    min_neighbours = adjacency.groupBy("node").agg(
        F.expr("least(node, min(neighbour)) AS least")
    )
    return lookup_join(
        adjacency, min_neighbours, ["node"], spread_by=["neighbour"], hot=hot
    )


def _large_star(edges: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    adjacency = _with_min_neighbour(_symmetrize_edges(edges), hot).where(
        "neighbour > node"
    )
    return adjacency.selectExpr("neighbour AS high", "least AS low").distinct()


def _small_star(edges: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    adjacency = _with_min_neighbour(
        edges.selectExpr("high AS node", "low AS neighbour"), hot
    )
    return adjacency.selectExpr(
        "IF(neighbour = least, node, neighbour) AS high", "least AS low"
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from distinct edges with ``source``, ``target`` and ``weight``.

    Dangling nodes (no outgoing edges) distribute their score uniformly across all nodes, so the scores sum to 1.
    """
    node_count = nodes.count()
    hot = find_hot_keys(edges, ["source"])
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(
        edges, out_weights, ["source"], spread_by=["target"], hot=hot
    )
    # Add zero-weight self-loops so that nodes without incoming edges are not dropped.
    transitions = materialize(
        transitions.selectExpr(
            "source", "target", f"{damping}D * weight / total AS share"
        ).unionByName(
            nodes.selectExpr("node AS source", "node AS target", "0D AS share")
        )
    )
    checkpoint = RollingCheckpoint()
    incoming = nodes.selectExpr("node", "0D AS amount")
    propagated_mass = 0.0
    for _ in range(iterations if node_count else 0):
        scores = incoming.selectExpr(
            "node AS source",
            f"amount + {(1 - propagated_mass) / node_count!r}D AS score",
        )
        contributions = lookup_join(
            transitions, scores, ["source"], spread_by=["target"], hot=hot
        )
        observation = Observation()
        incoming = contributions.groupBy(F.col("target").alias("node")).agg(
            F.expr("sum(share * score) AS amount")
        )
        incoming = checkpoint.store(
            incoming.observe(observation, F.expr("sum(amount) AS amount"))
        )
        propagated_mass = observation.get["amount"]
    # Uniformly redistribute the rank mass lost to damping and dangling nodes.
    return incoming.selectExpr(
        "node", f"amount + {(1 - propagated_mass) / max(node_count, 1)!r}D AS score"
    )
