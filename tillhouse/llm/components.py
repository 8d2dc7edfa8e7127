"""Distributed connected components using large-star/small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.runtime import save_step
from tillhouse.session import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (pairs of longs) with `root`, its component's smallest node.

    The iteration count is logarithmic in component size. Iterations never add edges, and each is
    checkpointed to the shared directory. A node's neighbours are only aggregated, never collected
    in a single task.
    """
    edges = save_step(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.expr("least(node, min(other)) AS root"),
            # At convergence, a node with a smaller neighbour has no other neighbour.
            F.expr("min(other) < node AND min(other) != max(other) AS unsettled"),
        )
        nodes, metrics = materialize_with_metrics(
            save_step, nodes, unsettled="count_if(unsettled)"
        )
        if not metrics["unsettled"]:
            return nodes.drop("unsettled")
        large_star_edges = edges.join(nodes, F.expr("low = node")).selectExpr(
            "high", "root AS low"
        )
        edges = save_step(_small_star_step(large_star_edges.distinct()))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("root"))
    edges_with_root = edges.join(min_neighbours, "high")
    return edges_with_root.selectExpr(
        "if(low = root, high, low) AS high", "root AS low"
    ).distinct()
