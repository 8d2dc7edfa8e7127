"""Roll up totals over parent-child hierarchies of any depth, which may contain cycles.

Uses pointer jumping (Wyllie, 1979). After k iterations, a node's `jump` is its ancestor 2**k levels
up, and its totals cover the descendants fewer than 2**k levels down. A tree of depth d takes about
log2(d) iterations over one row per node; ancestor-descendant pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keys import aggregate, join_lookup
from tillhouse.session import materialize_with_metrics, save


def compute_subtree_totals(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add `family_<measure>` and `ancestor_count` to rows with a unique `node` and a `parent`.

    `family_<measure>` sums over the node's subtree: itself and all descendants, each counted once.
    `ancestor_count` is the number of other nodes whose subtree contains it. A node with a null or
    unknown parent is a root. Measures must not be null.
    """
    nodes_df = save(nodes_df)
    total_cols = [f"family_{name}" for name in measures]
    edges_df = nodes_df.select("node", "parent", *measures).toDF(
        "node", "jump", *total_cols
    )
    state_df, has_cycles = _run_pointer_jumping(edges_df, total_cols)
    subtrees_df = state_df.filter("jump IS NULL").select(
        "node", "chain_length", *total_cols
    )
    if has_cycles:
        subtrees_df = subtrees_df.union(_resolve_cycles(edges_df, state_df, total_cols))
    return nodes_df.join(
        subtrees_df.selectExpr(
            "node", "chain_length - 1 AS ancestor_count", *total_cols
        ),
        "node",
    )


def _resolve_cycles(
    edges_df: DataFrame, state_df: DataFrame, total_cols: list[str]
) -> DataFrame:
    """Recompute totals for nodes that never reach a root, treating cycle members as roots.

    Every member of a cycle then gets the combined total of all trees rooted on that cycle.
    """
    unresolved_df = state_df.filter("jump IS NOT NULL").selectExpr(
        "node", "loop", "is_target AS on_loop"
    )
    forest_df = edges_df.join(unresolved_df, "node").selectExpr(
        "node", "CASE WHEN NOT on_loop THEN jump END AS jump", *total_cols
    )
    subtrees_df = (
        _run_pointer_jumping(forest_df, total_cols)[0]
        .drop("loop")
        .join(unresolved_df, "node")
    )
    cycles_df = aggregate(
        subtrees_df.filter("on_loop"),
        ["loop"],
        loop_length="count(*)",
        **{f"loop_{name}": f"sum({name})" for name in total_cols},
    )
    return join_lookup(subtrees_df, cycles_df, ["loop"]).selectExpr(
        "node",
        "chain_length + loop_length - 1 AS chain_length",
        *(f"if(on_loop, loop_{name}, {name}) AS {name}" for name in total_cols),
    )


def _run_pointer_jumping(
    edges_df: DataFrame, total_cols: list[str]
) -> tuple[DataFrame, bool]:
    """Iterate until every node reaches a root or a cycle. Return the state and a cycle flag.

    The set of jump targets shrinks with each iteration. Once every target is pointed to by a target
    from the previous iteration, the targets are exactly the cycle members. A cycle is identified
    by its minimum node, which is known once all its members converge on the same value.
    """
    state_df = edges_df.selectExpr(
        "*", "1L AS chain_length", "node AS lowest", "false AS is_target"
    )
    previous_count = None
    while True:
        state_df, metrics = materialize_with_metrics(
            save,
            _pointer_jump_step(state_df, total_cols),
            nodes="count(*)",
            climbing="count(jump)",
            unsettled="count_if(is_target AND NOT settled)",
        )
        # Each further self-join would square the row count of a duplicate node.
        if previous_count and metrics["nodes"] > previous_count:
            raise ValueError("The nodes of a hierarchy must be unique")
        if not metrics["climbing"] or not metrics["unsettled"]:
            return state_df, metrics["climbing"] > 0
        previous_count = metrics["nodes"]


def _pointer_jump_step(state_df: DataFrame, total_cols: list[str]) -> DataFrame:
    ancestors_df = state_df.selectExpr(
        *(
            f"{name} AS ahead_{name}"
            for name in ("node", "jump", "chain_length", "lowest")
        )
    )
    descendant_totals_df = aggregate(
        state_df.filter("jump IS NOT NULL").selectExpr(
            "jump AS target", "is_target", *total_cols
        ),
        ["target"],
        from_target="bool_or(is_target)",
        **{f"below_{name}": f"sum({name})" for name in total_cols},
    )
    # Join finished nodes to themselves to avoid skew from null join keys.
    return (
        state_df.join(ancestors_df, F.expr("coalesce(jump, node) = ahead_node"), "left")
        .join(descendant_totals_df, F.expr("node = target"), "left")
        .selectExpr(
            "node",
            "ahead_jump AS jump",
            *(f"{name} + coalesce(below_{name}, 0) AS {name}" for name in total_cols),
            "chain_length + if(jump = ahead_node, ahead_chain_length, 0) AS chain_length",
            "least(lowest, ahead_lowest) AS lowest",
            "ahead_lowest AS loop",
            "from_target AND lowest = ahead_lowest AS settled",
            "target IS NOT NULL AS is_target",
        )
    )
