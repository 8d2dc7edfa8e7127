"""Bill of materials (BOM) explosion: expand nested assemblies into their base parts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keys import aggregate, not_matching
from tillhouse.session import save


class Expansion(NamedTuple):
    base_parts: DataFrame
    looping: DataFrame


def expand_assemblies(recipes_df: DataFrame) -> Expansion:
    """Expand rows of `assembly`, `part`, `amount` and `nested`, which flags subassemblies.

    `base_parts` has one row per assembly and base part. Its `amount` is multiplied along each path
    and summed across paths, and `depth` is the length of the longest path. An assembly that reaches
    a cycle is excluded and listed in `looping` instead.

    Each iteration self-joins the paths on their unexpanded parts, doubling their length, and
    immediately aggregates paths with the same endpoints. If an iteration resolves no more
    assemblies, the unresolved ones have paths of unbounded length, so they must reach a cycle.
    """
    paths_df = recipes_df.selectExpr("*", "1 AS depth")
    previous_count = None
    while True:
        group_keys = ["assembly", "part", "nested"]
        paths_df = save(
            aggregate(paths_df, group_keys, amount="sum(amount)", depth="max(depth)")
        )
        unresolved_df = paths_df.filter("nested").select("assembly").distinct()
        unresolved_count = unresolved_df.count()
        if unresolved_count in (0, previous_count):
            return Expansion(
                not_matching(paths_df, unresolved_df).drop("nested"), unresolved_df
            )
        paths_df = _expand_nested_parts(paths_df)
        previous_count = unresolved_count


def _expand_nested_parts(paths_df: DataFrame) -> DataFrame:
    inner_df = paths_df.toDF(*(f"inner_{name}" for name in paths_df.columns))
    expanded_df = (
        paths_df.filter("nested")
        .join(inner_df, F.expr("part = inner_assembly"))
        .selectExpr(
            "assembly",
            "inner_part AS part",
            "inner_nested AS nested",
            "amount * inner_amount AS amount",
            "depth + inner_depth AS depth",
        )
    )
    return paths_df.filter("NOT nested").unionByName(expanded_df)
