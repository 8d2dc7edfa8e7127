"""Helpers for aggregating, deduplicating and joining by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keep = Literal["first", "last"]


def aggregate(rows: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Group by the keys and compute each named SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], keep: Keep, order_by: str
) -> DataFrame:
    """Return the first or last row for each key, ordered by the SQL expression `order_by`.

    Uses an aggregation rather than a window, so a hot key shuffles only one row per task.
    """
    value_cols = ", ".join(column for column in rows.columns if column not in keys)
    agg_func = {"first": "min_by", "last": "max_by"}[keep]
    deduped_df = aggregate(
        rows, keys, chosen=f"{agg_func}(struct({value_cols}), {order_by})"
    )
    return deduped_df.selectExpr(
        *(name if name in keys else f"chosen.{name}" for name in rows.columns)
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in `keys`, using a null-safe semi join on all its columns."""
    return _null_safe_join(rows, keys, keys.columns, "left_semi")


def not_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, using a null-safe anti join on all its columns."""
    return _null_safe_join(rows, keys, keys.columns, "left_anti")


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `lookup_df`, which must have at most one row per key, using null-safe equality.

    A plain join would reuse the partitioning of an aggregate in `lookup_df`, which prevents adaptive
    query execution (AQE) from splitting skewed partitions. This join reshuffles both sides, so AQE
    can split them.
    """
    return _null_safe_join(rows, lookup_df, keys, "left").drop(
        *(f"key_{key}" for key in keys)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _null_safe_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    renamed_df = right_df.toDF(
        *(f"key_{name}" if name in keys else name for name in right_df.columns)
    )
    return rows.join(
        renamed_df, F.expr(" AND ".join(f"{key} <=> key_{key}" for key in keys)), how
    )
