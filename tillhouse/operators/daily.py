"""Daily running balances and as-of joins, which forward-fill values until the next change.

Rows are aggregated to one per key and day before any window function, so a window partition has
at most one row per calendar day, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.times import Period, date_literal
from tillhouse.operators.keys import aggregate, join_lookup


def compute_running_balances(
    entries_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Mapping[str, str],
    period: Period,
) -> DataFrame:
    """Compute each key's end-of-day balances over the period, starting from its first entry.

    `measures` maps each column of signed deltas to its result type. Entries before the period
    make up the opening balance, and days without entries carry the balance forward.
    """
    start_date = date_literal(period.first)
    end_date = date_literal(period.last)
    clamped_df = entries_df.filter(f"{date_col} <= {end_date}").selectExpr(
        *keys, f"greatest({date_col}, {start_date}) AS {date_col}", *measures
    )
    deltas_df = aggregate(
        clamped_df, [*keys, date_col], **{name: f"sum({name})" for name in measures}
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {date_col})"
    balances_df = deltas_df.selectExpr(
        *keys,
        date_col,
        f"coalesce(lead({date_col}) {window} - 1, {end_date}) AS last_unchanged",
        *(
            f"cast(coalesce(sum({name}) {window}, 0) AS {sql_type}) AS {name}"
            for name, sql_type in measures.items()
        ),
    )
    dates_expr = f"explode(sequence({date_col}, last_unchanged)) AS {date_col}"
    return balances_df.selectExpr(*keys, dates_expr, *measures)


def as_of_join(
    facts_df: DataFrame,
    date_col: str,
    history_df: DataFrame,
    valid_from_col: str,
    keys: Sequence[str],
    tiebreaker: str,
) -> DataFrame:
    """Add `in_force` to each fact: the latest history row with `valid_from_col` <= `date_col`.

    Among history rows effective from the same date, the one with the greatest `tiebreaker` is used.
    Null keys and dates never match.
    """
    timeline_df = (
        history_df.selectExpr(
            *keys, f"{valid_from_col} AS {date_col}", "struct(*) AS entry"
        )
        .unionByName(facts_df.selectExpr(*keys, date_col, "NULL AS entry"))
        .dropna(subset=[*keys, date_col])
    )
    daily_df = aggregate(
        timeline_df, [*keys, date_col], entry=f"max_by(entry, entry.{tiebreaker})"
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {date_col})"
    effective_df = daily_df.selectExpr(
        *keys, date_col, f"last(entry) IGNORE NULLS {window} AS in_force"
    )
    return join_lookup(facts_df, effective_df, [*keys, date_col])
