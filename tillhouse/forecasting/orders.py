"""Daily order volume forecasting per site."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.forecasting.scoring import score
from tillhouse.functions.times import Period, date_literal
from tillhouse.operators.keys import aggregate
from tillhouse.session import checkpoint, materialize_with_metrics
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_facts

MODEL = "daily_orders"
# Pseudocount of orders added to each weekday, so sparse history gives weekday factors close to 1.
WEEKDAY_PRIOR = 20
# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 28
# Longer gaps between orders are treated as site closures rather than zero-order days.
MAX_GAP_DAYS = 7
BASELINE_DAYS = 35


def forecast_daily_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2025, 3, 3),
) -> DataFrame:
    """Return predicted and actual daily orders per site for the week starting on `first_day`.

    The model is trained on data before `first_day`. Each prediction is the site's level multiplied
    by a chain-wide weekday factor, since a single site has too few samples per weekday for a better
    estimate. The level is an exponentially weighted mean over the days the site was open. Errors
    for the model and the baseline (the site's unweighted mean over the previous five weeks) are
    written to `daily_orders_errors`.
    """
    forecast_week = Period(first_day, first_day + timedelta(6))
    orders = read_facts(
        spark,
        data_dir,
        "delivery_orders",
        "site_id",
        "date(opened_at) AS business_date",
    ).filter(F.col("business_date") <= forecast_week.last)
    daily_orders = checkpoint(
        aggregate(orders, ["site_id", "business_date"], orders="count(*)")
    )

    def build_smoothed_sum(weekday: int, column: str) -> str:
        return f"(coalesce(sum(if(weekday(day) = {weekday}, {column}, 0)), 0) + {WEEKDAY_PRIOR})"

    history, weekday_factors = materialize_with_metrics(
        checkpoint,
        _build_open_day_features(
            daily_orders.filter(f"business_date < {date_literal(first_day)}")
        ),
        **{
            f"day_{n}": f"{build_smoothed_sum(n, 'orders')} / {build_smoothed_sum(n, 'usual')}"
            for n in range(7)
        },
    )
    factors_expr = "array({})".format(
        ", ".join(f"{weekday_factors[f'day_{n}']}D" for n in range(7))
    )
    weight_expr = f"pow(0.5, age / {HALF_LIFE_DAYS})"
    in_baseline_window = f"day >= {date_literal(first_day - timedelta(BASELINE_DAYS))}"
    site_levels = aggregate(
        history,
        ["site_id"],
        level=f"sum({weight_expr} * orders) / sum({weight_expr} * {factors_expr}[weekday(day)])",
        baseline=f"sum(if({in_baseline_window}, orders, 0)) / {BASELINE_DAYS}",
    )
    predictions = (
        site_levels.selectExpr("*", f"explode({forecast_week.days()}) AS business_date")
        .join(daily_orders, ["site_id", "business_date"], "left")
        .selectExpr(
            "site_id",
            "business_date",
            "coalesce(orders, 0) AS actual_orders",
            f"level * {factors_expr}[weekday(business_date)] AS predicted_orders",
            "baseline",
        )
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return score(predictions, "actual_orders", "predicted_orders", MODEL, warehouse)


def _build_open_day_features(daily_orders: DataFrame) -> DataFrame:
    """Return one row per site and open `day`, filling short gaps with zero `orders`.

    `age` is the number of days before the site's latest open day, and `usual` is the site's mean
    daily order count.
    """
    next_date_expr = (
        "lead(business_date) OVER (PARTITION BY site_id ORDER BY business_date)"
    )
    gap_expr = f"datediff({next_date_expr}, business_date)"
    fill_days_expr = f"if(gap <= {MAX_GAP_DAYS}, gap - 1, 0)"
    site_window = "OVER (PARTITION BY site_id)"
    return (
        daily_orders.selectExpr("*", f"{gap_expr} AS gap")
        .selectExpr("*", f"explode(sequence(0, {fill_days_expr})) AS later")
        .selectExpr(
            "site_id",
            "business_date + later AS day",
            "if(later = 0, orders, 0) AS orders",
        )
        .selectExpr(
            "*",
            f"datediff(max(day) {site_window}, day) AS age",
            f"avg(orders) {site_window} AS usual",
        )
    )
