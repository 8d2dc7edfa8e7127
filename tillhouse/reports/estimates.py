"""Approximate chain-wide delivery metrics, computed from mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import elapsed_minutes
from tillhouse.operators.keys import aggregate
from tillhouse.sources.tables import read_facts

# 2**15 HyperLogLog registers give a standard error of 0.6%, so a 5% error is extremely unlikely.
GUEST_SKETCH_BITS = 15
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def approx_guest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests per site and week, per site, per week and chain-wide.

    One HyperLogLog sketch is built per site and week. Coarser grains merge those sketches, so a
    guest seen at several sites or in several weeks is counted once.
    """
    orders = read_facts(
        spark,
        data_dir,
        "delivery_orders",
        "site_id",
        "trunc(date(opened_at), 'week') AS week_start",
        "customer_id",
        where="opened_at IS NOT NULL AND customer_id IS NOT NULL",
    )
    site_week_sketches = aggregate(
        orders,
        ["site_id", "week_start"],
        orders="count(*)",
        guests=f"hll_sketch_agg(customer_id, {GUEST_SKETCH_BITS})",
    )
    grain_expr = "elt(int(grouping_id()) + 1, 'site_week', 'site', 'week', 'chain')"
    return (
        site_week_sketches.cube("site_id", "week_start")
        .agg(
            F.expr(f"{grain_expr} AS grain"),
            F.expr("sum(orders) AS order_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(guests)) AS guest_count"),
        )
        .select("grain", "site_id", "week_start", "order_count", "guest_count")
    )


def approx_delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery time in minutes, per site and overall (null `site_id`)."""
    orders = read_facts(
        spark,
        data_dir,
        "delivery_orders",
        "site_id",
        f"{elapsed_minutes('opened_at', 'delivered_at')} AS minutes",
        where="delivery_type = 'COURIER' AND delivered_at >= opened_at",
    )
    percentiles_expr = (
        f"percentile_approx(minutes, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    return (
        orders.rollup("site_id")
        .agg(
            F.expr("count(*) AS order_count"), F.expr(f"{percentiles_expr} AS minutes")
        )
        .selectExpr(
            "site_id",
            "order_count",
            "minutes[0] AS p50_minutes",
            "minutes[1] AS p90_minutes",
            "minutes[2] AS p99_minutes",
        )
    )
