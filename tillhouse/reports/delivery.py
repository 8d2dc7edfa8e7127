"""Delivery reports, computed from orders rather than downloaded from each server.

Orders are bucketed by the local date and half hour in which they were opened. Durations are in
minutes and are ignored if negative or missing either timestamp. Each report covers the orders
opened in its `period`, which is unbounded by default.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds.delivery import UNKNOWN_REGION
from tillhouse.functions.amounts import MONEY, QUANTITY, total
from tillhouse.functions.times import Period, elapsed_minutes, half_hour_start
from tillhouse.operators.keys import aggregate, join_lookup
from tillhouse.sources.tables import read_facts, read_table

# Maps each order stage to its start and end timestamp columns.
STAGES = {
    "pizza_time": ("opened_at", "cooked_at"),
    "cutting_time": ("cooked_at", "cut_at"),
    "on_shelf_time": ("cut_at", "sent_at"),
    "in_restaurant_time": ("opened_at", "sent_at"),
    "on_the_way_time": ("sent_at", "delivered_at"),
    "total_time": ("opened_at", "delivered_at"),
}

_DAY = "date(opened_at) AS business_date"
_SITE_DAY = ["site_id", "business_date"]


def report_delivery_daily(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Compute daily orders, revenue, dishes, averages, cost ratio and plan fulfilment per site."""
    columns = [_DAY, "delivery_type", "revenue", "order_cost", "dish_amount"]
    orders = _read_orders(spark, data_dir, period, *columns)
    daily_totals = aggregate(
        orders,
        _SITE_DAY,
        order_count="count(*)",
        order_count_courier="count_if(delivery_type = 'COURIER')",
        order_count_pickup="count_if(delivery_type = 'PICKUP')",
        revenue=total("revenue", MONEY),
        dish_amount=total("dish_amount", QUANTITY),
        cost=total("order_cost", MONEY),
    )
    return daily_totals.join(
        read_table(spark, data_dir, "revenue_plan"), _SITE_DAY, "left"
    ).selectExpr(
        "* EXCEPT (cost, planned_revenue)",
        "double(revenue) / order_count AS avg_receipt",
        "double(dish_amount) / order_count AS dish_amount_per_order",
        "try_divide(double(100 * cost), double(revenue)) AS ratio_cost_writeoff",
        "try_divide(double(100 * revenue), double(planned_revenue)) AS plan_execution_percent",
    )


def report_half_hour(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Compute orders, dishes and average receipt per site, half hour and delivery type."""
    columns = ["opened_at", "delivery_type", "revenue", "dish_amount"]
    orders = _read_orders(spark, data_dir, period, *columns)
    return half_hours(orders)


def half_hours(orders: DataFrame) -> DataFrame:
    """Build the half-hourly report from orders that are already deduplicated."""
    slot_totals = aggregate(
        orders.selectExpr("*", f"{half_hour_start('opened_at')} AS half_hour_date"),
        ["site_id", "half_hour_date", "delivery_type"],
        order_count="count(*)",
        dish_amount=total("dish_amount", QUANTITY),
        revenue=total("revenue", "double"),
    )
    return slot_totals.selectExpr(
        "* EXCEPT (revenue)",
        "revenue / order_count AS avg_receipt",
        "double(dish_amount) / order_count AS avg_dish_amount_per_receipt",
    )


def report_couriers(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Compute mean and max durations, orders and shared-trip orders per courier and day.

    Trip size counts all orders on the trip, regardless of their day or courier.
    """
    stages = ["total_time", "on_the_way_time"]
    courier_day_keys = [*_SITE_DAY, "courier"]
    columns = [_DAY, "courier", *_duration_exprs(stages)]
    trip_stats = aggregate(
        _read_orders_with_related(spark, data_dir, period, "trip_id", *columns),
        [*courier_day_keys, "trip_id"],
        orders="count(*)",
        **{
            f"{agg}_{stage}": f"{agg}({stage})"
            for stage in stages
            for agg in ("sum", "count", "max")
        },
    )
    # Pre-aggregation limits the window to one row per courier and day, even for a skewed trip id.
    trip_size_expr = "sum(orders) OVER (PARTITION BY site_id, trip_id)"
    with_trip_size = trip_stats.selectExpr(
        "*", f"if(trip_id IS NULL, 0, {trip_size_expr}) AS trip_size"
    )
    courier_stats = aggregate(
        with_trip_size.filter(
            f"courier IS NOT NULL AND {period.holds('business_date')}"
        ),
        courier_day_keys,
        doubled_orders="sum(if(trip_size = 2, orders, 0))",
        tripled_orders="sum(if(trip_size >= 3, orders, 0))",
        order_count="sum(orders)",
        **{
            f"avg_{stage}": f"try_divide(sum(sum_{stage}), sum(count_{stage}))"
            for stage in stages
        },
        **{f"max_{stage}": f"max(max_{stage})" for stage in stages},
    )
    return courier_stats.selectExpr(
        *courier_day_keys,
        _unpivot_metrics_sql(stages),
        "doubled_orders",
        "tripled_orders",
        "order_count",
    )


def report_loyalty(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Compute new guests and orders per guest by site and day, with order counts by region.

    Daily metrics repeat on each region's row. Orders before the period are considered when
    determining whether a guest is new.
    """
    region_expr = f"coalesce(nullif(region, ''), '{UNKNOWN_REGION}') AS region"
    orders = _read_orders(spark, data_dir, period, "customer_id", _DAY, region_expr)
    region_counts = aggregate(
        orders, [*_SITE_DAY, "region"], region_order_count="count(*)"
    )
    order_history = _read_orders_with_related(
        spark,
        data_dir,
        period,
        "customer_id",
        _DAY,
        region_expr,
        where="opened_at IS NOT NULL",
    )
    # Pre-aggregation limits the window to one row per day, even for a guest with many orders.
    guest_days = aggregate(
        order_history, [*_SITE_DAY, "customer_id"], orders="count(*)"
    ).selectExpr(
        "*", "min(business_date) OVER (PARTITION BY site_id, customer_id) AS first_day"
    )
    known_guest_filter = "FILTER (WHERE customer_id IS NOT NULL)"
    daily_stats = aggregate(
        guest_days,
        _SITE_DAY,
        new_guest_count=f"count_if(business_date = first_day) {known_guest_filter}",
        avg_order_count_per_guest=f"avg(orders) {known_guest_filter}",
        max_order_count_per_guest=f"double(max(orders) {known_guest_filter})",
        total_order_count="sum(orders)",
    )
    return (
        join_lookup(region_counts, daily_stats, _SITE_DAY)
        .selectExpr("*", _unpivot_metrics_sql(["order_count_per_guest"]))
        .select(
            *_SITE_DAY,
            "metric_type",
            "region",
            "new_guest_count",
            "order_count_per_guest",
            "total_order_count",
            "region_order_count",
        )
    )


def report_order_cycle(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Compute the mean and max duration of each order stage per site."""
    columns = ["site_id", *_duration_exprs(STAGES)]
    period_filter = period.limits(period.holds_time("opened_at"))
    site_stats = aggregate(
        read_facts(spark, data_dir, "delivery_orders", *columns, where=period_filter),
        ["site_id"],
        **{
            f"{agg}_{stage}": f"{agg}({stage})"
            for stage in STAGES
            for agg in ("avg", "max")
        },
    )
    return site_stats.selectExpr("site_id", _unpivot_metrics_sql(STAGES))


def report_regions(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Compute orders, mean delivery time, percent delivered and peak daily orders per region."""
    orders = _read_orders(
        spark,
        data_dir,
        period,
        _DAY,
        "coalesce(region, '') AS region",
        "delivered_at IS NOT NULL AS delivered",
        *_duration_exprs(["total_time"]),
    )
    daily_totals = aggregate(
        orders,
        [*_SITE_DAY, "region"],
        orders="count(*)",
        delivered="count_if(delivered)",
        minutes="sum(total_time)",
        timed="count(total_time)",
    )
    return aggregate(
        daily_totals,
        ["site_id", "region"],
        order_count="sum(orders)",
        average_delivery_time="try_divide(sum(minutes), sum(timed))",
        delivered_orders_percent="100 * sum(delivered) / sum(orders)",
        max_order_count_day="max(orders)",
    )


def _read_orders(
    spark: SparkSession, data_dir: str, period: Period, *columns: str
) -> DataFrame:
    period_filter = (
        f"opened_at IS NOT NULL AND {period.limits(period.holds_time('opened_at'))}"
    )
    return read_facts(
        spark, data_dir, "delivery_orders", "site_id", *columns, where=period_filter
    )


def _read_orders_with_related(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    link: str,
    *columns: str,
    where: str = "true",
) -> DataFrame:
    """Read orders in the period, plus orders outside it that match one on `site_id` and `link`."""
    orders = read_table(spark, data_dir, "delivery_orders").filter(where)
    if period != Period():
        period_filter = period.holds_time("opened_at")
        in_period = orders.filter(period_filter)
        out_of_period = orders.filter(f"{period_filter} IS NOT TRUE")
        join_keys = in_period.select("site_id", link).distinct()
        orders = in_period.unionByName(
            out_of_period.join(join_keys, join_keys.columns, "left_semi")
        )
    return orders.selectExpr("order_id", "site_id", link, *columns).distinct()


def _duration_exprs(stages: Iterable[str]) -> list[str]:
    return [f"{elapsed_minutes(*STAGES[stage])} AS {stage}" for stage in stages]


def _unpivot_metrics_sql(names: Iterable[str]) -> str:
    """Build SQL that unpivots `avg_<name>` and `max_<name>` into AVERAGE and MAXIMUM rows."""
    avg_cols, max_cols, output_cols = (
        ", ".join(f"{prefix}{name}" for name in names)
        for prefix in ("avg_", "max_", "")
    )
    return f"stack(2, 'AVERAGE', {avg_cols}, 'MAXIMUM', {max_cols}) AS (metric_type, {output_cols})"
