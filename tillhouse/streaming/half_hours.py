"""Incrementally update the half-hourly delivery report as orders arrive.

Orders can arrive days late and more than once. A watermarked aggregation would have to drop late
orders or retain state for the maximum delay. Instead, orders are deduplicated and partitioned by
the date they were opened, and the report is recomputed for each site and date with new orders. The
stream is stateless, and each micro-batch reads only the affected date partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.amounts import MONEY, QUANTITY
from tillhouse.operators.changes import Change, insert_missing, replace
from tillhouse.operators.keys import semi_join
from tillhouse.reports.delivery import half_hours
from tillhouse.session import checkpoint
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.tables import stream_table
from tillhouse.streaming.runner import run_stream

COUNTED_ORDERS = Table(
    "half_hour_orders",
    {
        "order_id": "bigint",
        "site_id": "bigint",
        "opened_at": "timestamp_ntz",
        "delivery_type": "string",
        "revenue": MONEY,
        "dish_amount": QUANTITY,
        "business_date": "date",
    },
    group="half_hour_report",
    day="business_date",
)

HALF_HOUR_REPORT = Table(
    "half_hour_report",
    {
        "site_id": "bigint",
        "half_hour_date": "timestamp_ntz",
        "delivery_type": "string",
        "order_count": "bigint",
        "dish_amount": QUANTITY,
        "avg_receipt": "double",
        "avg_dish_amount_per_receipt": "double",
        "business_date": "date",
    },
    group="half_hour_report",
    day="business_date",
)


def stream_half_hour(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the stored half-hourly report from the order stream and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    orders = stream_table(spark, data_dir, "delivery_orders").filter(
        "opened_at IS NOT NULL"
    )
    dated_orders = COUNTED_ORDERS.conform(
        orders.selectExpr("*", "date(opened_at) AS business_date")
    )
    run_stream(
        dated_orders, warehouse, HALF_HOUR_REPORT.name, _update_order_counts, every
    )
    return warehouse.read(HALF_HOUR_REPORT).drop("business_date")


def _update_order_counts(warehouse: Warehouse, batch: DataFrame) -> None:
    draft = warehouse.draft(HALF_HOUR_REPORT.group)
    new_orders = checkpoint(batch.distinct())
    # Duplicates share a business date, so only the batch's date partitions need to be checked.
    existing = draft.published(COUNTED_ORDERS, new_orders)
    if existing is not None:
        new_orders = checkpoint(
            insert_missing(existing, new_orders, ["order_id"]).added
        )
    site_days = new_orders.select("site_id", "business_date").distinct()
    orders = (
        new_orders
        if existing is None
        else semi_join(existing, site_days).unionByName(new_orders)
    )
    report = half_hours(orders).selectExpr("*", "date(half_hour_date) AS business_date")
    draft.change(COUNTED_ORDERS, Change(new_orders))
    draft.change(HALF_HOUR_REPORT, replace(report, site_days))
    draft.publish()
