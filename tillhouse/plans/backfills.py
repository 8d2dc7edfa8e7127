"""Backfill jobs, one per feed with history. Each applies backfill responses and returns the table.

Only site days with a successful response are rewritten; the others keep their daily-load rows and
are listed in `<feed>_failed_days`. If `warehouse_dir` is omitted, a job creates a new warehouse in
the shared directory and initializes it from the daily responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import delivery, finance, staff, stock
from tillhouse.feeds.spec import Feed
from tillhouse.plans.loader import read_feed
from tillhouse.plans.runs import run_backfill
from tillhouse.sinks.warehouse import Warehouse


def backfill_store_balances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill daily stock snapshots, which are fetched and overwritten per day."""
    return _backfill(spark, data_dir, warehouse_dir, stock.STORE_BALANCES)


def backfill_store_operations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill stock documents. A site's latest response overwrites its entire requested range."""
    return _backfill(spark, data_dir, warehouse_dir, stock.STORE_OPERATIONS)


def backfill_counteragent_balances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill end-of-day counteragent balances, which are fetched and overwritten per day."""
    return _backfill(spark, data_dir, warehouse_dir, finance.COUNTERAGENT_BALANCES)


def backfill_cash_shifts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill register sessions. Insert only ids new to the site; existing rows are unchanged."""
    return _backfill(spark, data_dir, warehouse_dir, finance.CASH_SHIFTS)


def backfill_attendances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill attendances. Overwriting the fetched range closes intervals loaded while open."""
    return _backfill(spark, data_dir, warehouse_dir, staff.ATTENDANCES)


def backfill_delivery_consolidated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill daily delivery totals, deleting rows for fetched days that have no record."""
    return _backfill(spark, data_dir, warehouse_dir, delivery.DELIVERY_CONSOLIDATED)


def backfill_delivery_couriers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill courier metrics, which are fetched and overwritten per day."""
    return _backfill(spark, data_dir, warehouse_dir, delivery.DELIVERY_COURIERS)


def backfill_delivery_half_hour(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill half-hourly delivery metrics through yesterday, keeping today's daily-load rows."""
    return _backfill(spark, data_dir, warehouse_dir, delivery.DELIVERY_HALF_HOUR)


def backfill_delivery_loyalty(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill regional guest loyalty. Overwrite a range only if both metric types were fetched."""
    return _backfill(spark, data_dir, warehouse_dir, delivery.DELIVERY_LOYALTY)


def backfill_order_cycle(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill server-reported order stage times. The report has no dates, so overwrite by site."""
    return _backfill(spark, data_dir, warehouse_dir, delivery.ORDER_CYCLE)


def _backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, feed: Feed
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    run_backfill(warehouse, data_dir, feed)
    return read_feed(warehouse, feed)[0]
