"""Daily load and historical backfill orchestration, with the feeds and write rules for each."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import catalog, delivery, finance, servers, staff, stock
from tillhouse.feeds.spec import RESPONSE_COLUMNS, Feed
from tillhouse.functions.times import Period
from tillhouse.operators.keys import aggregate
from tillhouse.plans.loader import LoadReport, load_feed
from tillhouse.plans.rules import (
    FillFromHistory,
    MergeByKey,
    RefreshSites,
    ReplaceDay,
    ReplaceRange,
    ReplaceReportedDays,
    ReplaceReportedRange,
    WriteRule,
)
from tillhouse.session import run_concurrently
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import has_table, read_table

DAYS_PER_STEP = 28

DAILY_RULES: dict[Feed, WriteRule] = {
    servers.EVENTS: MergeByKey(keep="first"),
    servers.REPLICATIONS: RefreshSites(),
    delivery.DELIVERY_CONSOLIDATED: MergeByKey("daily", keep="last"),
    delivery.DELIVERY_COURIERS: ReplaceDay("daily"),
    delivery.DELIVERY_HALF_HOUR: ReplaceDay("daily"),
    delivery.DELIVERY_LOYALTY: ReplaceReportedDays("daily"),
    stock.STORE_BALANCES: ReplaceDay("daily"),
    stock.STORE_OPERATIONS: ReplaceDay("daily"),
    stock.STORE_REPORT_PRESETS: RefreshSites(),
    stock.STORES: RefreshSites(),
    stock.SUPPLIERS: RefreshSites(),
    staff.ATTENDANCES: MergeByKey("daily", keep="first"),
    staff.ATTENDANCE_TYPES: RefreshSites(),
    staff.EMPLOYEES: RefreshSites(),
    staff.EMPLOYEE_AVAILABILITY: RefreshSites(),
    staff.EMPLOYEE_ROLES: RefreshSites(),
    staff.EMPLOYEE_SALARIES: RefreshSites(),
    staff.EMPLOYEE_SHIFTS: RefreshSites(),
    staff.SCHEDULE_TYPES: RefreshSites(),
    finance.CASH_SHIFTS: ReplaceDay("daily"),
    finance.COUNTERAGENT_BALANCES: ReplaceDay("daily"),
    finance.ACCOUNTS: RefreshSites(),
    finance.PAYMENT_TYPES: RefreshSites(),
    catalog.PRICE_CATEGORIES: RefreshSites(),
    catalog.PRODUCTS: RefreshSites(),
    catalog.PRODUCT_CATEGORIES: RefreshSites(),
    catalog.PRODUCT_GROUPS: RefreshSites(),
    catalog.PRODUCT_TYPES: RefreshSites(),
}

BACKFILL_RULES: dict[Feed, WriteRule] = {
    delivery.DELIVERY_CONSOLIDATED: ReplaceRange("backfill", keep="last"),
    delivery.DELIVERY_COURIERS: ReplaceDay("backfill"),
    delivery.DELIVERY_HALF_HOUR: ReplaceDay("backfill"),
    delivery.DELIVERY_LOYALTY: ReplaceReportedRange("backfill"),
    delivery.ORDER_CYCLE: RefreshSites(),
    stock.STORE_BALANCES: ReplaceDay("backfill"),
    stock.STORE_OPERATIONS: ReplaceRange("backfill"),
    staff.ATTENDANCES: ReplaceRange("backfill", keep="first"),
    finance.CASH_SHIFTS: FillFromHistory("backfill"),
    finance.COUNTERAGENT_BALANCES: ReplaceDay("backfill"),
}

ON_DEMAND_RULES: dict[Feed, WriteRule] = {
    delivery.DELIVERY_REGIONS: RefreshSites(),
    catalog.RECIPES: RefreshSites(),
    stock.INVOICES: MergeByKey(keep="last"),
}


def run_load(
    warehouse: Warehouse,
    data_dir: str,
    feed: Feed,
    request_range: Period = Period(),
    fetch_range: Period = Period(),
    payloads: DataFrame | None = None,
) -> LoadReport:
    """Load a daily or on-demand feed's responses within the request and fetch date ranges.

    Responses are read from `payloads` if provided, otherwise from the landing table.
    """
    if payloads is None:
        payloads = read_table(warehouse.spark, data_dir, "payloads")
    payloads = payloads.filter(
        f"{request_range.holds('request_date')} AND {fetch_range.holds_instant('fetched_at')}"
    )
    rule = (DAILY_RULES | ON_DEMAND_RULES)[feed]
    return _load(warehouse, data_dir, payloads, feed, [rule])


def run_backfill(
    warehouse: Warehouse,
    data_dir: str,
    feed: Feed,
    period: Period = Period(),
    days_per_step: int = DAYS_PER_STEP,
) -> list[LoadReport]:
    """Backfill a feed over `period` and return one report per step.

    A feed that is fetched day by day is published in steps of `days_per_step` days, so completed
    days survive an interruption and are skipped on restart. A backfill is applied on top of the
    daily rows, so each step first loads any unprocessed daily responses for its days.
    """
    payloads = read_table(warehouse.spark, data_dir, "payloads").filter(
        f"feed = '{feed.name}'"
    )
    rules = [rule for rule in (DAILY_RULES.get(feed), BACKFILL_RULES[feed]) if rule]
    if not isinstance(rules[-1], ReplaceDay):
        payloads = payloads.filter(_requested_period_filter(period))
        return [_load(warehouse, data_dir, payloads, feed, rules, period)]
    request_dates = (
        payloads.filter(period.holds("request_date")).select("request_date").distinct()
    )
    days = sorted(day for (day,) in request_dates.collect())
    chunks = [
        days[start : start + days_per_step]
        for start in range(0, len(days), days_per_step)
    ]
    return [
        _load(
            warehouse,
            data_dir,
            payloads.filter(step.holds("request_date")),
            feed,
            rules,
            step,
        )
        for step in [Period(chunk[0], chunk[-1]) for chunk in chunks] or [period]
    ]


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    look_back_days: int = 0,
) -> DataFrame:
    """Load the 28 daily feeds and return row and response counts for each table.

    Reads the responses requested on `run_date`, plus the preceding `look_back_days` to pick up
    late-arriving data. Without `run_date`, it reads every date in the landing table. Feeds are
    published independently, so an interrupted run can be resumed by rerunning it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    request_range = (
        Period(run_date - timedelta(look_back_days), run_date) if run_date else Period()
    )
    run_concurrently(
        spark,
        lambda feed: run_load(warehouse, data_dir, feed, request_range),
        DAILY_RULES,
    )
    response_filter = f"run_kind = 'daily' AND {request_range.holds('request_date')}"
    return summarize_run(warehouse, data_dir, DAILY_RULES, response_filter).drop(
        "sites_fetched"
    )


def backfill_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: Period = Period(),
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Backfill the history of ten feeds and return row and response counts for each table.

    A day whose request failed keeps its rows and is listed in `<feed>_failed_days`. Completed days
    are published incrementally, so an interrupted run can be resumed by rerunning it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = list(BACKFILL_RULES)
    backfill_options = {"period": period, "days_per_step": days_per_step}
    backfill_feed = partial(run_backfill, warehouse, data_dir, **backfill_options)
    run_concurrently(spark, backfill_feed, feeds)
    response_filter = f"run_kind = 'backfill' AND {_requested_period_filter(period)}"
    return summarize_run(warehouse, data_dir, feeds, response_filter).drop("table_name")


def _requested_period_filter(period: Period) -> str:
    return f"({period.holds('request_date')} OR {period.overlaps('request_date', 'last_date')})"


def _load(
    warehouse: Warehouse,
    data_dir: str,
    payloads: DataFrame,
    feed: Feed,
    rules: Sequence[WriteRule],
    period: Period = Period(),
) -> LoadReport:
    """Load a feed. Stock snapshots are seeded from the head office table; others start empty."""
    spark, seed_rows = warehouse.spark, None
    if feed is stock.STORE_BALANCES and has_table(spark, data_dir, feed.name):
        seed_rows = read_table(spark, data_dir, feed.name)
    return load_feed(warehouse, payloads, feed, rules, period, seed_rows)


def summarize_run(
    warehouse: Warehouse, data_dir: str, feeds: Collection[Feed], response_filter: str
) -> DataFrame:
    """Return each table's row count, with counts of its feed's responses matching the SQL filter."""
    site_key = ["feed", "site_id"]
    payloads = read_table(warehouse.spark, data_dir, "payloads").filter(response_filter)
    response_logs = warehouse.read_alike(
        [feed.response_log for feed in feeds], RESPONSE_COLUMNS
    )
    response_flags = payloads.selectExpr(*site_key, "false AS bad").union(
        response_logs.filter(f"failure IS NOT NULL AND {response_filter}").selectExpr(
            *site_key, "true"
        )
    )
    response_counts = aggregate(
        aggregate(
            response_flags, site_key, landed="count_if(NOT bad)", bad="count_if(bad)"
        ),
        ["feed"],
        responses="sum(landed)",
        bad_responses="sum(bad)",
        sites_fetched="count_if(bad < landed)",
    )
    tables = [table for feed in feeds for table in feed.tables]
    rows = warehouse.read_alike(tables, {"site_id": "bigint"})
    row_counts = aggregate(rows, ["table_name"], table_rows="count(*)")
    values_sql = ", ".join(f"('{table.name}', '{table.group}')" for table in tables)
    return (
        warehouse.spark.sql(f"VALUES {values_sql} AS tables(table_name, feed)")
        .join(response_counts, "feed", "left")
        .join(row_counts, "table_name", "left")
        .fillna(0)
    )
