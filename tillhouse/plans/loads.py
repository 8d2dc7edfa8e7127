"""One job per feed. Each loads responses from the landing table and returns the warehouse table.

Reference feeds such as products or staff replace each site's rows with its latest valid response.
Invalid responses change nothing, invalid records go to `<feed>_rejects`, and reruns are idempotent.
If `warehouse_dir` is omitted, the job creates a new warehouse in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import catalog, delivery, finance, servers, staff, stock
from tillhouse.feeds.spec import Feed
from tillhouse.plans.loader import load_feed, read_feed
from tillhouse.plans.rules import MergeByKey
from tillhouse.plans.runs import run_load
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table


def load_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the chart of accounts, excluding deleted accounts."""
    return _load(spark, data_dir, warehouse_dir, finance.ACCOUNTS)


def load_payment_types(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load payment types from the server's entities, excluding deleted ones."""
    return _load(spark, data_dir, warehouse_dir, finance.PAYMENT_TYPES)


def load_cash_shifts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load cash register sessions by opening date, replacing each fetched day."""
    return _load(spark, data_dir, warehouse_dir, finance.CASH_SHIFTS)


def load_counteragent_balances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load end-of-day balances by account, counteragent and department, replacing fetched days."""
    return _load(spark, data_dir, warehouse_dir, finance.COUNTERAGENT_BALANCES)


def load_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each site's products with their group and category IDs, excluding deleted products."""
    return _load(spark, data_dir, warehouse_dir, catalog.PRODUCTS)


def load_product_groups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each site's product group hierarchy, excluding deleted groups."""
    return _load(spark, data_dir, warehouse_dir, catalog.PRODUCT_GROUPS)


def load_product_categories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each site's product categories, excluding deleted ones."""
    return _load(spark, data_dir, warehouse_dir, catalog.PRODUCT_CATEGORIES)


def load_product_types(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each product's type, cooking place, unit and category name."""
    return _load(spark, data_dir, warehouse_dir, catalog.PRODUCT_TYPES)


def load_price_categories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load price categories. A strategy's value is its percent, falling back to delta, then 0."""
    return _load(spark, data_dir, warehouse_dir, catalog.PRICE_CATEGORIES)


def load_stores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the stores in each site's corporate structure."""
    return _load(spark, data_dir, warehouse_dir, stock.STORES)


def load_store_balances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load daily stock snapshots, seeded from head office, replacing each fetched site and day."""
    return _load(spark, data_dir, warehouse_dir, stock.STORE_BALANCES)


def load_store_operations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load stock documents, replacing each fetched day and rejecting records for other days."""
    return _load(spark, data_dir, warehouse_dir, stock.STORE_OPERATIONS)


def load_store_report_presets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load saved stock report filters, concatenating their transaction types into one string."""
    return _load(spark, data_dir, warehouse_dir, stock.STORE_REPORT_PRESETS)


def load_suppliers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load suppliers, including deleted ones, with whitespace stripped from every field."""
    return _load(spark, data_dir, warehouse_dir, stock.SUPPLIERS)


def load_employees(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load current employees with their first role and department, plus full lists of both."""
    return _load(spark, data_dir, warehouse_dir, staff.EMPLOYEES)


def load_employee_roles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load job roles with their hourly rates and salaries."""
    return _load(spark, data_dir, warehouse_dir, staff.EMPLOYEE_ROLES)


def load_employee_salaries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each employee's salary by effective date."""
    return _load(spark, data_dir, warehouse_dir, staff.EMPLOYEE_SALARIES)


def load_employee_availability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load employee availability intervals for the last four years."""
    return _load(spark, data_dir, warehouse_dir, staff.EMPLOYEE_AVAILABILITY)


def load_employee_shifts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the full history of scheduled shifts."""
    return _load(spark, data_dir, warehouse_dir, staff.EMPLOYEE_SHIFTS)


def load_schedule_types(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load shift templates with their start times and durations."""
    return _load(spark, data_dir, warehouse_dir, staff.SCHEDULE_TYPES)


def load_attendance_types(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load attendance types by code, excluding deleted ones."""
    return _load(spark, data_dir, warehouse_dir, staff.ATTENDANCE_TYPES)


def load_attendances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the first attendance record per ID. Insert-only, so open intervals stay open."""
    return _load(spark, data_dir, warehouse_dir, staff.ATTENDANCES)


def upsert_attendances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest attendance records from any run, so stored open intervals get closed."""
    warehouse = Warehouse(spark, warehouse_dir)
    payloads = read_table(spark, data_dir, "payloads")
    load_feed(
        warehouse, payloads, staff.ATTENDANCES, [MergeByKey(keep="last")], reread=True
    )
    return read_feed(warehouse, staff.ATTENDANCES)[0]


def load_delivery_consolidated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the servers' daily delivery totals; later fetches supersede earlier ones."""
    return _load(spark, data_dir, warehouse_dir, delivery.DELIVERY_CONSOLIDATED)


def load_delivery_couriers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the servers' courier report, one row per courier and metric, replacing fetched days."""
    return _load(spark, data_dir, warehouse_dir, delivery.DELIVERY_COURIERS)


def load_delivery_half_hour(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the servers' report by half hour and delivery type, replacing each fetched day."""
    return _load(spark, data_dir, warehouse_dir, delivery.DELIVERY_HALF_HOUR)


def load_delivery_loyalty(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load guest loyalty by region. Days are replaced only when both metric types were fetched."""
    return _load(spark, data_dir, warehouse_dir, delivery.DELIVERY_LOYALTY)


def load_delivery_regions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the servers' report by region. An empty response leaves existing rows unchanged."""
    return _load(spark, data_dir, warehouse_dir, delivery.DELIVERY_REGIONS)


def load_replications(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each department's last send and receive timestamps, with their UTC offsets."""
    return _load(spark, data_dir, warehouse_dir, servers.REPLICATIONS)


def load_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the event log, one row per attribute.

    Polls overlap, so events are deduplicated by keeping the first record. An event without
    attributes has one row, at position 0.
    """
    return _load(spark, data_dir, warehouse_dir, servers.EVENTS).fillna(
        {"attr_position": 0}
    )


def load_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load supplier invoices, one row per line item. A resent invoice replaces the earlier one.

    An invoice without valid line items has one row, at position 0.
    """
    return _load(spark, data_dir, warehouse_dir, stock.INVOICES).fillna(
        {"line_position": 0}
    )


def load_recipes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load dated recipes, one row per ingredient. A recipe without ingredients has one row."""
    return _load(spark, data_dir, warehouse_dir, catalog.RECIPES)


def _load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, feed: Feed
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    run_load(warehouse, data_dir, feed)
    if not feed.child_table:
        return read_feed(warehouse, feed)[0]
    parents, children = read_feed(warehouse, feed)
    return parents.join(
        children.drop(feed.day) if feed.day else children, list(feed.key), "left"
    )
