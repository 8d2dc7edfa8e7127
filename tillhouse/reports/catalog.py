"""Reports on products, groups and categories, read from a landing directory or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds.catalog import PRODUCTS
from tillhouse.operators.keys import aggregate, deduplicate_by_key
from tillhouse.plans.head_office import read_staging
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.records import read_valid_records
from tillhouse.sources.responses import get_latest_valid_responses
from tillhouse.sources.tables import read_table

TRACKED_COLUMNS = ("code", "name", "type", "num", "parent_id", "category_id")
PRODUCT_HISTORY = Table(
    "product_history",
    {
        "site_id": "bigint",
        "product_id": "string",
        "valid_from": "date",
        "valid_to": "date",
    }
    | dict.fromkeys(["end_reason", *TRACKED_COLUMNS], "string"),
    "product_history",
)


def distinct_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct product names, using exact string comparison."""
    return read_staging(spark, data_dir, "products").select("name").distinct()


def products_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name, type and category name, excluding uncategorized products."""
    return (
        read_staging(spark, data_dir, "products")
        .join(_read_category_names(spark, data_dir), "category_id")
        .selectExpr("name AS product_name", "product_type", "category_name")
    )


def product_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per category name, sorted by descending count."""
    products = read_staging(spark, data_dir, "products")
    counts_by_id = aggregate(products, ["category_id"], products="count(*)")
    counts_with_names = counts_by_id.join(
        _read_category_names(spark, data_dir), "category_id"
    )
    counts = aggregate(
        counts_with_names, ["category_name"], product_count="sum(products)"
    )
    return counts.orderBy(F.desc("product_count"), "category_name")


def product_count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per relation and group name, sorted by descending count within each relation.

    `members` are the products in a group; `siblings` are those that share its parent. Products are
    pre-aggregated by parent to avoid a many-to-many join, which would explode the row count for
    parents with many groups and products.
    """
    counts_by_parent = aggregate(
        read_staging(spark, data_dir, "products"), ["parent_id"], products="count(*)"
    )
    groups = read_staging(spark, data_dir, "product_groups").selectExpr(
        "stack(2, 'members', id, 'siblings', parent) AS (relation, parent_id)",
        "name AS group_name",
    )
    group_counts = groups.join(counts_by_parent, "parent_id")
    counts = aggregate(
        group_counts, ["relation", "group_name"], product_count="sum(products)"
    )
    return counts.orderBy("relation", F.desc("product_count"), "group_name")


def product_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, store and return the SCD Type 2 history of each site's products.

    Each day's latest valid response is treated as a snapshot; days without one are ignored.
    `valid_to` is the date of the first snapshot in which the product is `changed` or `removed`.
    """
    snapshot_key = ["site_id", "request_date"]
    responses = get_latest_valid_responses(
        read_table(spark, data_dir, "payloads"), PRODUCTS, snapshot_key
    )
    next_date_sql = "lead(request_date) OVER (PARTITION BY site_id ORDER BY request_date) AS following"
    records = read_valid_records(responses, PRODUCTS).selectExpr(
        *snapshot_key,
        "id AS product_id",
        "record_position",
        f"struct({', '.join(TRACKED_COLUMNS)}) AS state",
    )
    snapshots = deduplicate_by_key(
        records, [*snapshot_key, "product_id"], "first", "record_position"
    ).join(responses.selectExpr(*snapshot_key, next_date_sql), snapshot_key)
    # Each window partition has at most one row per day.
    product_window = "OVER (PARTITION BY site_id, product_id ORDER BY request_date)"
    flagged_rows = snapshots.selectExpr(
        "*",
        f"NOT (lag(following) {product_window} <=> request_date AND lag(state) {product_window} <=> state) AS opens",
        f"lead(request_date) {product_window} <=> following AS listed_next",
    ).selectExpr(
        "*", f"max(if(opens, request_date, NULL)) {product_window} AS valid_from"
    )
    versions = deduplicate_by_key(
        flagged_rows, ["site_id", "product_id", "valid_from"], "last", "request_date"
    )
    reason_sql = (
        "CASE WHEN following IS NOT NULL THEN if(listed_next, 'changed', 'removed') END"
    )
    history = versions.selectExpr(
        "*", "following AS valid_to", f"{reason_sql} AS end_reason", "state.*"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.overwrite({PRODUCT_HISTORY: history})
    return warehouse.read(PRODUCT_HISTORY)


def _read_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = read_staging(spark, data_dir, "product_categories")
    return categories.selectExpr("id AS category_id", "name AS category_name")
