"""Schemas and readers for input tables, stored as `<folder>/<name>.parquet` (file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import HadoopPath
from tillhouse.session import configure_session

SCHEMAS = {
    "payloads": """
        payload_id bigint, site_id bigint, feed string, run_kind string, request_date date,
        last_date date, params string, fetched_at timestamp, status int, body string""",
    "stores": """
        id string, site_id bigint, parent_id string, code string, name string, store_type string""",
    "products": """
        id string, code string, name string, product_type string, num string, parent_id string,
        category_id string""",
    "product_groups": """
        id string, name string, description string, code string, num string, parent string,
        deleted boolean""",
    "product_categories": "id string, name string, deleted boolean",
    "store_balances": """
        site_id bigint, business_date date, store_id string, product_id string, amount double,
        stock_sum double""",
    "stock_movements": """
        line_id bigint, site_id bigint, document_id string, document_num string,
        document_type string, document_comment string, transaction_type string, store_id string,
        product_id string, account_id string, business_date date, incoming boolean,
        is_cost_correction boolean, amount decimal(18,3), line_sum decimal(18,2),
        line_cost decimal(18,2), received_at timestamp_ntz""",
    "delivery_orders": """
        order_id bigint, site_id bigint, customer_id bigint, delivery_type string, courier string,
        trip_id bigint, region string, opened_at timestamp_ntz, cooked_at timestamp_ntz,
        cut_at timestamp_ntz, sent_at timestamp_ntz, delivered_at timestamp_ntz,
        revenue decimal(18,2), order_cost decimal(18,2), dish_amount decimal(18,3),
        received_at timestamp_ntz""",
    "order_items": """
        item_id bigint, order_id bigint, product_id string, amount decimal(18,3),
        received_at timestamp_ntz""",
    "ledger_entries": """
        entry_id bigint, site_id bigint, account string, counteragent string, department string,
        business_date date, entry_sum decimal(18,2), received_at timestamp_ntz""",
    "revenue_plan": "site_id bigint, business_date date, planned_revenue decimal(18,2)",
}

# Sites export some facts more than once. Rows that share one of these ids are exact duplicates.
FACT_IDS = {
    "stock_movements": "line_id",
    "delivery_orders": "order_id",
    "order_items": "item_id",
    "ledger_entries": "entry_id",
}


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return (HadoopPath(spark, folder) / f"{name}.parquet").exists()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{folder}/{name}.parquet")
    )


def read_facts(
    spark: SparkSession, folder: str, name: str, *columns: str, where: str = "true"
) -> DataFrame:
    """Read deduplicated facts, selecting the id column and the given SQL expressions.

    Only the selected columns are shuffled for deduplication, and including the id avoids skew.
    """
    facts = read_table(spark, folder, name).filter(where)
    return facts.selectExpr(FACT_IDS[name], *columns).distinct()


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read the table as a stream that picks up new files as they arrive."""
    table_path = HadoopPath(spark, folder) / f"{name}.parquet"
    # The file stream source requires a directory or a glob, so use a glob for a single file.
    path = table_path.path if table_path.is_folder() else f"{folder}/{{{name}.parquet}}"
    reader = configure_session(spark).readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
