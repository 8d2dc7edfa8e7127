"""Purchasing reports, computed from supplier invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds.stock import INVOICES, SUPPLIERS
from tillhouse.functions.amounts import MONEY, QUANTITY, total
from tillhouse.operators.keys import aggregate, join_lookup
from tillhouse.session import new_folder_path
from tillhouse.sources.invoice_files import read_invoice_files, write_invoice_files
from tillhouse.sources.records import (
    filter_accepted,
    read_current_records,
    read_deduplicated_records,
    read_children,
    read_valid_children,
)
from tillhouse.sources.responses import get_valid_responses
from tillhouse.sources.tables import read_table


def supplier_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity, cost, average price and latest price per site, supplier and product.

    A resent invoice replaces the earlier version. `supplier_known` is false if the supplier is
    missing from the site's supplier list.
    """
    payloads = read_table(spark, data_dir, "payloads")
    invoices = read_deduplicated_records(
        payloads,
        INVOICES,
        "last",
        "supplier AS supplier_id",
        "date_incoming",
        "children",
    ).filter("supplier_id IS NOT NULL AND date_incoming IS NOT NULL")
    line_items = read_valid_children(invoices, INVOICES).withColumnRenamed(
        "product", "product_id"
    )
    purchases = aggregate(
        line_items.filter("product_id IS NOT NULL AND sum IS NOT NULL AND amount > 0"),
        ["site_id", "supplier_id", "product_id"],
        line_count="count(*)",
        total_amount=total("amount", QUANTITY),
        total_sum=total("sum", MONEY),
        last_price="max_by(price, struct(date_incoming, landed, child_position))",
    )
    product_names = read_table(spark, data_dir, "products").selectExpr(
        "id AS product_id", "name"
    )
    suppliers = read_current_records(
        payloads, SUPPLIERS, "id AS supplier_id", "true AS listed"
    )
    return (
        join_lookup(
            purchases, suppliers.drop("landed").distinct(), ["site_id", "supplier_id"]
        )
        .join(product_names, "product_id", "left")
        .selectExpr(
            "site_id",
            "supplier_id",
            "product_id",
            "name AS product_name",
            "listed IS NOT NULL AS supplier_known",
            "line_count",
            "total_amount",
            "total_sum",
            "double(total_sum) / double(total_amount) AS average_price",
            "last_price",
        )
    )


def scan_invoice_files(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive newly landed invoices as XML files and aggregate all purchases in the archive."""
    archive_dir = archive_dir or new_folder_path(spark, "invoices")
    payloads = read_table(spark, data_dir, "payloads")
    write_invoice_files(get_valid_responses(payloads, INVOICES), archive_dir)
    return purchases_in_files(spark, archive_dir)


def purchases_in_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count archived invoices, and count and sum their valid line items, per supplier and day.

    The files do not record ingestion order, so a resent invoice counts as a separate document.
    """
    invoices = filter_accepted(read_invoice_files(spark, archive_dir), INVOICES.records)
    line_items = read_children(invoices, INVOICES, keep_childless=True)
    is_valid_item = "child_position IS NOT NULL AND reasons IS NULL"
    return aggregate(
        line_items,
        ["supplier", "date_incoming"],
        documents="count_if(coalesce(child_position, 1) = 1)",
        item_count=f"count_if({is_valid_item})",
        total_sum=total(f"CASE WHEN {is_valid_item} THEN sum END", MONEY),
    )
