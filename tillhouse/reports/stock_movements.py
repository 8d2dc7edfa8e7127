"""Reports built from stock document line items."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds.stock import STORE_REPORT_PRESETS
from tillhouse.functions.amounts import MONEY, QUANTITY, signed_amount, total
from tillhouse.functions.times import Period
from tillhouse.operators.daily import compute_running_balances
from tillhouse.operators.keys import aggregate, join_lookup
from tillhouse.session import checkpoint, materialize_with_metrics, save
from tillhouse.sources.records import read_current_records
from tillhouse.sources.tables import read_facts, read_table

_ITEM_KEY = ["site_id", "store_id", "product_id"]
_ITEM_KEY_NOT_NULL = "store_id IS NOT NULL AND product_id IS NOT NULL"
_DIRECTION = "coalesce(incoming, false) AS incoming"


def report_stock_balances(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(date(2025, 2, 1), date(2025, 3, 9)),
) -> DataFrame:
    """Return end-of-day quantity and value at cost per store and product.

    Balances are forward-filled over days with no movements.
    """
    lines = read_facts(
        spark,
        data_dir,
        "stock_movements",
        *_ITEM_KEY,
        "business_date",
        f"{signed_amount('amount')} AS amount",
        f"{signed_amount('line_cost')} AS stock_sum",
        where=_ITEM_KEY_NOT_NULL,
    )
    measures = {"amount": QUANTITY, "stock_sum": MONEY}
    return compute_running_balances(lines, _ITEM_KEY, "business_date", measures, period)


def report_store_operations(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Aggregate lines by document, transaction type and direction, excluding cost corrections.

    Includes the lines dated within `period` (all lines by default). If a descriptive column has
    conflicting values within a group, the minimum is used.
    """
    descriptive_columns = {
        "business_date": "business_date",
        "document_num": "document_num",
        "document_type": "document_type",
        "primary_store": "store_id",
        "secondary_account": "account_id",
        "document_comment": "document_comment",
    }
    operation_key = ["site_id", "document_id", "transaction_type"]
    lines = read_facts(
        spark,
        data_dir,
        "stock_movements",
        *operation_key,
        _DIRECTION,
        *descriptive_columns.values(),
        "line_sum",
        "line_cost",
        where=f"is_cost_correction IS NOT TRUE AND {period.limits(period.holds('business_date'))}",
    )
    operations = aggregate(
        lines,
        [*operation_key, "incoming"],
        **{name: f"min({source})" for name, source in descriptive_columns.items()},
        operation_sum=total("line_sum", MONEY),
        operation_cost=total("line_cost", MONEY),
    )
    # Window partitions stay small: each document now has at most two rows per transaction type.
    document_sum = "sum(operation_sum) OVER (PARTITION BY site_id, document_id)"
    return operations.selectExpr(
        "*", f"cast({document_sum} AS {MONEY}) AS document_sum"
    )


def report_store_operations_by_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's lines by document and product for each saved report filter (preset).

    Presets filter on direction and transaction type, both of which are grouping columns, so lines
    are aggregated once, before the join fans them out across the site's presets.
    """
    detail_columns = ["document_id", "product_id", "transaction_type"]
    aggregations = {
        "amount": total("amount", QUANTITY),
        "operation_sum": total("line_sum", MONEY),
        "operation_cost": total("line_cost", MONEY),
    }
    columns = [
        "site_id",
        *detail_columns,
        _DIRECTION,
        "amount",
        "line_sum",
        "line_cost",
    ]
    lines = read_facts(spark, data_dir, "stock_movements", *columns)
    presets = read_current_records(
        read_table(spark, data_dir, "payloads"),
        STORE_REPORT_PRESETS,
        "data_direction",
        "transaction_type_list",
    ).selectExpr(
        "site_id",
        "id AS preset_id",
        "transaction_type_list AS types",
        """explode(CASE data_direction WHEN 'IN' THEN array(true) WHEN 'OUT' THEN array(false)
                   ELSE array(true, false) END) AS incoming""",
    )
    preset_operations = checkpoint(
        aggregate(lines, ["site_id", *detail_columns, "incoming"], **aggregations)
        .join(presets, ["site_id", "incoming"])
        .filter("size(types) = 0 OR array_contains(types, transaction_type)")
        .select("site_id", "preset_id", *detail_columns, "incoming", *aggregations)
    )
    document_key = ["site_id", "preset_id", "document_id"]
    document_totals = aggregate(
        preset_operations, document_key, document_sum=total("operation_sum", MONEY)
    )
    return join_lookup(preset_operations, document_totals, document_key)


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes between consecutive daily snapshots that the day's movements do not explain.

    Opening, movement and closing amounts are unioned and summed in a single aggregation, so a
    product missing from any of the three counts as zero for that amount.
    """
    balances = read_table(spark, data_dir, "store_balances")
    snapshot_amounts = balances.filter(_ITEM_KEY_NOT_NULL).selectExpr(
        *_ITEM_KEY,
        f"try_cast(amount AS {QUANTITY}) AS amount",
        "stack(2, 'closing', business_date, 'opening', business_date + 1) AS (role, business_date)",
    )
    columns = [
        *_ITEM_KEY,
        f"{signed_amount('amount')} AS amount",
        "'moved' AS role",
        "business_date",
    ]
    movements = read_facts(
        spark, data_dir, "stock_movements", *columns, where=_ITEM_KEY_NOT_NULL
    )

    snapshot_dates = balances.select("site_id", "business_date").distinct()
    previous_date_expr = "lag(business_date) OVER (PARTITION BY site_id ORDER BY business_date) AS previous"
    consecutive_dates = snapshot_dates.selectExpr("*", previous_date_expr).filter(
        "previous + 1 = business_date"
    )
    amounts = aggregate(
        snapshot_amounts.unionByName(movements.drop("line_id")),
        [*_ITEM_KEY, "business_date"],
        **{
            f"{role}_amount": total(
                f"CASE role WHEN '{role}' THEN amount END", QUANTITY
            )
            for role in ("opening", "moved", "closing")
        },
    )
    discrepancy_expr = (
        f"cast(closing_amount - opening_amount - moved_amount AS {QUANTITY})"
    )
    return (
        amounts.filter(f"{discrepancy_expr} <> 0")
        .join(consecutive_dates, snapshot_dates.columns)
        .selectExpr(*amounts.columns, f"{discrepancy_expr} AS unexplained_amount")
    )


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, history_weeks: int = 2
) -> DataFrame:
    """Estimate days of stock cover per store and product, to support reordering.

    Divides each site's latest snapshot by the mean daily outflow over the `history_weeks` ending
    on the snapshot date. Cover is zero for a product that has outflow but is missing from the
    snapshot, and null for a product with no outflow.
    """
    balances = read_table(spark, data_dir, "store_balances")
    history_days = 7 * history_weeks
    latest_dates, metrics = materialize_with_metrics(
        save,
        aggregate(balances, ["site_id"], as_of="max(business_date)"),
        day="coalesce(min(unix_date(as_of)), 0)",
    )
    cutoff_filter = f"{_ITEM_KEY_NOT_NULL} AND business_date >= date_from_unix_date({metrics['day']})"
    stock_on_hand = balances.filter(cutoff_filter).selectExpr(
        *_ITEM_KEY,
        "business_date",
        f"try_cast(amount AS {QUANTITY}) AS amount",
        "true AS is_stock",
    )
    columns = [*_ITEM_KEY, "business_date", "amount", "false AS is_stock"]
    outflow_filter = f"{cutoff_filter} - {history_days - 1} AND incoming IS NOT TRUE"
    outflows = read_facts(
        spark, data_dir, "stock_movements", *columns, where=outflow_filter
    )
    recent_rows = join_lookup(
        stock_on_hand.unionByName(outflows.drop("line_id")), latest_dates, ["site_id"]
    ).filter(
        f"datediff(as_of, business_date) BETWEEN 0 AND if(is_stock, 0, {history_days - 1})"
    )
    items = aggregate(
        recent_rows,
        [*_ITEM_KEY, "as_of"],
        on_hand=total("CASE WHEN is_stock THEN amount END", QUANTITY),
        daily_use=f"{total('CASE WHEN NOT is_stock THEN amount END', 'double')} / {history_days}",
    )
    cover_expr = "CASE WHEN daily_use > 0 THEN greatest(on_hand, 0) / daily_use END"
    return items.selectExpr("*", f"{cover_expr} AS days_of_cover")
