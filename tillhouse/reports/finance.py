"""Finance reports: ledger balances, balance snapshots and cash register totals."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds.finance import ACCOUNTS, CASH_SHIFTS, COUNTERAGENT_BALANCES
from tillhouse.functions.amounts import MONEY, total
from tillhouse.functions.parsing import parse_money_or_zero
from tillhouse.functions.times import Period
from tillhouse.operators.daily import compute_running_balances
from tillhouse.operators.hierarchy import compute_subtree_totals
from tillhouse.operators.keys import aggregate, deduplicate_by_key
from tillhouse.sources.records import (
    read_current_records,
    read_deduplicated_records,
    read_valid_records,
)
from tillhouse.sources.responses import get_latest_snapshot
from tillhouse.sources.tables import read_facts, read_table


def report_counteragent_balances(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(date(2025, 2, 1), date(2025, 3, 9)),
) -> DataFrame:
    """Compute forward-filled end-of-day balances per account, counteragent and department."""
    entries = read_facts(
        spark,
        data_dir,
        "ledger_entries",
        "site_id",
        "account",
        "coalesce(counteragent, '') AS counteragent",
        "department",
        "business_date",
        "entry_sum AS balance",
    )
    keys = ["site_id", "account", "counteragent", "department"]
    return compute_running_balances(
        entries, keys, "business_date", {"balance": MONEY}, period
    )


def counteragent_balances_as_of(
    spark: SparkSession,
    data_dir: str,
    known_at: datetime = datetime(2025, 3, 7, tzinfo=UTC),
) -> DataFrame:
    """Return point-in-time account balances, ignoring payloads fetched after `known_at`."""
    payloads = read_table(spark, data_dir, "payloads").filter(
        F.col("fetched_at") <= known_at
    )
    snapshots = get_latest_snapshot(payloads, COUNTERAGENT_BALANCES)
    return aggregate(
        read_valid_records(snapshots, COUNTERAGENT_BALANCES),
        ["site_id", "account", "business_date"],
        record_count="count(*)",
        balance=total("sum", MONEY),
    )


def account_tree_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's own ledger balance and its total including all descendants."""
    account_keys = ["site_id", "id"]
    account_records = read_current_records(
        read_table(spark, data_dir, "payloads"),
        ACCOUNTS,
        "id",
        "account_parent_id",
        "name",
    )
    entries = read_facts(
        spark, data_dir, "ledger_entries", "site_id", "account AS id", "entry_sum"
    )
    accounts = (
        deduplicate_by_key(
            account_records.filter("id IS NOT NULL"), account_keys, "first", "landed"
        )
        .join(
            aggregate(entries, account_keys, balance="sum(entry_sum)"),
            account_keys,
            "left",
        )
        .selectExpr(
            "concat(site_id, ':', id) AS node",
            "concat(site_id, ':', account_parent_id) AS parent",
            *account_keys,
            "name",
            "1L AS accounts",
            "cast(coalesce(balance, 0) AS decimal(38,2)) AS balance",
        )
    )
    return compute_subtree_totals(accounts, ["accounts", "balance"]).selectExpr(
        "site_id",
        "id AS account_id",
        "name AS account_name",
        "family_accounts AS account_count",
        f"cast(balance AS {MONEY}) AS own_balance",
        f"cast(family_balance AS {MONEY}) AS total_balance",
    )


def cash_shift_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales and cash shortfalls per site from the latest record of each session."""
    amount_cols = ["sales_cash", "sales_card", "sales_credit", "cash_diff"]
    sessions = read_deduplicated_records(
        read_table(spark, data_dir, "payloads"),
        CASH_SHIFTS,
        "last",
        "business_date",
        "close_date",
        *(f"{parse_money_or_zero(f'wire_{name}')} AS {name}" for name in amount_cols),
    )
    return aggregate(
        sessions.filter("business_date IS NOT NULL"),
        ["site_id", "business_date"],
        shift_count="count(*)",
        open_shifts="count_if(close_date IS NULL)",
        **{name: total(name, MONEY) for name in amount_cols},
        short_shifts="count_if(cash_diff < 0)",
    )
