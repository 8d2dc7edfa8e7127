"""Data quality checks for landed responses and stored tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS
from tillhouse.feeds.delivery import DELIVERY_HALF_HOUR
from tillhouse.feeds.finance import CASH_SHIFTS, COUNTERAGENT_BALANCES
from tillhouse.feeds.spec import Feed
from tillhouse.feeds.staff import ATTENDANCES
from tillhouse.feeds.stock import STORE_BALANCES, STORE_OPERATIONS
from tillhouse.functions.times import Period
from tillhouse.operators.integrity import (
    ForeignKey,
    find_foreign_key_violations,
    find_duplicate_keys,
)
from tillhouse.operators.keys import aggregate, join_lookup, union_all
from tillhouse.plans.runs import BACKFILL_RULES, DAILY_RULES
from tillhouse.session import (
    checkpoint,
    materialize_with_metrics,
    run_concurrently,
    save,
)
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.coverage import build_request_grid, find_uncovered_days
from tillhouse.sources.records import find_field_errors, read_records
from tillhouse.sources.responses import (
    LANDING_ORDER,
    PARAM_PAIRS,
    requested_metrics_sql,
    validate_responses,
    get_valid_responses,
    response_log,
    repartition_responses,
    join_bodies,
)
from tillhouse.sources.tables import FACT_IDS, read_table

logger = logging.getLogger(__name__)

LARGE_FEEDS = (
    ATTENDANCES,
    CASH_SHIFTS,
    COUNTERAGENT_BALANCES,
    STORE_BALANCES,
    STORE_OPERATIONS,
)

KEYED_FACTS = ("stock_movements", "delivery_orders", "ledger_entries")

FOREIGN_KEYS = (
    ForeignKey("store_balances", "store_id", "stores", nullable=False),
    ForeignKey("store_balances", "product_id", "products", nullable=False),
    ForeignKey("stock_movements", "store_id", "stores", nullable=False),
    ForeignKey("stock_movements", "product_id", "products", nullable=False),
    ForeignKey("products", "parent_id", "product_groups"),
    ForeignKey("products", "category_id", "product_categories"),
    ForeignKey("product_groups", "parent", "product_groups"),
)

ACCEPTED_SESSIONS = Table(
    "accepted_cash_shifts", CASH_SHIFTS.table.columns, "cash_shift_quarantine"
)
QUARANTINED_SESSIONS = Table(
    "quarantined_cash_shifts",
    {
        "payload_id": "bigint",
        "record_position": "int",
        "site_id": "bigint",
        "id": "string",
        "reasons": "string",
        "raw": "string",
    },
    "cash_shift_quarantine",
)


def bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed, empty or malformed responses and whether the same request ever succeeded.

    Invoice requests do not identify a document, so `recovered` is null for them.
    """
    request_keys = ["site_id", "feed", "run_kind", "request_date", "last_date", "pairs"]
    responses = checkpoint(
        response_log(
            read_table(spark, data_dir, "payloads"), FEEDS.values()
        ).selectExpr(
            "* EXCEPT (params, fetched_at)", f"array_join({PARAM_PAIRS}, '&') AS pairs"
        )
    )
    successful_requests = (
        responses.filter("failure IS NULL")
        .selectExpr(*request_keys, "true AS answered")
        .distinct()
    )
    return join_lookup(
        responses.filter("failure IS NOT NULL"), successful_requests, request_keys
    ).selectExpr(
        "payload_id",
        "site_id",
        "feed",
        "run_kind",
        "request_date",
        "status",
        "failure AS reason",
        "CASE WHEN feed <> 'invoices' THEN answered IS NOT NULL END AS recovered",
    )


def backfill_gaps(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(date(2025, 2, 24), date(2025, 3, 9)),
) -> DataFrame:
    """Find the sites and days in a period that the backfill must refetch, with failed attempts.

    The half-hourly feed's backfill excludes the last day of the period.
    """
    payloads = read_table(spark, data_dir, "payloads")
    feed_periods = {
        feed: period
        for feed in BACKFILL_RULES
        if feed.day and feed != DELIVERY_HALF_HOUR
    }
    if period.first < period.last:
        feed_periods[DELIVERY_HALF_HOUR] = Period(
            period.first, period.last - timedelta(1)
        )
    expected_requests = build_request_grid(
        payloads.select("site_id").distinct(), feed_periods
    )
    return find_uncovered_days(
        response_log(payloads, feed_periods), feed_periods, period, expected_requests
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each site's daily feeds lag behind the latest daily run.

    A failed or missing response leaves stored rows unchanged, so a persistently failing feed is
    not visible elsewhere. `last_good_date` and `days_behind` are null if the feed never succeeded.
    A day is complete only once all its requests have succeeded, as nothing is loaded until then.
    """
    daily_payloads = read_table(spark, data_dir, "payloads").filter(
        "run_kind = 'daily'"
    )
    sites, observed_metrics = materialize_with_metrics(
        checkpoint,
        aggregate(daily_payloads, ["site_id"], day="max(request_date)"),
        day="string(max(day))",
    )
    feed_names = ", ".join(f"'{feed.name}'" for feed in DAILY_RULES)
    metric_feeds = [feed for feed in DAILY_RULES if feed.metric_types]
    requested_cases = " ".join(
        f"WHEN '{feed.name}' THEN {requested_metrics_sql(feed)}"
        for feed in metric_feeds
    )
    required_count_cases = " ".join(
        f"WHEN '{feed.name}' THEN {len(feed.metric_types)}" for feed in metric_feeds
    )
    received_expr = f"collect_set(CASE feed {requested_cases} ELSE array('') END) FILTER (WHERE failure IS NULL)"
    daily_status = aggregate(
        response_log(daily_payloads, DAILY_RULES),
        ["site_id", "feed", "request_date"],
        bad="count(failure)",
        complete=f"size(array_distinct(flatten({received_expr}))) = CASE feed {required_count_cases} ELSE 1 END",
    )
    feed_status = aggregate(
        daily_status,
        ["site_id", "feed"],
        bad_responses="sum(bad)",
        last_good_date="max(request_date) FILTER (WHERE complete)",
    )
    return (
        sites.selectExpr("site_id", f"explode(array({feed_names})) AS feed")
        .join(feed_status, ["site_id", "feed"], "left")
        .fillna({"bad_responses": 0})
        .withColumn(
            "days_behind", F.datediff(F.lit(observed_metrics["day"]), "last_good_date")
        )
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and valid and invalid records per large feed, run kind and request date.

    Records are counted in each site's latest valid response, matching what a load would read.
    """
    payloads = read_table(spark, data_dir, "payloads")
    request_keys = ["feed", "run_kind", "request_date"]
    columns = [*request_keys, "landed_count", "bad_count"]

    def validate_feed(feed: Feed) -> DataFrame:
        site_stats = aggregate(
            validate_responses(payloads, feed),
            [*request_keys, "site_id"],
            landed_count="count(*)",
            bad_count="count(failure)",
            payload_id=f"max_by(payload_id, {LANDING_ORDER}) FILTER (WHERE usable)",
        )
        site_stats = save(site_stats)
        records = read_records(join_bodies(site_stats, payloads, feed), feed)
        return site_stats.selectExpr(
            *columns, "true AS is_site", "NULL AS reasons"
        ).union(records.selectExpr(*columns, "false", "reasons"))

    return aggregate(
        union_all(run_concurrently(spark, validate_feed, LARGE_FEEDS)),
        request_keys,
        responses="sum(landed_count) FILTER (WHERE is_site)",
        bad_responses="sum(bad_count) FILTER (WHERE is_site)",
        sites_loaded="count_if(is_site AND bad_count < landed_count)",
        valid_records="count_if(NOT is_site AND reasons IS NULL)",
        invalid_records="count_if(NOT is_site AND reasons IS NOT NULL)",
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and missing values per site, feed and field to trace bad data to its server.

    Includes all records and child records of every valid response, whether or not it was loaded.
    """
    payloads = read_table(spark, data_dir, "payloads")
    error_keys = ["site_id", "feed", "record_level", "field_name", "reason"]

    def count_errors_per_response(feed: Feed) -> DataFrame:
        # Clear the metric types so that a response covering two of them is read only once.
        responses = validate_responses(
            repartition_responses(payloads, feed), replace(feed, metric_types=())
        )
        errors = find_field_errors(
            responses.filter("failure IS NULL").drop("status"), feed
        )
        return checkpoint(
            aggregate(
                errors, [*error_keys, "payload_id"], n="count(*)", text="min(text)"
            )
        )

    return aggregate(
        union_all(run_concurrently(spark, count_errors_per_response, FEEDS.values())),
        error_keys,
        record_count="sum(n)",
        response_count="count(*)",
        example_value="min(text)",
    )


def cash_shift_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate all landed register sessions and return the rejected ones with every reason.

    Each record is written to exactly one of `accepted_cash_shifts` and
    `quarantined_cash_shifts`; the quarantine table also stores the raw values.
    """
    responses = get_valid_responses(
        read_table(spark, data_dir, "payloads"), CASH_SHIFTS
    )
    # Each window partition is limited to a single response.
    id_window = "OVER (PARTITION BY payload_id, id)"
    first_valid_position = (
        f"min(if(reasons IS NULL, record_position, NULL)) {id_window}"
    )
    rules = {
        "missing_id": "contains(reasons, 'missing:id')",
        "bad_integer": "contains(reasons, 'bad_integer:')",
        "too_long": "contains(reasons, 'too_long:')",
        "repeated_id": f"record_position > {first_valid_position}",
    }
    reason_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{reason}' END"
        for reason, condition in rules.items()
    )
    warehouse = Warehouse(spark, warehouse_dir)
    sessions = checkpoint(
        read_records(responses, CASH_SHIFTS).selectExpr(
            *ACCEPTED_SESSIONS.columns,
            "payload_id",
            "record_position",
            f"concat_ws(',', {reason_exprs}) AS reasons",
            "raw",
        )
    )
    row_counts = warehouse.overwrite(
        {
            ACCEPTED_SESSIONS: sessions.filter("reasons = ''"),
            QUARANTINED_SESSIONS: sessions.filter("reasons <> ''"),
        }
    )
    accepted_count = row_counts[ACCEPTED_SESSIONS]
    rejected_count = row_counts[QUARANTINED_SESSIONS]
    logger.info(
        "%d register sessions accepted, %d rejected", accepted_count, rejected_count
    )
    return warehouse.read(QUARANTINED_SESSIONS).drop("raw")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and orphaned or missing foreign keys in the stored tables."""
    table_names = {
        *KEYED_FACTS,
        *(name for fk in FOREIGN_KEYS for name in (fk.table, fk.target)),
    }
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    duplicates = [
        find_duplicate_keys(tables[name], name, FACT_IDS[name]) for name in KEYED_FACTS
    ]
    return union_all([*duplicates, find_foreign_key_violations(tables, FOREIGN_KEYS)])
