"""Backfill coverage checks by site and date."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from tillhouse.feeds.spec import Feed
from tillhouse.functions.times import Period, date_literal, date_sequence
from tillhouse.operators.keys import aggregate
from tillhouse.sources.responses import requested_metrics_sql

_REQUEST = ("site_id", "feed", "business_date", "metric_type")


def requested_days_sql(period: Period) -> str:
    """Return SQL for the array of a response's requested dates that fall within `period`."""
    return date_sequence(
        f"greatest(request_date, {date_literal(period.first)})",
        f"least(last_date, {date_literal(period.last)})",
    )


def build_request_grid(sites: DataFrame, periods: Mapping[Feed, Period]) -> DataFrame:
    """Build every site, feed, date and metric type combination that a complete backfill covers."""
    request_structs = ", ".join(
        f"struct('{feed.name}' AS feed, '{metric}' AS metric_type, {period.days()} AS days)"
        for feed, period in periods.items()
        for metric in feed.metric_types or ("",)
    )
    return sites.selectExpr("site_id", f"inline(array({request_structs}))").selectExpr(
        "site_id", "feed", "explode(days) AS business_date", "metric_type"
    )


def find_uncovered_days(
    response_log: DataFrame,
    feeds: Collection[Feed],
    period: Period = Period(),
    expected: DataFrame | None = None,
) -> DataFrame:
    """Find the requested dates, or the `expected` ones if given, with no valid backfill response.

    `attempts` is the number of failed responses for the date.
    """
    metric_cases = " ".join(
        f"WHEN '{feed.name}' THEN {requested_metrics_sql(feed)}" for feed in feeds
    )
    responses = (
        response_log.filter("run_kind = 'backfill'")
        .selectExpr("*", f"explode(CASE feed {metric_cases} END) AS metric_type")
        .selectExpr("*", f"explode({requested_days_sql(period)}) AS business_date")
        .selectExpr(
            *_REQUEST, "failure IS NULL AS good", f"{expected is None} AS wanted"
        )
    )
    if expected is not None:
        responses = responses.union(
            expected.selectExpr(*_REQUEST, "NULL AS good", "true AS wanted")
        )
    daily_coverage = aggregate(
        responses,
        _REQUEST,
        attempts="count_if(NOT good)",
        missing="bool_or(wanted) AND count_if(good) = 0",
    )
    return daily_coverage.filter("missing").drop("missing")
