"""Validate landed responses, select the latest per key, and parse their request parameters.

A response is valid if its status is 200 and its body is a single well-formed document in the feed's
format. A valid response may contain no records. Landing order is fetch time, then payload id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.feeds.spec import Feed, Format
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.session import materialize_with_metrics, save
from tillhouse.sources import json_bodies, xml_bodies

LANDING_ORDER = "struct(fetched_at, payload_id)"

# The request's `name=value` pairs, deduplicated and sorted so parameter order does not matter.
PARAM_PAIRS = (
    "sort_array(array_distinct(array_remove(split(coalesce(params, ''), '&'), '')))"
)

_FAILURE_REASON_SQL = """
    CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
         WHEN body IS NULL OR body = '' THEN 'empty'
         WHEN NOT well_formed THEN 'malformed' END AS failure"""


def get_body_parser(feed: Feed) -> ModuleType:
    return {Format.XML: xml_bodies, Format.JSON: json_bodies}[feed.format]


def validate_responses(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's responses with its envelope fields and `failure` and `usable` columns.

    `failure` is null for valid responses; `body` is null for invalid ones. A valid response is
    usable unless it has no records and the feed sets `ignore_empty`, or it matches none of the
    feed's metric types. Responses are exploded to one row per matching `asked_metric`.
    """
    parser = get_body_parser(feed)
    columns = [column for column in payloads.columns if column != "body"]
    columns += [
        _FAILURE_REASON_SQL,
        "CASE WHEN status = 200 AND well_formed THEN body END AS body",
    ]
    for field in feed.envelope:
        columns.append(f"{field.form.parse(f'wire_{field.name}')} AS {field.name}")
    usable_sql = "failure IS NULL"
    if feed.ignore_empty:
        usable_sql += f" AND (size({parser.records('body', feed.records)}) > 0) IS TRUE"
    if feed.metric_types:
        columns.append(f"explode_outer({requested_metrics_sql(feed)}) AS asked_metric")
        usable_sql += " AND asked_metric IS NOT NULL"
    inspect_sql = parser.inspect("body", feed.records, feed.envelope)
    validated = _inspect_responses(
        payloads, [feed], parser.resolved("body"), inspect_sql
    ).selectExpr(*columns)
    return validated.selectExpr("*", f"{usable_sql} AS usable")


def response_log(payloads: DataFrame, feeds: Collection[Feed]) -> DataFrame:
    """Validate responses for multiple feeds in one scan, adding `failure` and dropping `body`."""

    def build_case_sql(build_sql: Callable[[Feed], str]) -> str:
        feeds_by_sql = defaultdict(list)
        for feed in feeds:
            feeds_by_sql[build_sql(feed)].append(feed)
        branches = (
            f"WHEN {_feed_filter(group)} THEN {sql}"
            for sql, group in feeds_by_sql.items()
        )
        return f"CASE {' '.join(branches)} END"

    body_sql = build_case_sql(lambda feed: get_body_parser(feed).resolved("body"))
    inspect_sql = build_case_sql(
        lambda feed: get_body_parser(feed).inspect("body", feed.records)
    )
    inspected = _inspect_responses(payloads, feeds, body_sql, inspect_sql)
    return inspected.selectExpr(*payloads.columns, _FAILURE_REASON_SQL).drop("body")


def get_valid_responses(payloads: DataFrame, feed: Feed) -> DataFrame:
    return (
        validate_responses(payloads, feed)
        .filter("usable")
        .drop("failure", "status", "usable")
    )


def repartition_responses(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Rebalance a feed's responses into evenly sized partitions.

    Bodies compress so well that one input split can hold a whole feed, and parsing them costs far
    more than shuffling them.
    """
    return payloads.filter(_feed_filter([feed])).hint("rebalance", "payload_id")


def get_latest_responses(responses: DataFrame, *keys: str) -> DataFrame:
    """Return the latest response for each key, by landing order."""
    return deduplicate_by_key(responses, keys, "last", LANDING_ORDER)


def get_latest_valid_responses(
    payloads: DataFrame,
    feed: Feed,
    keys: Sequence[str] = ("site_id",),
    order: str = LANDING_ORDER,
) -> DataFrame:
    """Return the latest valid response for each key, keeping bodies out of the sort.

    Responses are ranked by their metadata columns, and only the latest per key is validated. Older
    responses are validated only for keys whose latest response is unusable.
    """
    successful = payloads.filter(f"{_feed_filter([feed])} AND status = 200")

    def get_latest_ids(responses: DataFrame) -> DataFrame:
        ranked = responses.selectExpr(*keys, "payload_id", f"{order} AS rank")
        return deduplicate_by_key(ranked, keys, "last", "rank").select("payload_id")

    latest = validate_responses(
        successful.join(save(get_latest_ids(successful)), "payload_id"), feed
    )
    validated, metrics = materialize_with_metrics(
        save, latest.select(*keys, "payload_id", "usable"), bad="count_if(NOT usable)"
    )
    selected_ids = validated.filter("usable").select("payload_id")
    if metrics["bad"]:
        fallbacks = successful.join(
            validated.filter("NOT usable").select(*keys), list(keys)
        )
        selected_ids = selected_ids.union(
            save(get_latest_ids(get_valid_responses(fallbacks, feed)))
        )
    return join_bodies(selected_ids, successful, feed)


def join_bodies(selected: DataFrame, payloads: DataFrame, feed: Feed) -> DataFrame:
    """Join the body and other missing payload columns onto rows that reference valid responses."""
    missing_columns = [
        name for name in payloads.columns if name not in (*selected.columns, "body")
    ]
    body_sql = f"{get_body_parser(feed).resolved('body')} AS body"
    responses = payloads.filter(_feed_filter([feed])).select(
        "payload_id", *missing_columns, "body"
    )
    return responses.join(selected, "payload_id").selectExpr(
        "* EXCEPT (status, body)", body_sql
    )


def get_latest_snapshot(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return each site's latest valid response, ordered by request date, then landing order."""
    return get_latest_valid_responses(
        payloads, feed, order=f"struct(request_date, {LANDING_ORDER})"
    )


def requested_metrics_sql(feed: Feed) -> str:
    """Build SQL for a response's requested metric types, or `['']` if the feed has none."""
    if not feed.metric_types:
        return "array('')"
    types = ", ".join(f"'{name}'" for name in feed.metric_types)
    return f"filter(array({types}), m -> array_contains({PARAM_PAIRS}, concat('metricType=', m)))"


def _inspect_responses(
    payloads: DataFrame, feeds: Collection[Feed], body_sql: str, inspect_sql: str
) -> DataFrame:
    responses = payloads.filter(_feed_filter(feeds)).selectExpr(
        "* EXCEPT (body)", f"{body_sql} AS body"
    )
    # Use a generator to parse each response once: Catalyst cannot duplicate it into a filter.
    return responses.selectExpr("*", f"inline({inspect_sql})")


def _feed_filter(feeds: Collection[Feed]) -> str:
    names = ", ".join(f"'{feed.name}'" for feed in feeds)
    return f"feed IN ({names})"
