"""Write rules: which of a feed's valid responses to load, and how to write their records.

Rules select responses by their log entries, before any body is parsed. Rules are idempotent:
applying one twice to the same responses produces the same table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from tillhouse.feeds.spec import Feed
from tillhouse.functions.times import Period
from tillhouse.operators.changes import Change, insert_missing, merge_by_key, replace
from tillhouse.operators.keys import (
    Keep,
    aggregate,
    semi_join,
    deduplicate_by_key,
    union_all,
)
from tillhouse.session import checkpoint
from tillhouse.sinks.warehouse import Draft, Table
from tillhouse.sources.coverage import requested_days_sql
from tillhouse.sources.responses import get_latest_responses

_SITE_DAY = ("site_id", "business_date")
_REQUEST = ("site_id", "request_date")


@dataclass(frozen=True)
class LoadBatch:
    """The valid responses selected by a rule, and their valid records."""

    feed: Feed
    responses: DataFrame
    rows: DataFrame
    period: Period

    def requested_days(self, *columns: str) -> DataFrame:
        days_sql = f"explode({requested_days_sql(self.period)}) AS business_date"
        return self.responses.selectExpr("site_id", days_sql, *columns)


@dataclass(frozen=True)
class WriteRule(ABC):
    """A write mode for the responses of one run kind, or of all kinds if `run_kind` is None."""

    run_kind: str | None = None

    # Load only the latest valid response per these columns, taking earlier loads into account.
    # If empty, all valid responses are loaded.
    latest_per: ClassVar[tuple[str, ...]] = ()
    # Whether a response replaces its requested days. If so, records for other days are rejected.
    replaces_requested_days: ClassVar[bool] = False
    # Whether a response can span several load periods, in which case a logged response is not
    # necessarily fully processed.
    spans_periods: ClassVar[bool] = False

    @property
    def applies_to(self) -> str:
        return f"run_kind = '{self.run_kind}'" if self.run_kind else "true"

    def choose(self, feed: Feed, responses: DataFrame) -> DataFrame:
        """Return the log entries of the responses to load."""
        return (
            get_latest_responses(responses, *self.latest_per)
            if self.latest_per
            else responses
        )

    @abstractmethod
    def change(self, batch: LoadBatch, draft: Draft) -> Change:
        """Compute the batch's inserts and deletes for the feed's table."""


class RefreshSites(WriteRule):
    """Fully refresh each site from its latest response. Sites without one are left unchanged."""

    latest_per = ("site_id",)

    def change(self, batch: LoadBatch, draft: Draft) -> Change:
        key = batch.feed.key
        rows = (
            deduplicate_by_key(batch.rows, key, "first", "landed")
            if key
            else batch.rows
        )
        return replace(rows, batch.responses.select("site_id"))


class ReplaceDay(WriteRule):
    """Replace each site and day with its latest response, even if that response is empty.

    A key that appears on several days is kept on the earliest; see `_resolve_key_conflicts`.
    """

    latest_per = _REQUEST
    replaces_requested_days = True

    def choose(self, feed: Feed, responses: DataFrame) -> DataFrame:
        selected = super().choose(feed, responses)
        return selected.selectExpr("* EXCEPT (last_date)", "request_date AS last_date")

    def change(self, batch: LoadBatch, draft: Draft) -> Change:
        if not batch.feed.key:
            return replace(batch.rows, batch.requested_days())
        flag_sql = "false AS from_history"
        candidates_change = replace(
            batch.rows.selectExpr("*", flag_sql), batch.requested_days(flag_sql)
        )
        return _resolve_key_conflicts(batch.feed, candidates_change, draft)


class FillFromHistory(WriteRule):
    """Backfill a keyed `ReplaceDay` feed with the first record of each key missing from all days."""

    spans_periods = True

    def change(self, batch: LoadBatch, draft: Draft) -> Change:
        feed = batch.feed
        # A record not dated within the requested range has no period, so every period includes it.
        in_request_range = f"{feed.day} BETWEEN request_date AND last_date"
        rows = batch.rows.filter(
            f"{batch.period.holds(feed.day)} OR ({in_request_range}) IS NOT TRUE"
        )
        rows = rows.selectExpr("*", "true AS from_history")
        existing = draft.published(_candidates_table(feed), rows)
        return _resolve_key_conflicts(
            feed, insert_missing(existing, rows, ["landed"]), draft
        )


@dataclass(frozen=True)
class ReplaceRange(WriteRule):
    """Replace the whole requested date range with each site's latest response.

    Records are deduplicated by key according to `keep`. The retained record also replaces any
    existing row with the same key on another day.
    """

    keep: Keep = "first"
    latest_per = ("site_id",)
    replaces_requested_days = True
    spans_periods = True

    def change(self, batch: LoadBatch, draft: Draft) -> Change:
        feed, days = batch.feed, batch.requested_days()
        rows = (
            deduplicate_by_key(batch.rows, feed.key, self.keep, "landed")
            if feed.key
            else batch.rows
        )
        rows = rows.filter(batch.period.holds(feed.day))
        existing = (
            draft.rows(feed.table) if feed.key and feed.day not in feed.key else None
        )
        if existing is None:
            return replace(rows, days)
        superseded = semi_join(
            existing.select(*feed.key, feed.day), rows.select(*feed.key)
        )
        return Change(rows, (days, superseded))


@dataclass(frozen=True)
class MergeByKey(WriteRule):
    """Upsert the first or last record per key in landing order, regardless of processing order.

    With `keep="first"` and records processed in landing order, this only inserts new keys.
    """

    keep: Keep = "last"

    def change(self, batch: LoadBatch, draft: Draft) -> Change:
        feed = batch.feed
        # If the key includes the date, it cannot match rows on other days, so those can be pruned.
        existing = draft.rows(feed.table, *[batch.rows] * (feed.day in feed.key))
        return merge_by_key(
            existing, batch.rows, feed.key, self.keep, "landed", feed.day
        )


class ReplaceReportedDays(WriteRule):
    """Replace each day with its latest complete request, for feeds fetched once per metric type.

    A request is complete once every metric type has a valid response, and it replaces only the days
    present in its rows. Each request's rows are also stored in `<feed>_by_request`, and its days in
    `<feed>_reported_days`. This buffers incomplete requests until the other metric types arrive,
    and lets a day fall back to an older request when a corrected response no longer includes it.
    """

    latest_per = (*_REQUEST, "asked_metric")

    def change(self, batch: LoadBatch, draft: Draft) -> Change:
        feed = batch.feed
        request_schema = {
            "site_id": "bigint",
            "request_date": "date",
            "asked_metric": "string",
        }
        name = feed.name
        request_table = Table(
            f"{name}_by_request", feed.table.columns | request_schema, name, feed.day
        )
        reported_days_table = Table(
            f"{name}_reported_days",
            request_schema | {feed.day: "date"},
            name,
            "request_date",
        )

        response_keys = batch.responses.select(*self.latest_per)
        reported_days = batch.rows.select(*reported_days_table.columns).distinct()
        existing = draft.published(reported_days_table, response_keys)
        superseded = ()
        draft.change(reported_days_table, replace(reported_days, response_keys))
        if existing is not None:
            superseded = (semi_join(existing, response_keys),)
            reported_days = reported_days.union(
                semi_join(existing, response_keys.select(*_REQUEST))
            )
        draft.change(request_table, Change(batch.rows, superseded))

        affected_days = checkpoint(reported_days.select(*_SITE_DAY).distinct())
        request_rows = semi_join(
            draft.rows(request_table, affected_days), affected_days
        )
        valid_responses = draft.rows(feed.response_log, request_rows).filter(
            f"usable AND {self.applies_to}"
        )
        requests = aggregate(
            valid_responses, _REQUEST, metrics="size(collect_set(asked_metric))"
        )
        complete_requests = requests.filter(f"metrics = {len(feed.metric_types)}").drop(
            "metrics"
        )
        candidates = semi_join(request_rows, complete_requests)
        return replace(_filter_latest_request(candidates, candidates), affected_days)


class ReplaceReportedRange(WriteRule):
    """Replace the date range of each complete request, for feeds fetched once per metric type.

    If a request's responses have requested ranges of different lengths, the shortest is used.
    """

    latest_per = (*_REQUEST, "asked_metric")
    replaces_requested_days = True
    spans_periods = True

    def choose(self, feed: Feed, responses: DataFrame) -> DataFrame:
        selected = super().choose(feed, responses)
        request_window = "OVER (PARTITION BY site_id, request_date)"
        flagged_responses = selected.selectExpr(
            "* EXCEPT (last_date)",
            f"min(last_date) {request_window} AS last_date",
            f"count(*) {request_window} = {len(feed.metric_types)} AS complete",
        )
        return flagged_responses.filter("complete").drop("complete")

    def change(self, batch: LoadBatch, draft: Draft) -> Change:
        rows = _filter_latest_request(batch.rows, batch.requested_days("request_date"))
        return replace(rows, batch.requested_days())


def _candidates_table(feed: Feed) -> Table:
    columns = {**feed.table.columns, "from_history": "boolean"}
    return Table(f"{feed.name}_claims", columns, feed.name, feed.day)


def _resolve_key_conflicts(feed: Feed, change: Change, draft: Draft) -> Change:
    """Apply a change to `<feed>_claims` and reselect the row to keep for each affected key.

    That table stores every candidate record for a key. The earliest day ranks first, and history
    records rank last. If a corrected response drops the selected record, the next candidate is used.
    """
    table = _candidates_table(feed)
    order_by = f"struct(from_history, if(from_history, NULL, {feed.day}), landed)"
    existing = draft.rows(table)
    draft.change(table, change)
    if existing is None:
        return Change(
            deduplicate_by_key(draft.rows(table), feed.key, "first", order_by)
        )
    affected = [
        change.added,
        *(semi_join(existing, delete_keys) for delete_keys in change.removed),
    ]
    keys = checkpoint(union_all(rows.select(*feed.key) for rows in affected).distinct())
    deduplicated = deduplicate_by_key(
        semi_join(draft.rows(table), keys), feed.key, "first", order_by
    )
    return replace(deduplicated, semi_join(existing.select(*feed.key, feed.day), keys))


def _filter_latest_request(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep only the rows from the latest candidate request for each site and day."""
    return semi_join(
        rows, aggregate(candidates, _SITE_DAY, request_date="max(request_date)")
    )
