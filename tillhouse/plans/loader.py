"""Load a single feed: validate new responses, parse the selected ones, and publish the changes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.feeds.spec import Feed
from tillhouse.functions.times import Period
from tillhouse.operators.changes import Change, insert_missing
from tillhouse.operators.keys import semi_join, not_matching, deduplicate_by_key
from tillhouse.plans.rules import LoadBatch, WriteRule
from tillhouse.session import materialize_with_metrics, temporary_steps, collect_metrics
from tillhouse.sinks.warehouse import Draft, Table, Warehouse
from tillhouse.sources.coverage import find_uncovered_days
from tillhouse.sources.records import (
    filter_without_pushdown,
    read_children,
    read_records,
    read_valid_children,
)
from tillhouse.sources.responses import validate_responses, join_bodies

logger = logging.getLogger(__name__)

_REJECT_KEY = ("payload_id", "record_position", "child_position")


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load, excluding responses already processed by earlier loads."""

    feed: str
    bad_responses: int
    inserted: dict[str, int]
    rejected: int
    failed_days: int


def load_feed(
    warehouse: Warehouse,
    payloads: DataFrame,
    feed: Feed,
    rules: Sequence[WriteRule],
    period: Period = Period(),
    seed_rows: DataFrame | None = None,
    reread: bool = False,
) -> LoadReport:
    """Apply the rules in order to a feed's responses and publish all of its tables atomically.

    Unless `reread` is set, responses already in the feed's response log are skipped, and nothing is
    written if there are no new ones. A backfill does not modify days outside `period`, and a daily
    load does not modify days that a backfill has replaced. `seed_rows` initialize the table if it
    does not exist yet.
    """
    draft = warehouse.draft(feed.name)
    if seed_rows is not None and not draft.exists(feed.table):
        draft.change(feed.table, Change(seed_rows.selectExpr("*", "NULL AS landed")))
    for table in [*feed.tables, feed.response_log, feed.rejects]:
        draft.declare(table)

    with temporary_steps(warehouse.spark) as save:
        bad_responses = sum(
            _RuleLoad(
                draft, feed, rule, period, reread or rule.spans_periods, save
            ).stage(payloads)
            for rule in rules
        )
        insert_counts = draft.publish()

    report = LoadReport(
        feed=feed.name,
        bad_responses=bad_responses,
        inserted={table.name: insert_counts.get(table, 0) for table in feed.tables},
        rejected=insert_counts.get(feed.rejects, 0),
        failed_days=insert_counts.get(feed.failed_days, 0),
    )
    logger.info("%s", report)
    return report


def read_feed(warehouse: Warehouse, feed: Feed) -> list[DataFrame]:
    """Return a feed's table followed by its child table, if any, from the same snapshot."""
    snapshot = warehouse.draft(feed.name)
    return [snapshot.read(table).drop("landed") for table in feed.tables]


@dataclass(frozen=True)
class _RuleLoad:
    """Applies one rule in a load. `save` persists a DataFrame until the draft is published."""

    draft: Draft
    feed: Feed
    rule: WriteRule
    period: Period
    rereads: bool
    save: Callable[[DataFrame], DataFrame]

    def stage(self, payloads: DataFrame) -> int:
        """Stage all changes in the draft and return the number of invalid responses."""
        draft = self.draft
        feed = self.feed
        rule = self.rule
        feed_payloads = payloads.filter(f"feed = '{feed.name}' AND {rule.applies_to}")
        existing_log = draft.published(feed.response_log, feed_payloads)
        if existing_log is not None and not self.rereads:
            feed_payloads = self._unseen(feed_payloads, existing_log)
            if feed_payloads is None:
                return 0
        # Log entries are far smaller than the bodies; rebalance to avoid one small file per split.
        batch_log, metrics = materialize_with_metrics(
            self.save,
            feed.response_log.conform(validate_responses(feed_payloads, feed)).hint(
                "rebalance"
            ),
            bad="count(failure)",
            since="min(unix_micros(fetched_at))",
        )
        if metrics["since"] is None:
            return 0
        self._add_once(feed.response_log, batch_log, ["payload_id"])

        selected = self._choose(batch_log, existing_log, metrics["since"])
        batch = LoadBatch(
            feed, selected, self._parse(feed_payloads, selected), self.period
        )
        change = rule.change(batch, draft)
        if rule.run_kind == "backfill":
            self._record_backfill(batch)
        else:
            change = self._outside_backfilled_days(change)
        self._change_tables(change)
        return metrics["bad"]

    def _unseen(self, payloads: DataFrame, existing_log: DataFrame) -> DataFrame | None:
        """Return unlogged responses, or None. Bodies are scanned only within their date range."""
        logged_ids = existing_log.selectExpr("payload_id", "true AS is_known")
        unlogged_date_sql = "if(is_known, NULL, request_date)"
        metrics = collect_metrics(
            payloads.select("payload_id", "request_date").join(
                logged_ids, "payload_id", "left"
            ),
            known="count(is_known)",
            first=f"string(min({unlogged_date_sql}))",
            last=f"string(max({unlogged_date_sql}))",
        )
        if metrics["first"] is None:
            return None
        days = Period(
            date.fromisoformat(metrics["first"]), date.fromisoformat(metrics["last"])
        )
        payloads = payloads.filter(days.holds("request_date"))
        return (
            payloads.join(logged_ids, "payload_id", "left_anti")
            if metrics["known"]
            else payloads
        )

    def _choose(
        self, batch_log: DataFrame, existing_log: DataFrame | None, since: int
    ) -> DataFrame:
        """Select the responses to load, excluding any superseded by a previously loaded one."""
        feed, rule = self.feed, self.rule
        if not rule.latest_per or self.rereads:
            existing_log = None
        elif "request_date" not in rule.latest_per:
            existing_log = self.draft.published(feed.response_log)
        if existing_log is None:
            return rule.choose(feed, batch_log.filter("usable"))
        recent_log = existing_log.filter(
            f"{rule.applies_to} AND fetched_at >= timestamp_micros({since})"
        )
        candidates = batch_log.selectExpr("*", "true AS is_new").union(
            recent_log.selectExpr("*", "false")
        )
        return self.save(
            rule.choose(feed, candidates.filter("usable"))
            .filter("is_new")
            .drop("is_new")
        )

    def _parse(self, payloads: DataFrame, selected: DataFrame) -> DataFrame:
        """Parse the selected bodies once, stage the rejects, and return the valid records."""
        feed = self.feed
        # Selected responses tend to be skewed to a few files; parsing costs far more than a shuffle.
        responses = join_bodies(selected, payloads, feed).hint(
            "rebalance", "payload_id"
        )
        columns = [
            *feed.table.columns,
            "request_date",
            "last_date",
            *self.rule.latest_per,
        ]
        if feed.child_table:
            columns.append("children")
        reasons_sql = self._reasons()
        reject_sql = f"struct(child_position, {reasons_sql} AS reasons, raw)"
        records = read_records(responses, feed).selectExpr(
            *dict.fromkeys(columns),
            f"CASE WHEN {reasons_sql} IS NOT NULL THEN {reject_sql} END AS reject",
            f"({feed.records.keep}) AS wanted",
        )
        records = filter_without_pushdown(records, "wanted OR reject IS NOT NULL").drop(
            "wanted"
        )
        parsed, metrics = materialize_with_metrics(
            self.save, records, rejects="count(reject)"
        )
        valid_records = parsed.filter("reject IS NULL").drop("reject")

        lineage_columns = [
            "landed.payload_id",
            "landed.record_position",
            "site_id",
            "request_date",
        ]
        if metrics["rejects"]:
            rejects = parsed.filter("reject IS NOT NULL").select(
                *lineage_columns, "reject.*"
            )
            self._add_once(feed.rejects, rejects, _REJECT_KEY)
        if feed.child_table and any(
            field.can_reject for field in feed.records.children.fields
        ):
            children = filter_without_pushdown(
                read_children(valid_records, feed), "reasons IS NOT NULL"
            )
            rejects = children.select(
                *lineage_columns, "child_position", "reasons", "raw"
            )
            self._add_once(feed.rejects, rejects, _REJECT_KEY)
        return valid_records

    def _reasons(self) -> str:
        """Build the SQL for a record's reject reasons: field errors if any, else date errors."""
        if not self.rule.replaces_requested_days:
            return "reasons"
        date_column = self.feed.day
        return f"""CASE WHEN reasons IS NOT NULL THEN reasons WHEN {date_column} IS NULL THEN 'undated'
            WHEN {date_column} < request_date OR {date_column} > last_date THEN 'day_not_requested' END"""

    def _add_once(self, table: Table, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert rows idempotently. Only reprocessed responses need a check for existing keys."""
        existing = self.draft.published(table, rows) if self.rereads else None
        self.draft.change(table, insert_missing(existing, rows, key))

    def _record_backfill(self, batch: LoadBatch) -> None:
        draft, feed = self.draft, self.feed
        draft.overwrite(
            feed.failed_days, find_uncovered_days(draft.rows(feed.response_log), [feed])
        )
        if self.rule.replaces_requested_days:
            days = batch.requested_days().distinct()
            existing = draft.published(feed.backfilled_days, days)
            draft.change(
                feed.backfilled_days, insert_missing(existing, days, days.columns)
            )

    def _outside_backfilled_days(self, change: Change) -> Change:
        days = self.draft.published(
            self.feed.backfilled_days, change.added, *change.removed
        )
        if days is None:
            return change
        added, *removed = (
            not_matching(rows, days) for rows in (change.added, *change.removed)
        )
        if key := self.feed.key:
            # If a row is retained on a backfilled day, do not insert its key on another day.
            for rows in change.removed:
                added = not_matching(added, semi_join(rows, days).select(*key))
        return Change(added, tuple(removed))

    def _change_tables(self, change: Change) -> None:
        """Apply the change to the parent and child tables together to avoid orphaned child rows."""
        feed = self.feed
        if feed.child_table:
            change = Change(self.save(change.added), change.removed)
            children = read_valid_children(change.added, feed)
            if key := feed.records.children.key:
                children = children.select(
                    *feed.child_table.columns, "landed", "child_position"
                )
                order_by = "struct(landed, child_position)"
                children = deduplicate_by_key(
                    children, ["site_id", *key], "first", order_by
                )
            self.draft.change(feed.child_table, Change(children, change.removed))
        self.draft.change(feed.table, change)
