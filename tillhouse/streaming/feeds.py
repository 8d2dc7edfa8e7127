"""Streaming ingestion of landed responses, using the same loader as the batch jobs.

Stored rows track their source response, and each micro-batch is compared against them, so results
do not depend on batch boundaries, read order, replays or restarts. The streams are stateless and
need no watermark, which would drop late-arriving records.

Each job processes the available data and returns its table, or keeps polling if `every` sets a
trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds.delivery import DELIVERY_CONSOLIDATED, DELIVERY_LOYALTY
from tillhouse.feeds.servers import EVENTS
from tillhouse.feeds.spec import Feed
from tillhouse.feeds.staff import ATTENDANCES
from tillhouse.operators.keys import aggregate
from tillhouse.plans.loader import load_feed, read_feed
from tillhouse.plans.rules import MergeByKey, ReplaceReportedDays, WriteRule
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import stream_table
from tillhouse.streaming.runner import run_stream


def stream_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest polls into `events` and `event_attributes`; return events with attribute counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_feed(warehouse, data_dir, EVENTS, MergeByKey(keep="first"), every)
    events, attributes = read_feed(warehouse, EVENTS)
    counts = aggregate(attributes, EVENTS.key, attribute_count="count(*)")
    return events.join(counts, list(EVENTS.key), "left").fillna({"attribute_count": 0})


def stream_attendances(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest attendances, keeping the first record per id no matter how late duplicates arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_feed(warehouse, data_dir, ATTENDANCES, MergeByKey(keep="first"), every)
    return read_feed(warehouse, ATTENDANCES)[0]


def stream_delivery_consolidated(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest daily delivery totals and return them with their source `payload_id`."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_feed(
        warehouse, data_dir, DELIVERY_CONSOLIDATED, MergeByKey(keep="last"), every
    )
    totals = warehouse.read(DELIVERY_CONSOLIDATED.table)
    return totals.selectExpr("* EXCEPT (landed)", "landed.payload_id")


def stream_delivery_loyalty(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the loyalty table, deferring each response until its paired response has landed."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_feed(
        warehouse, data_dir, DELIVERY_LOYALTY, ReplaceReportedDays("daily"), every
    )
    return read_feed(warehouse, DELIVERY_LOYALTY)[0]


def stream_feed(
    warehouse: Warehouse,
    data_dir: str,
    feed: Feed,
    rule: WriteRule,
    every: str | None = None,
) -> None:
    """Load a feed from new files in the landing table using the given write rule."""
    payloads = stream_table(warehouse.spark, data_dir, "payloads")
    run_stream(
        payloads.filter(f"feed = '{feed.name}' AND {rule.applies_to}"),
        warehouse,
        feed.name,
        lambda target, batch: load_feed(target, batch, feed, [rule]),
        every,
    )
