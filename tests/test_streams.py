"""Streaming results must not depend on micro-batch boundaries, read order, replays or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.by_hand import reports, wire
from tests.support import assert_rows, march, run_sql, tag, values, write_table
from tillhouse.jobs import JOBS
from tillhouse.sinks.warehouse import Draft
from tillhouse.streaming.feeds import stream_delivery_loyalty


def run_micro_batches_with_replay(spark, job, table_name, rows, tmp_path, monkeypatch):
    """Split the rows randomly across three files and run the job after writing each.

    The second micro-batch fails once right after publishing, so Spark replays it.
    """
    original_publish = Draft.publish

    def publish_and_fail(draft):
        original_publish(draft)
        raise RuntimeError("stopped")

    def run_job():
        return JOBS[job](spark, str(tmp_path), str(tmp_path / "warehouse"))

    random.Random(1).shuffle(rows)
    for batch_index in range(3):
        write_table(tmp_path, table_name, rows[batch_index::3])
        if batch_index == 1:
            expected_failure = pytest.raises(StreamingQueryException, match="stopped")
            with monkeypatch.context() as patch, expected_failure:
                patch.setattr(Draft, "publish", publish_and_fail)
                run_job()
        else:
            result = run_job()
    return result


@pytest.mark.parametrize(
    "job",
    [
        "stream_events",
        "stream_attendances",
        "stream_delivery_consolidated",
        "stream_delivery_loyalty",
    ],
)
def test_feed_stream(spark, odd_dir, tmp_path, monkeypatch, job):
    payloads = wire.table(odd_dir, "payloads")
    result = run_micro_batches_with_replay(
        spark, job, "payloads", payloads, tmp_path, monkeypatch
    )
    generated_columns = ["id"] if job == "stream_delivery_loyalty" else []
    assert_rows(result, getattr(reports, job)(odd_dir), generated_columns)


def test_half_hour_counts_late_and_duplicate_orders_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    orders = wire.table(odd_dir, "delivery_orders")
    result = run_micro_batches_with_replay(
        spark, "stream_half_hour", "delivery_orders", orders, tmp_path, monkeypatch
    )
    assert_rows(result, run_sql("report_half_hour", odd_dir))


def test_loyalty_waits_for_both_metrics_and_falls_back_after_correction(
    spark, landing, warehouse
):
    def add_response(day, metric, region):
        rows = (
            [tag("row", tag("region", region=region), date="4.3.2025")]
            if region
            else []
        )
        landing.add(
            "delivery_loyalty",
            tag("all", *rows),
            day=day,
            params=f"metricType={metric}",
        )

    def run_and_collect():
        table = stream_delivery_loyalty(spark, landing.path, warehouse.root.path)
        return values(table, "business_date", "region")

    add_response(3, "MAXIMUM", "early")
    add_response(3, "AVERAGE", None)
    add_response(4, "MAXIMUM", "late")
    assert run_and_collect() == [(march(4), "early")]
    add_response(4, "AVERAGE", None)
    assert run_and_collect() == [(march(4), "late")]
    add_response(4, "MAXIMUM", None)
    assert run_and_collect() == [(march(4), "early")]
