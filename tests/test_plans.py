"""Tests for physical plan properties that cannot be verified from results alone."""

import re

import pytest

from tests.by_hand import loads, reports
from tests.support import assert_rows, march, settings, tag, uid, write_table
from tillhouse.feeds import FEEDS
from tillhouse.functions.times import Period
from tillhouse.jobs import JOBS
from tillhouse.operators.keys import aggregate, join_lookup
from tillhouse.reports import stock_movements
from tillhouse.sinks.warehouse import Table
from tillhouse.sources.records import read_current_records, find_field_errors
from tillhouse.sources.responses import repartition_responses
from tillhouse.sources.tables import read_table

# Simulate cluster scale: disable automatic broadcasts and lower the skew threshold to a few KB.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_snapshot_is_parsed_once_without_sorting_or_shuffling_bodies(
    spark, tiny_dir, plan
):
    stores = read_current_records(
        read_table(spark, tiny_dir, "payloads"), FEEDS["stores"], "name"
    )
    plan_text = plan(stores)
    assert plan_text.count("from_xml(") == 1 and "Python" not in plan_text
    upstream_plan = plan_text.partition("from_xml(")[2]
    assert "Sort" not in upstream_plan and "- Exchange" not in upstream_plan
    assert plan(stores, "formatted").count("EqualTo(feed,stores)") == 1


def test_validation_is_parallel_and_parses_only_fields_that_can_fail(
    spark, tiny_dir, plan
):
    feed = FEEDS["events"]
    responses = repartition_responses(
        read_table(spark, tiny_dir, "payloads").coalesce(1), feed
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        assert responses.rdd.getNumPartitions() > 1
    parsed_fields = set(
        re.findall(r"StructField\((\w+)", plan(find_field_errors(responses, feed)))
    )
    assert parsed_fields == {"id", "date"}


def test_partitioned_landing_table_supports_pruning_and_streaming(
    spark, tiny_dir, tmp_path, plan
):
    payloads = read_table(spark, tiny_dir, "payloads").filter(
        "feed IN ('attendances', 'stores')"
    )
    payloads.write.partitionBy("feed", "request_date").parquet(
        str(tmp_path / "payloads.parquet")
    )
    stores = read_current_records(
        read_table(spark, str(tmp_path), "payloads"), FEEDS["stores"]
    )
    assert "PartitionFilters: [isnotnull(feed" in plan(stores, "formatted")
    assert_rows(
        JOBS["load_stores"](spark, str(tmp_path)),
        loads.expected_after_load(tiny_dir, "stores"),
    )
    streamed = JOBS["stream_attendances"](spark, str(tmp_path))
    assert_rows(streamed, reports.stream_attendances(tiny_dir))


def test_reports_prune_columns_and_push_down_filters(spark, tiny_dir, plan):
    plan_text = plan(JOBS["report_stock_balances"](spark, tiny_dir), "formatted")
    assert "document_comment" not in plan_text
    assert "LessThanOrEqual(business_date,2025-03-09)" in plan_text


@pytest.mark.parametrize(
    "job, pushed",
    [
        (
            "stock_days_of_cover",
            r"GreaterThanOrEqual\(business_date,2025-02-1\d.*\n.*line_id",
        ),
    ],
)
def test_stock_reports_push_down_date_filters(spark, tiny_dir, plan, job, pushed):
    assert re.search(
        f"PushedFilters.*{pushed}", plan(JOBS[job](spark, tiny_dir), "formatted")
    )


def test_loyalty_report_scans_input_once(spark, tiny_dir, plan):
    report = JOBS["report_loyalty"](spark, tiny_dir)
    report.collect()
    assert plan(report).count("FileScan") == 1


def test_date_filter_prunes_warehouse_partitions(spark, warehouse, plan):
    table = Table("sales", {"item": "int", "day": "date"}, "sales", "day")
    warehouse.overwrite(
        {table: spark.createDataFrame([(1, march(1))], "item int, day date")}
    )
    plan_text = plan(warehouse.read(table).filter("day = '2025-03-01'"), "formatted")
    assert "PartitionFilters: [isnotnull(day" in plan_text


def test_join_to_own_aggregate_splits_skewed_partition(spark, plan):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS filler"
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined = join_lookup(df, aggregate(df, ["key"], size="count(*)"), ["key"])
        assert len(joined.collect()) == 30_000
    assert "skew=true" in plan(joined)


def test_preset_report_uses_skew_join_for_skewed_site(
    spark, landing, plan, monkeypatch
):
    preset = tag("storeReportPreset", id="all", dataDirection="INOUT")
    for site in range(1, 30):
        landing.add("store_report_presets", tag("list", preset), site_id=site)
    lines = (
        {
            "line_id": n,
            "site_id": n % 30 if n % 3 == 0 else 1,
            "document_id": uid(n * 7919),
        }
        for n in range(24_000)
    )
    write_table(landing.path, "stock_movements", lines)
    # Disable checkpointing so the join stays visible in the result's plan.
    monkeypatch.setattr(stock_movements, "checkpoint", lambda df: df)
    with settings(spark, LARGE_SCALE_CONF):
        report = JOBS["report_store_operations_by_preset"](spark, landing.path)
        report.collect()
    assert re.search(r"Join\(skew=true\) \[site_id#\w+, incoming", plan(report))
