"""Tests for the CLI, using the shared test SparkSession."""

import json
from decimal import Decimal

import pytest

from tests.support import march, tag, uid, values
from tillhouse import cli
from tillhouse.jobs import JOBS


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_help_lists_all_jobs(run, capsys):
    with pytest.raises(SystemExit):
        run("run", "--help")
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_daily_loads_only_run_date_and_creates_all_tables(
    spark, run, landing, tmp_path
):
    landing.add("store_balances", [{"amount": 1}], day=3)
    landing.add("store_balances", [{"amount": 2}, {"amount": 3}], day=4)
    landing.add("store_balances", None, day=4, status=500)
    run(
        "daily",
        landing.path,
        tmp_path / "w",
        "--run-date",
        march(4),
        "--output",
        tmp_path / "out",
    )

    summary_df = spark.read.parquet(str(tmp_path / "out"))
    counts = values(summary_df, "responses", "bad_responses", "table_rows")
    assert counts == [(0, 0, 0)] * 28 + [(2, 1, 2)]
    assert "event_date" in run("show", tmp_path / "w", "events")


def test_invoices_are_aggregated_regardless_of_file_layout(spark, run, tmp_path):
    items = tag("items", tag("item", sum="1.005"), tag("item", sum="junk"), tag("item"))
    invoice = tag("document", items, documentNumber="7", supplier=uid(1).upper())
    input_dir = tmp_path / "invoices"
    input_dir.mkdir()
    (input_dir / "one.xml").write_text(
        f'<?xml version="1.0"?>\n{invoice.replace("items", "lines")}'
    )
    (input_dir / "many.xml").write_text(
        tag("batch", invoice, tag("document", items), invoice)
    )
    run("invoices", input_dir, "--output", tmp_path / "out")

    totals_df = spark.read.parquet(str(tmp_path / "out"))
    assert values(totals_df, *totals_df.columns) == [
        (uid(1), None, 3, 6, Decimal("3.03"))
    ]


def test_report_options_are_passed_to_job(spark, run, tiny_dir, tmp_path):
    period_args = ["--period", "2025-03-01..2025-03-02"]
    run(
        "run",
        "report_stock_balances",
        tiny_dir,
        *period_args,
        "--output",
        tmp_path / "out",
    )
    balances_df = spark.read.parquet(str(tmp_path / "out"))
    assert set(values(balances_df, "business_date")) == {march(1), march(2)}
