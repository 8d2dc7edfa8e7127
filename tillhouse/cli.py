"""Load a restaurant chain's point-of-sale feeds into tables, and report on them."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS
from tillhouse.functions.times import Period
from tillhouse.jobs import JOBS
from tillhouse.plans.event_sync import sync_events
from tillhouse.plans.routines import (
    daily_load_and_report,
    daily_run_by_day,
    period_report_run,
)
from tillhouse.plans.runs import backfill_run, daily_run
from tillhouse.reports.purchasing import purchases_in_files
from tillhouse.session import build_session
from tillhouse.sinks.database import Database, Export, export_tables
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table


def show(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """Read a published table, such as `products` or `cash_shifts_rejects`."""
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.read(warehouse.table(table))


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL query with every published table registered as a view."""
    Warehouse(spark, warehouse_dir).create_views()
    return spark.sql(statement)


def export(
    spark: SparkSession, warehouse_dir: str, connection: dict[str, str]
) -> DataFrame:
    """Copy every published table to a relational database, with the feeds' keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    exports = {}
    for table in sorted(warehouse.tables(), key=lambda table: table.name not in FEEDS):
        feed = FEEDS.get(table.group)
        key = feed.key if feed and table == feed.table else ()
        parent = exports[feed.name] if feed and table == feed.child_table else None
        exports[table.name] = Export(
            table.name, warehouse.read(table).drop("landed"), key, parent
        )
    return export_tables(list(exports.values()), Database(spark, connection))


def sync(
    spark: SparkSession,
    data_dir: str,
    connection: dict[str, str],
    from_revision: int | None = None,
) -> DataFrame:
    """Sync new events to a relational database, from its stored cursors or a given revision."""
    payloads = read_table(spark, data_dir, "payloads")
    return sync_events(Database(spark, connection), payloads, from_revision)


def unused(spark: SparkSession, warehouse_dir: str) -> None:
    """List the folders and version files no longer referenced by any published table."""
    warehouse = Warehouse(spark, warehouse_dir)
    for path in warehouse.unused_folders() + warehouse.superseded_versions():
        print(path)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command, master, output, num_rows = map(
        options.pop, ("command", "master", "output", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    result = command(build_session(master), **options)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(num_rows, truncate=False)


def period(text: str) -> Period:
    first, last = text.split("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last))


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def settings_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# The argparse type converter and help text for each supported command parameter.
_PARAMETERS = {
    "data_dir": (
        str,
        "landing folder; stock value and catalogue reports also take a warehouse",
    ),
    "warehouse_dir": (str, "warehouse folder"),
    "archive_dir": (str, "folder of invoice XML files"),
    "statement": (str, "the query"),
    "table": (str, "name of a published table"),
    "run_date": (
        date.fromisoformat,
        "load the responses requested on this day, not all of them",
    ),
    "look_back_days": (int, "also load this many days before the run date"),
    "period": (period, "days as FIRST..LAST, both included"),
    "days_per_step": (int, "days to publish at a time, which a stop cannot take back"),
    "stop_day": (date.fromisoformat, "the last day of the first sitting"),
    "from_revision": (
        int,
        "read from this revision instead of the stored cursors; -1 reads all",
    ),
    "day": (date.fromisoformat, "the day to report on"),
    "first_day": (date.fromisoformat, "the first day to predict"),
    "history_weeks": (int, "weeks to learn from"),
    "known_at": (instant, "an ISO time, in UTC unless it has an offset"),
    "store_name": (str, "exact name of the stores"),
    "every": (str, "keep polling at this interval, such as '1 minute'"),
    "connection": (
        settings_file,
        "JSON file with the JDBC url and properties such as user",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_command(commands, "daily", daily_run, required=["warehouse_dir"])
    _add_command(commands, "backfill", backfill_run, required=["warehouse_dir"])
    _add_command(
        commands, "catch-up", daily_run_by_day, required=["warehouse_dir", "period"]
    )
    _add_command(
        commands, "stock", daily_load_and_report, required=["warehouse_dir", "period"]
    )
    _add_command(
        commands, "close", period_report_run, required=["warehouse_dir", "period"]
    )
    _add_command(commands, "invoices", purchases_in_files)
    for function in (show, sql, export, sync, unused):
        _add_command(commands, function.__name__, function)
    run = commands.add_parser(
        "run", help="Run one load, stream, report or forecast by name."
    )
    jobs = run.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_command(jobs, name, job)
    return parser


def _add_command(
    commands, name: str, function: Callable, required: Sequence[str] = ()
) -> None:
    """Register a function as a subcommand, exposing its optional parameters as flags."""
    summary = inspect.getdoc(function)
    parser = commands.add_parser(
        name, help=summary.splitlines()[0], description=summary
    )
    parser.set_defaults(command=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        converter, help_text = _PARAMETERS[parameter.name]
        if parameter.default is parameter.empty or parameter.name in required:
            parser.add_argument(parameter.name, type=converter, help=help_text)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="rows to print without --output"
    )
