"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.reports.sql import read_sql
from tillhouse.sources.tables import SCHEMAS


def march(day):
    return date(2025, 3, day)


def uid(number):
    return f"abcdef00-0000-0000-0000-{number:012d}"


def tag(name, /, *inner_xml, **fields):
    """Build an XML element with one child per field, followed by the given inner XML."""
    children = "".join(f"<{field}>{value}</{field}>" for field, value in fields.items())
    return f"<{name}>{children}{''.join(inner_xml)}</{name}>"


def write_table(data_dir, name, rows):
    """Append rows to an input table as a new Parquet file. Missing columns are written as null."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_path)


class LandingBuilder:
    """Write synthetic responses to a landing directory with increasing fetch timestamps."""

    def __init__(self, landing_dir):
        self.path = str(landing_dir)
        self.count = 0

    def add(self, feed, body, day=3, until=None, **overrides):
        self.count += 1
        row = {
            "payload_id": self.count,
            "site_id": 1,
            "feed": feed,
            "run_kind": "daily",
            "request_date": march(day),
            "last_date": march(until or day),
            "params": "",
            "fetched_at": datetime(2025, 3, 1, tzinfo=UTC)
            + timedelta(minutes=self.count),
            "status": 200,
            "body": json.dumps(body) if isinstance(body, list | dict) else body,
        }
        write_table(self.path, "payloads", [row | overrides])


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_row_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(report, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(read_sql(report)).to_arrow_table().to_pylist()


def assert_rows(df, expected, ignore=(), ordered=False):
    """Assert that `df` matches the expected rows, which must have all its non-ignored columns."""
    columns = [column for column in df.columns if column not in ignore]
    actual_rows, expected_rows = (
        [tuple(_normalize_value(row[column]) for column in columns) for row in rows]
        for rows in (collect_rows(df), expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_row_sort_key)
        expected_rows = sorted(expected_rows, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_approx_equal, left, right)
        ), f"{columns}\ngot  {left}\nwant {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, want {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value - datetime(1970, 1, 1, tzinfo=UTC)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row):
    def value_sort_key(value):
        if isinstance(value, int | float | Decimal):
            return 1, float(f"{value:.9e}")
        return (0, "") if value is None else (2, str(value))

    return [value_sort_key(value) for value in row]


def _approx_equal(left, right):
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
