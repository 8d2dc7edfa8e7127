"""Classes and helpers for defining feeds declaratively.

A feed definition determines its payload schema, validation rules and output table schemas.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum

from tillhouse.feeds.forms import TEXT, FieldType
from tillhouse.sinks.warehouse import Table

# Row lineage metadata. Sorting by this struct gives the ingestion order.
INGESTION_ORDER_COLUMNS = {
    "landed": "struct<fetched_at: timestamp, payload_id: bigint, record_position: int>"
}

# Tables with no date column are partitioned by site group, so a late site rewrites only its partition.
SITES_PER_PARTITION = 128

RESPONSE_COLUMNS = {
    "payload_id": "bigint",
    "site_id": "bigint",
    "feed": "string",
    "run_kind": "string",
    "request_date": "date",
    "last_date": "date",
    "params": "string",
    "fetched_at": "timestamp",
    "status": "int",
    "failure": "string",
    "usable": "boolean",
}

REJECT_COLUMNS = {
    "payload_id": "bigint",
    "record_position": "int",
    "child_position": "int",
    "site_id": "bigint",
    "request_date": "date",
    "reasons": "string",
    "raw": "string",
}

FAILED_DAY_COLUMNS = {
    "site_id": "bigint",
    "feed": "string",
    "business_date": "date",
    "metric_type": "string",
    "attempts": "bigint",
}


class Format(Enum):
    XML = "xml"
    JSON = "json"


@dataclass(frozen=True)
class Field:
    """A column extracted from a source record.

    `path` is a child's name, `a/b` for a nested child, or `//b` for a descendant at any depth. The
    column name is the last path segment in snake case, unless `rename` overrides it. A field with
    `stored=False` is used only for validation, filtering or deriving other columns.
    """

    path: str
    form: FieldType = TEXT
    rename: str | None = None
    required: bool = False
    max_length: int | None = None
    stored: bool = True

    @property
    def steps(self) -> list[str]:
        return self.path.lstrip("/").split("/")

    @property
    def name(self) -> str:
        return self.rename or re.sub(r"(?=[A-Z])", "_", self.steps[-1]).lower()

    @property
    def sql_type(self) -> str:
        return self.form.sql_type

    @property
    def can_reject(self) -> bool:
        return bool(self.required or self.form.junk_reason or self.max_length)


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from a record's fields, position or response metadata."""

    name: str
    sql_type: str
    sql: str
    stored: bool = True


SITE = DerivedColumn("site_id", "bigint", "site_id")
REQUEST_DAY = DerivedColumn("business_date", "date", "request_date")


def derive_business_date(timestamp_col: str) -> DerivedColumn:
    return DerivedColumn("business_date", "date", f"date({timestamp_col})")


def row_id(*key_cols: str, name: str = "id") -> DerivedColumn:
    """Build a position-based surrogate key from `site_id` and `key_cols`, stable across reruns."""
    return DerivedColumn(
        name, "string", f"concat_ws(':', site_id, {', '.join(key_cols)})"
    )


@dataclass(frozen=True)
class RecordSpec:
    """The location of records within a response and the columns to extract from them.

    For XML, `path` is `/x` for children named x, `//x` for the outermost x elements at any depth,
    or `.` for the root. For JSON, it is `.` for the top-level array, or the key holding the array.

    `key` is unique within a site. `keep` is a SQL predicate that selects which valid records are
    written. Child records with a `table` are stored in that table. Otherwise they are flattened
    to one row per child, with the parent's columns repeated.
    """

    path: str
    columns: tuple[Field | DerivedColumn, ...]
    key: tuple[str, ...] = ()
    keep: str = "true"
    children: RecordSpec | None = None
    table: str | None = None
    strip_fields: bool = False

    @property
    def fields(self) -> list[Field]:
        return [column for column in self.columns if isinstance(column, Field)]

    @property
    def derived(self) -> list[DerivedColumn]:
        return [column for column in self.columns if isinstance(column, DerivedColumn)]

    @property
    def stored_columns(self) -> dict[str, str]:
        return {
            column.name: column.sql_type for column in self.columns if column.stored
        }


@dataclass(frozen=True)
class Feed:
    """The definition of a response type and the tables it populates.

    `day` is the date partition column of those tables. `envelope` lists the response-level fields.
    A feed with `metric_types` is requested once per metric type. With `ignore_empty`, a response
    with no records is ignored rather than treated as an empty snapshot.
    """

    name: str
    format: Format
    records: RecordSpec
    day: str | None = None
    envelope: tuple[Field, ...] = ()
    metric_types: tuple[str, ...] = ()
    ignore_empty: bool = False

    @property
    def key(self) -> tuple[str, ...]:
        return ("site_id", *self.records.key) if self.records.key else ()

    @property
    def flattened(self) -> RecordSpec | None:
        """The spec for child records flattened into the parent table, if any."""
        children = self.records.children
        return children if children and not children.table else None

    @property
    def table(self) -> Table:
        columns = self.records.stored_columns
        if self.flattened:
            columns |= self.flattened.stored_columns
        return Table(
            self.name,
            columns | INGESTION_ORDER_COLUMNS,
            self.name,
            self.day,
            SITES_PER_PARTITION,
        )

    @property
    def child_table(self) -> Table | None:
        """The separate table for child records, if any, with the parent's key and date columns."""
        children = self.records.children
        if not children or not children.table:
            return None
        parent_columns = {
            name: self.table.columns[name] for name in (*self.key, self.day) if name
        }
        columns = parent_columns | children.stored_columns
        return Table(children.table, columns, self.name, self.day, SITES_PER_PARTITION)

    @property
    def tables(self) -> list[Table]:
        return [table for table in (self.table, self.child_table) if table]

    @property
    def response_log(self) -> Table:
        """The audit table of processed responses. Failed responses have `failure` set."""
        columns = RESPONSE_COLUMNS | {
            field.name: field.sql_type for field in self.envelope
        }
        if self.metric_types:
            columns["asked_metric"] = "string"
        return Table(f"{self.name}_responses", columns, self.name, "request_date")

    @property
    def rejects(self) -> Table:
        """The table of rejected records, with their reject reasons and raw values."""
        return Table(f"{self.name}_rejects", REJECT_COLUMNS, self.name, "request_date")

    @property
    def backfilled_days(self) -> Table:
        """The table of (site, date) pairs overwritten by a backfill, which daily loads skip."""
        columns = {"site_id": "bigint", "business_date": "date"}
        return Table(
            f"{self.name}_backfilled_days", columns, self.name, "business_date"
        )

    @property
    def failed_days(self) -> Table:
        """The table of (site, date) pairs for which every backfill request has failed."""
        return Table(f"{self.name}_failed_days", FAILED_DAY_COLUMNS, self.name)
