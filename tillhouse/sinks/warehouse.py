"""A Parquet warehouse with staged writes and atomic publishing.

    <root>/<table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/_published/<group>/<version>.json

Files are immutable. Each write goes to a new folder and is committed by a manifest that lists the
folders of every table in the group. Readers see the previous version until the manifest appears,
so interrupted jobs are harmless and related tables are updated atomically. Partitions are only
rewritten for deletes or compaction. Each group supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import HadoopPath
from tillhouse.operators.changes import Change
from tillhouse.operators.keys import union_all
from tillhouse.session import (
    NO_SUCCESS_MARKER_OPTIONS,
    new_folder_path,
    run_concurrently,
    collect_metrics,
)

# Once appends have fragmented a partition into this many folders, the next write compacts it.
FOLDERS_PER_DAY = 32

_PUBLISHED = "_published"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table definition. Tables in the same `group` are published together.

    The table is partitioned by its `day` column if set, otherwise by ranges of `sites_per_part`
    site ids. If neither is set, it is unpartitioned.
    """

    name: str
    columns: Mapping[str, str] = field(compare=False)
    group: str
    day: str | None = None
    sites_per_part: int | None = None

    @property
    def partitioning(self) -> dict[str, str]:
        """The partition column, if any, mapped to its SQL expression."""
        if self.day:
            return {self.day: self.day}
        return (
            {"site_range": f"site_id DIV {self.sites_per_part}"}
            if self.sites_per_part
            else {}
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"cast({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )


class Warehouse:
    """The tables under a root path, which defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root or new_folder_path(spark, "warehouse"))

    def exists(self) -> bool:
        return (self.root / _PUBLISHED).exists()

    def draft(self, group: str) -> Draft:
        return Draft(self, group)

    def read(self, table: Table) -> DataFrame:
        return self.draft(table.group).read(table)

    def read_alike(
        self, tables: Sequence[Table], columns: Mapping[str, str]
    ) -> DataFrame:
        """Read the given columns from multiple tables in one scan, adding a `table_name` column."""
        paths = [
            (self.root / table.name / folder).path
            for table in tables
            for folder in self.draft(table.group).folders.get(table, [])
        ]
        reader = self.spark.read.schema(_schema_ddl(columns)).option(
            "recursiveFileLookup", True
        )
        table_name_expr = "substring_index(substring_index(_metadata.file_path, '/write=', 1), '/', -1)"
        date_expr = (
            "try_cast(regexp_extract(_metadata.file_path, '=([^/=]*)/[^/]*$') AS date)"
        )
        date_columns = {table.day for table in tables}
        select_exprs = (
            f"{date_expr} AS {column}" if column in date_columns else column
            for column in columns
        )
        return reader.parquet(*paths).selectExpr(
            f"{table_name_expr} AS table_name", *select_exprs
        )

    def overwrite(self, rows_by_table: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Overwrite tables that belong to one group and return the row count of each."""
        draft = self.draft(next(iter(rows_by_table)).group)
        for table, rows in rows_by_table.items():
            draft.overwrite(table, rows)
        return draft.publish()

    def tables(self) -> list[Table]:
        """List all published tables, each with the schema it was last written with."""
        groups = (self.root / _PUBLISHED).names()
        return [table for group in groups for table in self.draft(group).folders]

    def table(self, name: str) -> Table:
        tables = {table.name: table for table in self.tables()}
        if name not in tables:
            raise ValueError(
                f"No table {name} in {self.root.path}; it has {sorted(tables)}"
            )
        return tables[name]

    def create_views(self) -> None:
        """Register each published table as a temporary view with the same name."""
        for group in (self.root / _PUBLISHED).names():
            snapshot = self.draft(group)
            for table in snapshot.folders:
                snapshot.read(table).createOrReplaceTempView(table.name)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded or interrupted writes.

        Only delete them while no job is running.
        """
        orphaned_paths = []
        for table in self.tables():
            table_dir, referenced = self.root / table.name, set(
                self.draft(table.group).folders[table]
            )
            for write_folder in table_dir.names():
                data_folders = set(
                    _list_partition_folders(table_dir, write_folder)
                ) or {write_folder}
                unreferenced = (
                    data_folders - referenced
                    if data_folders & referenced
                    else [write_folder]
                )
                orphaned_paths += [(table_dir / name).path for name in unreferenced]
        return sorted(orphaned_paths)

    def superseded_versions(self) -> list[str]:
        """List all but the latest manifest per group. Only delete them while no job is running."""
        manifest_dirs = [
            self.root / _PUBLISHED / group for group in (self.root / _PUBLISHED).names()
        ]
        return [
            (manifest_dir / name).path
            for manifest_dir in manifest_dirs
            for name in _versions(manifest_dir)[:-1]
        ]


class Draft:
    """A group's latest published snapshot, plus staged changes not yet visible to other readers."""

    def __init__(self, warehouse: Warehouse, group: str) -> None:
        self._spark = warehouse.spark
        self._root = warehouse.root
        self._versions = warehouse.root / _PUBLISHED / group
        self._version = 0
        self._changes: dict[Table, Change] = {}
        self.folders: dict[Table, list[str]] = {}
        if manifests := _versions(self._versions):
            self._version = int(manifests[-1].removesuffix(".json"))
            for entry in json.loads(self._versions.read_text(manifests[-1])):
                self.folders[Table(**entry["table"])] = entry["folders"]
        self._visible = dict(self.folders)

    def exists(self, table: Table) -> bool:
        return table in self.folders

    def days(self, table: Table) -> set[str]:
        """Return the published table's non-null partition dates as ISO strings."""
        return {folder.rpartition("=")[2] for folder in self.folders.get(table, [])} - {
            _NULL_PARTITION
        }

    def rows(self, table: Table, *affected_dfs: DataFrame) -> DataFrame | None:
        """Return the table with staged changes applied, or None if it has never been populated.

        If `affected_dfs` are given, only their partitions are guaranteed to be complete.
        """
        published_rows = self.published(table, *affected_dfs)
        return (
            self._changes[table].apply(published_rows)
            if table in self._changes
            else published_rows
        )

    def read(self, table: Table) -> DataFrame:
        rows = self.rows(table)
        if rows is None:
            null_row = self._spark.range(1).selectExpr(
                *(f"NULL AS {name}" for name in table.columns)
            )
            return table.conform(null_row).limit(0)
        return rows

    def published(self, table: Table, *affected_dfs: DataFrame) -> DataFrame | None:
        """Return any published rows, pruned to the partitions in `affected_dfs` if given."""
        folders = self.folders.get(table, [])
        return self._scan(
            table,
            (
                _find_affected_folders(table, folders, affected_dfs)
                if affected_dfs
                else folders
            ),
        )

    def change(self, table: Table, change: Change) -> None:
        """Stage a change. Deletes from a partitioned table must identify the partition."""
        change = Change(table.conform(change.added), change.removed)
        staged_change = self._changes.get(table)
        self._changes[table] = staged_change.then(change) if staged_change else change

    def declare(self, table: Table) -> None:
        """Register the table so that it is published even if empty."""
        self.folders.setdefault(table, [])

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        self.folders.pop(table, None)
        self._changes[table] = Change(table.conform(rows))

    def publish(self) -> dict[Table, int]:
        """Write and atomically commit staged changes, returning the added row count per table.

        No version is created if no table has changed. Raises FileExistsError, leaving the tables
        unchanged, if a concurrent writer committed first.
        """
        write_results = dict(
            zip(
                self._changes, run_concurrently(self._spark, self._write, self._changes)
            )
        )
        folders = {table: names for table, (names, _) in write_results.items()}
        folders |= {
            table: names
            for table, names in self.folders.items()
            if table not in write_results
        }
        if folders != self._visible:
            entries = [
                {"table": asdict(table), "folders": folders[table]} for table in folders
            ]
            self._version += 1
            self._versions.create_text(
                f"{self._version:012d}.json", json.dumps(entries, indent=1)
            )
        self.folders, self._visible, self._changes = folders, dict(folders), {}
        return {table: added_count for table, (_, added_count) in write_results.items()}

    def _write(self, table: Table) -> tuple[list[str], int]:
        change = self._changes[table]
        current_folders = self.folders.get(table, [])
        folders_to_rewrite = {
            *_find_affected_folders(table, current_folders, change.removed),
            *_find_fragmented_folders(current_folders),
        }
        rows = change.added.selectExpr("*", "true AS is_added")
        if folders_to_rewrite:
            retained_rows = change.survivors(self._scan(table, folders_to_rewrite))
            rows = rows.unionByName(retained_rows.selectExpr("*", "false AS is_added"))

        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        partition_columns = {
            name: F.expr(sql) for name, sql in table.partitioning.items()
        }
        observation = Observation()
        rows = rows.withColumns(partition_columns).hint("rebalance", *partition_columns)
        rows = rows.observe(observation, F.expr("count_if(is_added) AS added"))
        table_dir = self._root / table.name
        write_folder = f"write=w{uuid.uuid4().hex}"
        writer = rows.drop("is_added").write.options(**NO_SUCCESS_MARKER_OPTIONS)
        writer.partitionBy(*partition_columns).parquet((table_dir / write_folder).path)

        new_folders = (
            _list_partition_folders(table_dir, write_folder)
            if partition_columns
            else [write_folder]
        )
        return (
            sorted({*current_folders, *new_folders} - folders_to_rewrite),
            observation.get["added"],
        )

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame | None:
        table_dir = self._root / table.name
        paths = [(table_dir / folder).path for folder in folders]
        if not paths:
            return None
        reader = self._spark.read.schema(_schema_ddl(table.columns)).option(
            "basePath", table_dir.path
        )
        return reader.parquet(*paths).selectExpr(*table.columns)


def _schema_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def _list_partition_folders(table_dir: HadoopPath, write_folder: str) -> list[str]:
    return [
        f"{write_folder}/{name}"
        for name in (table_dir / write_folder).names()
        if "=" in name
    ]


def _versions(manifest_dir: HadoopPath) -> list[str]:
    return [name for name in manifest_dir.names() if name.endswith(".json")]


def _find_affected_folders(
    table: Table, folders: Sequence[str], dfs: Sequence[DataFrame]
) -> list[str]:
    """Return the folders of the partitions present in `dfs`.

    Only partition names are collected to the driver.
    """
    if not folders or not dfs:
        return []
    if not table.partitioning:
        return list(folders)
    ((name, sql),) = table.partitioning.items()
    partition_values = union_all(df.selectExpr(f"string({sql}) AS part") for df in dfs)
    names_expr = f"array_join(collect_set('{name}=' || coalesce(part, '{_NULL_PARTITION}')), ' ')"
    affected_partitions = set(
        collect_metrics(partition_values, names=names_expr)["names"].split()
    )
    return [
        folder for folder in folders if _partition_name(folder) in affected_partitions
    ]


def _find_fragmented_folders(folders: Sequence[str]) -> list[str]:
    folder_counts = Counter(map(_partition_name, folders))
    return [
        folder
        for folder in folders
        if folder_counts[_partition_name(folder)] >= FOLDERS_PER_DAY
    ]


def _partition_name(folder: str) -> str:
    return folder.partition("/")[2]
