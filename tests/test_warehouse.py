"""Tests for atomic table publishing and minimal partition rewrites."""

from dataclasses import replace as with_fields
from pathlib import Path

import pytest

from tests.support import march, values
from tillhouse.operators.changes import Change, replace
from tillhouse.sinks import warehouse as warehouse_module
from tillhouse.sinks.warehouse import Table

SALES = Table("sales", {"day": "date", "item": "string"}, "shop", "day")
NOTES = Table("notes", {"item": "string"}, "shop")


@pytest.fixture
def sales(spark):
    return lambda *rows: spark.createDataFrame(rows, "day date, item string")


def publish(warehouse, table, change):
    draft = warehouse.draft(table.group)
    draft.change(table, change)
    return draft.publish()[table]


def folders(warehouse, table):
    return set(warehouse.draft(table.group).folders[table])


def test_empty_table_has_declared_schema(warehouse, sales):
    assert warehouse.read(SALES).dtypes == [("day", "date"), ("item", "string")]
    assert publish(warehouse, SALES, Change(sales())) == 0
    assert warehouse.tables() == [SALES]
    assert warehouse.read(warehouse.table("sales")).collect() == []


def test_only_partitions_with_deletes_are_rewritten(warehouse, sales):
    publish(warehouse, SALES, Change(sales((march(1), "a"), (None, "b"), (None, "c"))))
    old_folders = folders(warehouse, SALES)
    old_snapshot = warehouse.read(SALES)

    assert (
        publish(warehouse, SALES, replace(sales((march(1), "d")), sales((None, "b"))))
        == 1
    )

    assert values(warehouse.read(SALES), "item") == ["a", "c", "d"]
    assert values(old_snapshot, "item") == ["a", "b", "c"]
    (superseded,) = old_folders - folders(warehouse, SALES)
    assert "2025-03-01" not in superseded
    assert warehouse.unused_folders() == [f"{warehouse.root.path}/sales/{superseded}"]


def test_failed_write_publishes_no_tables_in_group(warehouse, sales):
    warehouse.overwrite({SALES: sales((march(1), "old")), NOTES: sales((None, "old"))})
    new = sales((march(1), "new"))
    with pytest.raises(Exception, match="disk full"):
        warehouse.overwrite(
            {SALES: new, NOTES: new.selectExpr("raise_error('disk full') AS item")}
        )
    assert [values(warehouse.read(table), "item") for table in (SALES, NOTES)] == [
        ["old"],
        ["old"],
    ]
    assert all(Path(folder).exists() for folder in warehouse.unused_folders())

    warehouse.overwrite({SALES: new, NOTES: new})
    assert [values(warehouse.read(table), "item") for table in (SALES, NOTES)] == [
        ["new"],
        ["new"],
    ]


def test_conflicting_concurrent_write_is_rejected(warehouse, sales):
    stale_draft = warehouse.draft("shop")
    stale_draft.change(SALES, Change(sales((march(1), "slower"))))
    publish(warehouse, SALES, Change(sales((march(1), "faster"))))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert values(warehouse.read(SALES), "item") == ["faster"]


def test_fragmented_partition_is_compacted(warehouse, sales, monkeypatch):
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_DAY", 2)
    for item in "abc":
        publish(warehouse, SALES, Change(sales((march(1), item))))
    assert len(folders(warehouse, SALES)) == 1
    assert values(warehouse.read(SALES), "item") == ["a", "b", "c"]


def test_rewrite_evolves_table_schema(warehouse, sales):
    warehouse.overwrite({NOTES: sales((None, "kept"))})
    evolved_table = with_fields(NOTES, columns={"item": "string", "day": "date"})
    publish(
        warehouse,
        evolved_table,
        replace(sales((march(1), "new")), sales().select("item")),
    )
    stored = warehouse.read(warehouse.table("notes"))
    assert values(stored, "item", "day") == [("kept", None), ("new", march(1))]
