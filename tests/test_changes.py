"""Tests for the replace, insert and merge write modes on a table of (key, day, value) rows."""

import pytest

from tests.support import values
from tillhouse.operators.changes import insert_missing, merge_by_key, replace

SCHEMA = "key int, day string, value string, arrival int"


@pytest.fixture
def stored(spark):
    return spark.createDataFrame(
        [(1, "d1", "a", 1), (2, "d2", "b", 2), (4, None, "e", 9)], SCHEMA
    )


@pytest.fixture
def batch(spark):
    rows = [(2, "d3", "x", 4), (3, "d2", "y", 5), (3, "d2", "z", 6), (4, "d2", "w", 7)]
    return spark.createDataFrame(rows, SCHEMA)


def days(spark, *day_values):
    return spark.createDataFrame([(day,) for day in day_values], "day string")


def test_replace_preserves_duplicate_keys_and_other_scopes(spark, stored, batch):
    assert values(replace(batch, days(spark, "d2")).apply(stored), "value") == list(
        "aewxyz"
    )


def test_replace_with_empty_batch_clears_scopes_including_null(spark, stored, batch):
    assert values(
        replace(batch.limit(0), days(spark, "d2", None)).apply(stored), "value"
    ) == ["a"]


def test_insert_missing_does_not_update_existing_rows(stored, batch):
    assert values(
        insert_missing(stored, batch, ["key"]).apply(stored), "value"
    ) == list("abeyz")


@pytest.mark.parametrize(("keep", "expected"), [("first", "abwy"), ("last", "aexz")])
def test_merge_respects_ordering_and_is_idempotent(stored, batch, keep, expected):
    merged_df = merge_by_key(stored, batch, ["key"], keep, "arrival", "day").apply(
        stored
    )
    assert values(merged_df, "value") == list(expected)
    rerun_changes = merge_by_key(merged_df, batch, ["key"], keep, "arrival", "day")
    assert rerun_changes.added.isEmpty() and rerun_changes.removed[0].isEmpty()


def test_chained_changes_match_sequential_application(spark, stored, batch):
    first = replace(batch, days(spark, "d1"))
    second = replace(stored.limit(1), days(spark, "d2"))
    sequential_values = values(second.apply(first.apply(stored)), "value")
    assert (
        values(first.then(second).apply(stored), "value")
        == sequential_values
        == list("aex")
    )
