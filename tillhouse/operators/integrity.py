"""Checks for primary and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.keys import aggregate, union_all


class ForeignKey(NamedTuple):
    """A column whose values must reference an `id` in the target table."""

    table: str
    column: str
    target: str
    nullable: bool = True


def find_duplicate_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Return the primary key values that occur more than once."""
    return (
        aggregate(df, [column], row_count="count(*)")
        .filter("row_count > 1")
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"string({column}) AS key_value",
            "'repeated' AS violation",
            "row_count",
        )
    )


def find_foreign_key_violations(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return orphaned foreign key values and nulls in non-nullable foreign keys.

    Each table is scanned once for all of its foreign keys. Values are aggregated before the join,
    so a hot key is looked up only once.
    """
    fk_values_df = union_all(
        _unpivot_foreign_keys(tables[table], list(table_fks))
        for table, table_fks in groupby(sorted(foreign_keys), lambda fk: fk.table)
    )
    target_ids_df = union_all(
        tables[target].selectExpr(f"'{target}' AS target", "id AS key_value")
        for target in sorted({fk.target for fk in foreign_keys})
    )
    group_keys = ["table_name", "column_name", "target", "key_value"]
    return (
        aggregate(fk_values_df, group_keys, row_count="count(*)")
        .join(target_ids_df, ["target", "key_value"], "left_anti")
        .selectExpr(
            "table_name",
            "column_name",
            "key_value",
            "if(key_value IS NULL, 'null', 'orphan') AS violation",
            "row_count",
        )
    )


def _unpivot_foreign_keys(
    df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{fk.table}', '{fk.column}', '{fk.target}', {fk.nullable}, {fk.column}"
        for fk in foreign_keys
    )
    return df.selectExpr(
        f"stack({len(foreign_keys)}, {stack_args}) AS (table_name, column_name, target, nullable, key_value)"
    ).filter("key_value IS NOT NULL OR NOT nullable")
