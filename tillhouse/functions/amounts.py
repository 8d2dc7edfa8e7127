"""SQL expression builders for monetary amounts and quantities."""

from __future__ import annotations

MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,3)"


def total(expr: str, sql_type: str) -> str:
    """Sum `expr`, treating nulls as 0, and cast the result to `sql_type`."""
    return f"cast(coalesce(sum({expr}), 0) AS {sql_type})"


def signed_amount(expr: str) -> str:
    """Return `expr` for incoming stock movements and its negation otherwise."""
    return f"CASE WHEN incoming THEN {expr} ELSE -{expr} END"


def nan_as_null(expr: str) -> str:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it in sums."""
    return f"nanvl({expr}, NULL)"


def in_millions(expr: str) -> str:
    return f"{expr} / 1000000"
