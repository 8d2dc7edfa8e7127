"""Tests for field parsers on valid, blank and malformed input."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.support import collect_rows, uid
from tillhouse.functions import parsing, times

CASES = {
    "flag": (
        parsing.parse_flag,
        {"true": True, "TRUE": False, "1": False, "": False, None: False},
    ),
    "id": (parsing.parse_id, {" Ключ-A": " ключ-a", "": None, None: None}),
    "uuid": (
        parsing.parse_uuid,
        {
            uid(1).upper(): uid(1),
            uid(1) + "\n": None,
            uid(1).replace("-", ""): None,
            "": None,
        },
    ),
    "number": (
        parsing.parse_number,
        {"1.5": 1.5, "-1e3": -1000, "+007": 7}
        | dict.fromkeys(
            ["1,5", "NaN", "1d", ".5", "5.", " 1", "1\n", "٣", "1e999", "", None]
        ),
    ),
    "cents": (
        lambda text: parsing.parse_decimal(text, 18, 2),
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1.00499999999999999999999999999999999999999": Decimal("1.00"),
            "1234567890123456.785": Decimal("1234567890123456.79"),
            "2.675e1": Decimal("26.75"),
            "1e-999999999": 0,
            "9999999999999999.995": None,
            "1e999999999": None,
            "1e99999999999": None,
        },
    ),
    "integer": (
        parsing.parse_integer,
        {"4": 4, "4.0": 4, "4e2": 400, "-2147483648": -(2**31)}
        | dict.fromkeys(
            ["4.5", "2147483648", "2147483648.0", "1e30", "four", "", None]
        ),
    ),
    "day_first_date": (
        parsing.parse_day_first_date,
        {"01.02.2025": date(2025, 2, 1), "1.2.2025": date(2025, 2, 1)}
        | dict.fromkeys(
            ["31.02.2025", "1.2.25", "2025-02-01", "01.02.2025 09:00", "1.1.0000", ""]
        ),
    ),
    "day_first_time": (
        parsing.parse_day_first_time,
        {
            "9.3.2025 2:30": datetime(2025, 3, 9, 2, 30),
            "9.3.2025 24:00": None,
            "9.3.2025": None,
        },
    ),
    "leading_date": (
        parsing.parse_leading_date,
        {
            "2025-02-01T00:00:00+05:00": date(2025, 2, 1),
            "2025-2-1": None,
            "2025-02-30": None,
        },
    ),
    "time_of_day": (
        parsing.parse_time_of_day,
        {
            "8:5": "08:05:00",
            "20:00:30": "20:00:30",
            "24:00": None,
            "8:60": None,
            "8": None,
        },
    ),
    "wall_clock": (
        parsing.parse_wall_clock,
        {
            "2025-02-01T01:30:00+05:00": datetime(2025, 2, 1, 1, 30),
            "2025-03-09T02:30:00.1234569Z": datetime(2025, 3, 9, 2, 30, 0, 123456),
        }
        | dict.fromkeys(
            ["2025-02-30T10:00:00", "2025-02-01T10:00:00+24:00", "2025", "", None]
        ),
    ),
    "register_time": (
        parsing.parse_register_time,
        {
            "2025-02-01T09:00:00.123999": datetime(2025, 2, 1, 9, 0, 0, 123000),
            "1753-01-01T00:00:00": datetime(1753, 1, 1),
        }
        | dict.fromkeys(["1752-12-31T00:00:00", "0001-01-01T00:00:00Z", "unknown", ""]),
    ),
    "instant": (
        parsing.parse_instant,
        {
            "2025-02-01T01:30:00+05:00": datetime(2025, 1, 31, 20, 30, tzinfo=UTC),
            "2025-03-09T05:00:00-03:30": datetime(2025, 3, 9, 8, 30, tzinfo=UTC),
            "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
            "2025-02-01": None,
            "": None,
        },
    ),
    "offset": (
        parsing.parse_offset_minutes,
        {
            "2025-02-01T01:30:00-03:30": -210,
            "2025-02-01T01:30:00.5Z": 0,
            "soon +01:00": None,
        },
    ),
    "strip": (parsing.strip, {"\t x  y \n": "x  y", "  ": "", None: None}),
    "half_hour": (
        lambda text: times.half_hour_start(f"cast({text} AS timestamp_ntz)"),
        {
            "2025-03-09 02:59:59.9": datetime(2025, 3, 9, 2, 30),
            "1969-12-31 23:29:00": datetime(1969, 12, 31, 23),
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    build_expr, expected = CASES[name]
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    results = collect_rows(df.selectExpr("text", f"{build_expr('text')} AS value"))
    assert {row["text"]: row["value"] for row in results} == expected


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        times.Period(date(2025, 3, 2), date(2025, 3, 1))
