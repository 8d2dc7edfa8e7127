"""SQL expression builders that parse string fields into typed values.

Each parser returns null for blank or malformed input and never raises. Spark's built-in casts are
too permissive (`NaN`, `1d`, `TRUE`, a bare year), so the format is validated first.
"""

from __future__ import annotations

_UUID = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
_NUMBER = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = (
    rf"({_ISO_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"
)
_DAY_FIRST = rf"(\d\d?)\.(\d\d?)\.({_YEAR})"
_HOUR_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]?\d"


def _when_matches(text: str, pattern: str, value_expr: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {value_expr} END"


def non_blank(text: str) -> str:
    """Convert an empty string to null."""
    return f"nullif({text}, '')"


def strip(text: str) -> str:
    """Strip Unicode whitespace from both ends; `trim` would leave tabs and non-breaking spaces."""
    return rf"regexp_replace({text}, r'(?U)\A\s++|(?<!\s)\s++\z', '')"


def parse_id(text: str) -> str:
    """Normalize an ID to lowercase for case-insensitive comparison."""
    return f"lower({non_blank(text)})"


def parse_uuid(text: str) -> str:
    return _when_matches(text, _UUID, f"lower({text})")


def parse_flag(text: str) -> str:
    """Parse exactly `true` as true and anything else, including blank input, as false."""
    return f"({text} <=> 'true')"


def parse_boolean(text: str) -> str:
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_number(text: str) -> str:
    """Parse a finite double."""
    finite_expr = (
        f"CASE WHEN abs(double({text})) < double('inf') THEN double({text}) END"
    )
    return _when_matches(text, _NUMBER, finite_expr)


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal, rounding the input digits half away from zero; overflow returns null."""
    # Rescaling an extreme exponent is expensive, so values that underflow a double are read as zero.
    digits = f"CASE WHEN double({text}) = 0 THEN '0' ELSE {text} END"
    return _when_matches(
        text, _NUMBER, f"try_cast({digits} AS decimal({precision}, {scale}))"
    )


def parse_integer(text: str, sql_type: str = "int") -> str:
    """Parse an integral value that fits `sql_type`, such as `4`, `4.0` or `4e2`."""
    decimal_expr = parse_decimal(text, 38, 19)
    integer_expr = f"try_cast({decimal_expr} AS {sql_type})"
    return (
        rf"CASE WHEN {text} RLIKE r'\A[+-]?\d+\z' THEN try_cast({text} AS {sql_type}) "
        f"WHEN {decimal_expr} = {integer_expr} THEN {integer_expr} END"
    )


def parse_money_or_zero(text: str) -> str:
    """Parse a monetary amount, defaulting to 0 for blank or invalid input."""
    return f"coalesce({parse_decimal(text, 18, 2)}, 0)"


def _reorder_year_first(text: str) -> str:
    return f"regexp_replace({text}, r'{_DAY_FIRST}', '$3-$2-$1')"


def parse_day_first_date(text: str) -> str:
    """Parse a day-first date such as `26.04.2023` or `1.2.2025`."""
    return _when_matches(
        text, _DAY_FIRST, f"try_cast({_reorder_year_first(text)} AS date)"
    )


def parse_day_first_time(text: str) -> str:
    """Parse a day-first timestamp such as `29.07.2025 09:30`; zero padding is optional."""
    timestamp_expr = f"try_cast({_reorder_year_first(text)} AS timestamp_ntz)"
    return _when_matches(text, f"{_DAY_FIRST} {_HOUR_MINUTE}", timestamp_expr)


def parse_leading_date(text: str) -> str:
    """Parse the ISO date prefix of a string, without time zone conversion."""
    date_prefix = f"left({text}, 10)"
    return _when_matches(date_prefix, _ISO_DATE, f"try_cast({date_prefix} AS date)")


def parse_time_of_day(text: str) -> str:
    """Normalize a time such as `8:00` or `20:00:30` to an `HH:mm:ss` string."""
    padded = rf"regexp_replace({text}, r'\b\d\b', '0$0')"
    return _when_matches(
        text, rf"{_HOUR_MINUTE}(?::[0-5]?\d)?", f"rpad({padded}, 8, ':00')"
    )


def _extract_local_timestamp(text: str) -> str:
    return non_blank(rf"regexp_extract({text}, r'\A{_ISO_TIME}\z', 1)")


def parse_wall_clock(text: str) -> str:
    """Parse an ISO timestamp as local time (`timestamp_ntz`), ignoring its UTC offset."""
    return f"try_cast({_extract_local_timestamp(text)} AS timestamp_ntz)"


def parse_register_time(text: str) -> str:
    """Parse local time, truncated to milliseconds. Registers encode null as a year before 1753."""
    truncated = (
        f"left({_extract_local_timestamp(text)}, {len('2025-01-01T00:00:00.000')})"
    )
    return f"CASE WHEN {text} >= '1753' THEN try_cast({truncated} AS timestamp_ntz) END"


def _extract_offset_minutes(text: str) -> str:
    minutes = f"(try_cast(substr({text}, -5, 2) AS int) * 60 + try_cast(right({text}, 2) AS int))"
    return f"CASE substr({text}, -6, 1) WHEN '+' THEN {minutes} WHEN '-' THEN -{minutes} ELSE 0 END"


def parse_offset_minutes(text: str) -> str:
    """Parse an ISO timestamp's UTC offset as signed minutes; `Z` or a missing offset is 0."""
    return f"CASE WHEN {parse_wall_clock(text)} IS NOT NULL THEN {_extract_offset_minutes(text)} END"


def parse_instant(text: str) -> str:
    """Parse an ISO timestamp as an instant. No offset means UTC, not the session time zone."""
    as_utc = f"try_cast(concat({_extract_local_timestamp(text)}, 'Z') AS timestamp)"
    return f"({as_utc} - make_dt_interval(0, 0, {_extract_offset_minutes(text)}))"


def all_items(texts: str) -> str:
    """Return the array unchanged, or an empty array if it is null."""
    return f"coalesce({texts}, array())"


def non_blank_items(texts: str) -> str:
    return f"array_remove({all_items(texts)}, '')"


def join_items(texts: str) -> str:
    return f"array_join({all_items(texts)}, ', ')"
