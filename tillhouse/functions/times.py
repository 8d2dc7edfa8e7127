"""Date ranges and date/time arithmetic, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`, unbounded by default."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The period starts on {self.first}, after its end on {self.last}"
            )

    def days(self) -> str:
        return date_sequence(date_literal(self.first), date_literal(self.last))

    def dates(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def holds(self, date_expr: str) -> str:
        return self.overlaps(date_expr, date_expr)

    def holds_time(self, timestamp: str) -> str:
        """Build a SQL range predicate on a local timestamp that supports predicate pushdown."""
        start = f"{self.first} 00:00:00"
        end = f"{self.last} 23:59:59.999999"
        return f"({timestamp} >= TIMESTAMP_NTZ '{start}' AND {timestamp} <= TIMESTAMP_NTZ '{end}')"

    def holds_instant(self, instant: str) -> str:
        """Build a SQL range predicate on an instant, using UTC day boundaries."""
        start = f"{self.first} 00:00:00Z"
        end = f"{self.last} 23:59:59.999999Z"
        return f"({instant} >= TIMESTAMP_LTZ '{start}' AND {instant} <= TIMESTAMP_LTZ '{end}')"

    def limits(self, predicate: str) -> str:
        """Return the predicate, or `true` for an unbounded range so null dates are included."""
        return "true" if self == Period() else predicate

    def overlaps(self, start: str, end: str) -> str:
        return f"({start} <= {date_literal(self.last)} AND {end} >= {date_literal(self.first)})"


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def date_sequence(start: str, end: str) -> str:
    """Build an inclusive date sequence, or null where `sequence` would be descending."""
    return f"CASE WHEN {start} <= {end} THEN sequence({start}, {end}) END"


def to_utc_date(instant: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({instant}) / 86400)))"


def end_of_day(date_expr: str) -> str:
    return f"cast({date_expr} AS timestamp_ntz) + INTERVAL '23:59:59' HOUR TO SECOND"


def half_hour_start(timestamp: str) -> str:
    midnight = f"cast(date({timestamp}) AS timestamp_ntz)"
    bucket_index = f"int(({timestamp} - {midnight}) div INTERVAL 30 MINUTES)"
    return f"{midnight} + make_dt_interval(0, 0, {bucket_index} * 30)"


def microseconds_between(start: str, end: str) -> str:
    return f"(({end} - {start}) div INTERVAL 1 MICROSECOND)"


def microseconds_to_minutes(microseconds: str) -> str:
    return f"(({microseconds}) / 60000000)"


def elapsed_minutes(start: str, end: str) -> str:
    """Compute elapsed fractional minutes, or null if either input is null or `end` < `start`."""
    return f"CASE WHEN {end} >= {start} THEN {microseconds_to_minutes(microseconds_between(start, end))} END"
