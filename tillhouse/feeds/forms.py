"""The forms that a field's text can take, each with its column type and parser."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from tillhouse.functions import parsing


@dataclass(frozen=True)
class FieldType:
    """How a field's text becomes a column value.

    `junk_reason` rejects a record whose text is neither blank nor readable; without one, such text
    counts as blank. A `repeated` form reads every occurrence of a tag instead of the first. A
    `json_literal` form sees a JSON value with its quotes, to tell `true` from `"true"`.
    """

    sql_type: str
    parse: Callable[[str], str]
    junk_reason: str | None = None
    default: str | None = None
    repeated: bool = False
    json_literal: bool = False

    @property
    def lenient(self) -> FieldType:
        """The same form, with junk counting as blank."""
        return replace(self, junk_reason=None)

    def or_else(self, default: str) -> FieldType:
        """The same form, with an SQL literal in place of a blank value."""
        return replace(self, default=default)


def decimal(precision: int, scale: int) -> FieldType:
    return FieldType(
        f"decimal({precision},{scale})",
        lambda text: parsing.parse_decimal(text, precision, scale),
        "bad_number",
    )


def text_with_default(default: str) -> FieldType:
    return FieldType("string", parsing.non_blank, default=f"'{default}'")


TEXT = FieldType("string", lambda text: text)
STRIPPED_TEXT = FieldType("string", parsing.strip, default="''")
ID = FieldType("string", parsing.parse_id)
UUID = FieldType("string", parsing.parse_uuid, "bad_uuid")

FLAG = FieldType("boolean", parsing.parse_flag)
BOOLEAN = FieldType("boolean", parsing.parse_boolean, json_literal=True)

NUMBER = FieldType("double", parsing.parse_number, "bad_number")
NUMBER_OR_ZERO = NUMBER.or_else("0")
INTEGER = FieldType("int", parsing.parse_integer, "bad_integer")
LONG = FieldType(
    "bigint", lambda text: parsing.parse_integer(text, "bigint"), "bad_integer"
)
MONEY = decimal(18, 2)
QUANTITY = decimal(18, 3)

DAY_FIRST_DATE = FieldType("date", parsing.parse_day_first_date, "bad_date")
LEADING_DATE = FieldType("date", parsing.parse_leading_date, "bad_date")
DAY_FIRST_TIME = FieldType("timestamp_ntz", parsing.parse_day_first_time, "bad_time")
TIME_OF_DAY = FieldType("string", parsing.parse_time_of_day, "bad_time")
LOCAL_TIMESTAMP = FieldType("timestamp_ntz", parsing.parse_wall_clock, "bad_time")
REGISTER_TIME = FieldType("timestamp_ntz", parsing.parse_register_time)
INSTANT = FieldType("timestamp", parsing.parse_instant, "bad_time")
OFFSET_MINUTES = FieldType("int", parsing.parse_offset_minutes)

TEXT_LIST = FieldType("array<string>", parsing.all_items, repeated=True)
CODE_LIST = FieldType("array<string>", parsing.non_blank_items, repeated=True)
ID_LIST = FieldType(
    "array<string>",
    lambda texts: f"transform({parsing.non_blank_items(texts)}, item -> lower(item))",
    repeated=True,
)
JOINED_TEXT = FieldType("string", parsing.join_items, repeated=True)
