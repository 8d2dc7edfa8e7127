"""Feed definitions for server event logs and replication status."""

from tillhouse.feeds.forms import INSTANT, LEADING_DATE, LONG, OFFSET_MINUTES, UUID
from tillhouse.feeds.spec import (
    SITE,
    DerivedColumn,
    Feed,
    Field,
    Format,
    RecordSpec,
    row_id,
)

EVENTS = Feed(
    "events",
    Format.XML,
    RecordSpec(
        "//event",
        (
            SITE,
            Field("id", UUID, rename="event_id", required=True),
            Field("date", INSTANT, rename="event_date"),
            Field("date", OFFSET_MINUTES, rename="event_date_offset_minutes"),
            Field("date", LEADING_DATE.lenient, rename="business_date"),
            Field("type", rename="event_type"),
            DerivedColumn("revision", "bigint", "revision"),
        ),
        key=("event_id",),
        children=RecordSpec(
            "/attribute",
            (
                DerivedColumn("attr_position", "int", "child_position"),
                row_id("event_id", "child_position", name="attr_id"),
                Field("name", rename="attr_name"),
                Field("value", rename="attr_value"),
                Field("type", rename="attr_type"),
            ),
            table="event_attributes",
        ),
    ),
    day="business_date",
    envelope=(Field("revision", LONG.lenient),),
)

REPLICATIONS = Feed(
    "replications",
    Format.XML,
    RecordSpec(
        "//replicationStatusDto",
        (
            SITE,
            Field("departmentId", UUID),
            Field("departmentName"),
            Field("lastReceiveDate", INSTANT),
            Field(
                "lastReceiveDate",
                OFFSET_MINUTES,
                rename="last_receive_date_offset_minutes",
            ),
            Field("lastSendDate", INSTANT),
            Field(
                "lastSendDate", OFFSET_MINUTES, rename="last_send_date_offset_minutes"
            ),
            Field("status"),
        ),
    ),
)
