"""Generate small fuzzed input tables with nulls, malformed values, duplicates and key collisions.

Values are sampled from small pools, so duplicate keys, cyclic hierarchies and overlapping
intervals occur at random.
"""

from __future__ import annotations

import json
import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

from tests.by_hand.wire import FEED_LAYOUTS, split_field
from tests.support import march, tag, uid, write_table

SITES = [1, 1, 1, 2, 3, 4, 5, 6, 7]
IDS = [uid(number) for number in range(6)]
DAYS = [7, 8, 9]
NAMES = [
    "Main storeroom",
    "main storeroom",
    " Bar\t",
    "Склад",
    "a <b> & c",
    " ",
    "x" * 300,
]
TYPES = ["SALE", "WASTE", "sale", ""]
TIMES = [
    f"2025-03-0{day}T{time_of_day}{utc_offset}"
    for day in DAYS
    for time_of_day in ("00:30:00", "02:30:00", "09:00:00.123999", "23:59:59.5")
    for utc_offset in ("", "Z", "+05:45", "-03:30")
]
NUMBERS = ["0", "4", "-2.5", "1.005", "12.3456", "1e3", "+7", "-0.004", "2.675E1"]

# Field type -> (valid values, invalid values).
VALUES_BY_TYPE = {
    "": (NAMES[:-1] + ["007"], NAMES[-1:]),
    "uuid": (IDS + [IDS[0].upper()], ["nope", f" {IDS[1]}\n", IDS[2][:-1]]),
    "key": (IDS + [IDS[0].upper(), "Ключ"], ["k" * 51]),
    "flag": (["false"] * 4 + ["true"], ["TRUE", "1", " true"]),
    "bool": ([False] * 4 + [True], ["true", 1]),
    "whole": (["4", "4.0", "-1", "2e2", "007"], ["4.5", "2147483648", "n/a"]),
    "dmy": (
        ["07.03.2025", "8.3.2025", "09.03.2025"],
        ["31.02.2025", "2025-03-08", "8.3.25"],
    ),
    "dmyhm": (
        ["07.03.2025 09:30", "8.3.2025 9:00", "9.3.2025 2:30"],
        ["8.3.2025 24:00", "8.3.2025"],
    ),
    "ymd": (
        ["2025-03-01", "2025-03-08T23:00:00-05:00", "2025-03-09"],
        ["2025-02-30", "2025-3-1"],
    ),
    "clock": (["8:00", "08:05", "20:00:30"], ["25:00", "8"]),
    **dict.fromkeys(
        ["number", "money", "quantity", "price", "percent"],
        (NUMBERS, ["1,5", "NaN", "1d", ".5", " 1", "Infinity"]),
    ),
    **dict.fromkeys(
        ["wall", "zoned", "register"],
        (
            TIMES,
            [
                "0001-01-01T00:00:00Z",
                "2025-02-30T10:00:00",
                "2025-03-08 10:00:00",
                "2025",
            ],
        ),
    ),
}

# Per-field overrides for jobs that depend on specific values.
DOMAIN_VALUES = {
    ("stores", "type"): ["STORE", "STORE", "DEPARTMENT"],
    ("payment_types", "rootType"): ["PaymentType", "OrderType"],
    ("events", "id"): [uid(number) for number in range(200)],
    ("events", "type"): ["orderPaid", "orderVoided", "OrderPaid"],
    ("events", "name"): ["user", "sum", "User"],
    ("events", "value"): [IDS[0].upper(), IDS[1], "12.345", "-3"],
    ("attendances", "id"): [uid(number) for number in range(60)],
    ("cash_shifts", "id"): [uid(number) for number in range(20)],
    ("recipes", "id"): [uid(number) for number in range(20)],
    ("recipes", "dateTo"): [None, None, "2025-03-09", "2025-03-10"],
    ("recipes", "productId"): [uid(number) for number in range(30)],
}


def write_fuzzed_tables(data_dir, seed=0):
    rng = random.Random(seed)
    write_table(data_dir, "payloads", _random_payloads(rng))
    for name, rows in _random_flat_tables(rng).items():
        write_table(data_dir, name, rows)


def _random_value(rng, feed, field):
    _, path, field_type, _ = split_field(field)
    valid, invalid = VALUES_BY_TYPE[field_type]
    pool = rng.choices(
        [DOMAIN_VALUES.get((feed, path), valid), invalid, ["", None]], [30, 1, 2]
    )[0]
    return path.split("/"), rng.choice(pool)


def _random_records(rng, feed, levels):
    """Return a list of nested dicts that can be serialized as JSON or rendered as XML."""
    records = []
    for _ in range(rng.choice([0, 1, 6, 10, 10, 10])):
        record = {"unknown": {"id": "hidden", "name": "hidden"}}
        for field in levels[0].split()[1:]:
            (*parents, name), value = _random_value(rng, feed, field)
            (record.setdefault(parents[0], {}) if parents else record)[name] = value
        if feed == "store_report_presets":
            types = {"/i": rng.sample(TYPES, rng.randrange(3))}
            direction = rng.choice(["IN", "OUT", "INOUT", None])
            record["filter"] = {"dataDirection": direction, "transactionTypes": types}
        if feed == "employees":
            record |= {
                "/rolesIds": ["", "B", "b"],
                "/roleCodes": ["COOK"],
                "/name": ["second"],
            }
        if levels[1:]:
            record[levels[1].split()[0]] = _random_records(rng, feed, levels[1:])
        records.append(record)
    return records


def _render_xml(rng, name, value):
    if value is None:
        return ""
    if isinstance(value, list):
        items = [_render_xml(rng, name.lstrip("/"), item) for item in value]
        wrappers = (
            ["{}", "<page n='>'><list>{}</list></page>"]
            if name.startswith("//")
            else ["{}"]
        )
        return "\n".join(rng.choice(wrappers).format(item) for item in items)
    if isinstance(value, dict):
        comment = rng.choice(["", "", f"<!-- </{name}><{name}> -->"])
        return tag(
            name,
            comment,
            *(_render_xml(rng, key, child) for key, child in value.items()),
        )
    return tag(name, rng.choice([escape(value)] * 5 + [f"<![CDATA[{value}]]>"]))


def _random_body(rng, feed):
    body_format, layout = FEED_LAYOUTS[feed].split(maxsplit=1)
    path = layout.split()[0]
    records = _random_records(rng, feed, layout.split(">"))
    if body_format == "json":
        text = json.dumps(records if path == "." else {path: records})
        text = rng.choice([text, re.sub(r'"(-?\d+\.\d*[1-9])"', r"\1", text)])
    elif path == ".":
        text = _render_xml(rng, "document", records[0] if records else {})
    else:
        revision = rng.choice(["3", "5", "8", "", "n/a"])
        root = _render_xml(rng, "all", {path: records, "revision": revision})
        text = f'<?xml version="1.0"?>\n{root}'
    corrupted = [
        text[: len(text) // 2],
        text + text,
        text + " oops",
        "",
        None,
        "{}",
        "[]",
        "<none/>",
    ]
    return rng.choice(corrupted) if rng.random() < 0.15 else text


def _random_payloads(rng):
    rows = []
    for feed in FEED_LAYOUTS:
        for _ in range(300 if feed == "delivery_loyalty" else 60):
            run_kind = rng.choice(["daily", "daily", "backfill"])
            day = rng.choice(DAYS)
            metric = rng.choice(["MAXIMUM", "AVERAGE"])
            rows.append(
                {
                    "payload_id": len(rows),
                    "site_id": rng.choice(SITES),
                    "feed": feed,
                    "run_kind": run_kind,
                    "request_date": march(day),
                    "last_date": march(day + rng.choice([0, 0, 0, 1, 2, -1])),
                    "params": rng.choice(
                        [
                            f"a=1&metricType={metric}",
                            f"metricType={metric}&a=1",
                            "",
                            None,
                        ]
                    ),
                    "fetched_at": datetime(2025, 3, rng.randint(5, 9), tzinfo=UTC),
                    "status": rng.choices([200, 500, None], [20, 1, 1])[0],
                    "body": _random_body(rng, feed),
                }
            )
    return [*rows, rows[0] | {"payload_id": -1, "site_id": 99, "feed": "unheard_of"}]


def _random_flat_tables(rng):
    def pick_or_null(*options):
        return None if rng.random() < 0.1 else rng.choice(options)

    def random_amount():
        return pick_or_null(
            Decimal(0), Decimal("-3.50"), Decimal("12.25"), Decimal("999.99")
        )

    def random_double():
        return pick_or_null(0.0, -1.5, 2.675, 1.0005, 10.0, 7.25, 100.0, float("nan"))

    def random_date():
        consecutive_dates = [date(2025, 2, day) for day in (19, 20, 21)]
        return rng.choice([date(2025, 1, 5), *consecutive_dates, march(10)])

    def random_timestamp():
        return pick_or_null(
            datetime(2025, 3, 8, 23) + timedelta(seconds=rng.randrange(20) * 899.5)
        )

    def random_id():
        return pick_or_null(*IDS, IDS[0], IDS[0], IDS[0].upper(), "")

    def make_fact_rows(id_column, row_factory):
        rows = [
            {
                id_column: n,
                "site_id": rng.choice(SITES),
                "received_at": datetime(2025, 3, 9),
            }
            | row_factory()
            for n in range(200)
        ]
        return rng.sample(rows + rows[:20] + rows[:1] * 100, 320)

    def make_balance():
        keys = {
            "site_id": rng.choice(SITES),
            "business_date": random_date(),
            "store_id": random_id(),
        }
        return keys | {
            "product_id": random_id(),
            "amount": random_double(),
            "stock_sum": random_double(),
        }

    def make_stock_movement():
        return {
            "document_id": rng.choice(IDS),
            "transaction_type": pick_or_null(*TYPES),
            "business_date": pick_or_null(random_date()),
            **{
                f"document_{name}": pick_or_null(*NAMES)
                for name in ("num", "type", "comment")
            },
            **{name: random_id() for name in ("store_id", "product_id", "account_id")},
            **{
                name: pick_or_null(True, False)
                for name in ("incoming", "is_cost_correction")
            },
            **{name: random_amount() for name in ("amount", "line_sum", "line_cost")},
        }

    def make_order():
        return {
            "customer_id": pick_or_null(1, 1, 2, 3, rng.randrange(100)),
            "delivery_type": pick_or_null("COURIER", "COURIER", "PICKUP", "courier"),
            "courier": pick_or_null("Ann", "ann", ""),
            "trip_id": pick_or_null(1, *range(50)),
            "region": pick_or_null("North", "NORTH", "", "Неизвестно"),
            **{
                f"{name}_at": random_timestamp()
                for name in ("opened", "cooked", "cut", "sent", "delivered")
            },
            **{
                name: random_amount()
                for name in ("revenue", "order_cost", "dish_amount")
            },
        }

    def make_order_item():
        return {
            "order_id": rng.randrange(220),
            "product_id": random_id(),
            "amount": random_amount(),
        }

    def make_ledger_entry():
        return {
            "account": random_id(),
            "counteragent": pick_or_null("", "a", "A"),
            "department": pick_or_null("d"),
            "business_date": pick_or_null(random_date()),
            "entry_sum": random_amount(),
        }

    catalog_ids = [uid(number) for number in range(1, 30)]
    return {
        "stores": [
            {"id": key, "site_id": 1, "name": name}
            for key, name in zip(IDS, [NAMES[0], NAMES[0], NAMES[1], None, ""])
        ],
        "products": [
            {
                "id": key,
                "name": pick_or_null("", *NAMES),
                "parent_id": random_id(),
                "category_id": random_id(),
            }
            for key in catalog_ids
        ],
        "product_groups": [
            {
                "id": key,
                "name": pick_or_null(*NAMES),
                "parent": pick_or_null(random_id(), rng.choice(catalog_ids)),
            }
            for key in catalog_ids
        ],
        "product_categories": [
            {"id": key, "name": pick_or_null("", *NAMES[:2])} for key in IDS[:5]
        ],
        "store_balances": [make_balance() for _ in range(150)] * 2,
        "stock_movements": make_fact_rows("line_id", make_stock_movement),
        "delivery_orders": make_fact_rows("order_id", make_order),
        "ledger_entries": make_fact_rows("entry_id", make_ledger_entry),
        "revenue_plan": [
            {"site_id": site, "business_date": march(9), "planned_revenue": plan}
            for site, plan in [(1, Decimal(500)), (2, Decimal(0)), (3, None)]
        ],
        "order_items": make_fact_rows("item_id", make_order_item),
    }
