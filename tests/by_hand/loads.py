"""Reference loads that build the expected tables by applying responses sequentially."""

from datetime import datetime, time

from tests.by_hand.wire import (
    first,
    get_valid_responses,
    groups,
    last,
    get_latest_valid_records,
    live,
    table,
    valid,
)


def to_date(timestamp):
    return timestamp and timestamp.date()


def offset(timestamp):
    return timestamp and int(timestamp.utcoffset().total_seconds() / 60)


def texts(record, path):
    return [element.text or "" for element in record.node.findall(path)]


def employee(r):
    return r.plus(
        public_external_data=r.public_external_data or "",
        all_role_ids=[text.lower() for text in texts(r, "rolesIds") if text],
        all_role_codes=[text for text in texts(r, "roleCodes") if text],
        all_department_codes=[text for text in texts(r, "departmentCodes") if text],
    )


def preset(r):
    types = texts(r, ".//transactionTypes/i")
    direction = r.node.findtext(".//dataDirection")
    return r.plus(
        data_direction=direction, types=types, transaction_types=", ".join(types)
    )


def price_category(r):
    candidates = [value for value in (r.percent, r.delta, 0) if value is not None]
    return r.plus(strategy_type=r.type, strategy_value=candidates[0])


def replication(r):
    return r.plus(
        last_receive_date_offset_minutes=offset(r.last_receive_date),
        last_send_date_offset_minutes=offset(r.last_send_date),
    )


def recent(r):
    return (
        not r.date_from
        or 0 <= (r.response.request_date - r.date_from.date()).days <= 1461
    )


SNAPSHOT_TRANSFORMS = {
    "accounts": live,
    "attendance_types": lambda records: first(live(records), "code"),
    "employee_availability": lambda records: list(filter(recent, records)),
    "employee_roles": lambda records: first(live(records), "id"),
    "employee_salaries": list,
    "employee_shifts": lambda records: [
        r.plus(business_date=to_date(r.date_from)) for r in first(records, "id")
    ],
    "employees": lambda records: list(map(employee, first(live(records), "id"))),
    "order_cycle": lambda records: [
        r.plus(metric_type=r.metric_type or "") for r in records
    ],
    "payment_types": lambda records: [
        r for r in live(records) if r.root_type == "PaymentType"
    ],
    "price_categories": lambda records: list(map(price_category, first(records, "id"))),
    "product_categories": lambda records: first(live(records), "id"),
    "product_groups": lambda records: first(live(records), "id"),
    "product_types": lambda records: first(live(records), "id"),
    "products": lambda records: [
        r.plus(parent_id=r.parent, category_id=r.category)
        for r in first(live(records), "id")
    ],
    "replications": lambda records: list(map(replication, records)),
    "schedule_types": lambda records: first(records, "id"),
    "store_report_presets": lambda records: list(map(preset, first(records, "id"))),
    "stores": lambda records: first(
        [r.plus(name=(r.name or "").strip()) for r in records if r.type == "STORE"],
        "id",
    ),
    "suppliers": list,
}


def get_current_snapshot(data_dir, feed):
    return SNAPSHOT_TRANSFORMS[feed](get_latest_valid_records(data_dir, feed))


def build_dated_rows(responses):
    """Yield table rows from the responses of a date-based feed."""
    for r in valid(responses):
        day = r.response.request_date
        children = [child for child in r.children if child.valid]
        match r.response.feed:
            case "attendances":
                yield r.plus(business_date=to_date(r.date_from))
            case "cash_shifts":
                yield r.plus(business_date=to_date(r.open_date))
            case "delivery_consolidated" | "store_operations":
                yield r.plus(business_date=r.date, payload_id=r.response.payload_id)
            case "store_balances":
                ids = {"store_id": r.store, "product_id": r.product}
                yield r.plus(business_date=day, stock_sum=r.sum, **ids)
            case "counteragent_balances":
                as_of = datetime.combine(day, time(23, 59, 59))
                yield r.plus(
                    business_date=day, counteragent=r.counteragent or "", as_of=as_of
                )
            case "delivery_couriers":
                for c in children:
                    counts = {
                        "doubled_orders": c.double_orders,
                        "tripled_orders": c.triple_orders,
                    }
                    yield r.plus(**c, **counts, business_date=day)
            case "delivery_half_hour":
                yield from (
                    r.plus(**c, business_date=r.half_hour_date.date()) for c in children
                )
            case "delivery_loyalty":
                for c in children:
                    region_row = r.plus(
                        business_date=r.date, region=c.region or "Неизвестно"
                    )
                    yield region_row.plus(region_order_count=c.order_count)


def overwrite_date_range(rows, responses, start, end):
    """Return one site's existing rows outside [start, end] and the responses' rows within it."""

    def in_range(row):
        return row.business_date and start <= row.business_date <= end

    return [row for row in rows if not in_range(row)], list(
        filter(in_range, build_dated_rows(responses))
    )


def overwrite_by_day(rows, responses):
    partitions = groups(rows, "site_id", "business_date")
    for response in sorted(
        last(responses, "request_date"), key=lambda r: r.request_date
    ):
        day = response.request_date
        partitions[response.site_id, day] = overwrite_date_range(
            [], [response], day, day
        )[1]
    return flatten(partitions)


def flatten(grouped):
    return [row for rows in grouped.values() for row in rows]


def pair_loyalty_responses(data_dir, run_kind):
    requests = groups(
        get_valid_responses(data_dir, "delivery_loyalty", run_kind),
        "request_date",
        "site_id",
    )
    for key in sorted(requests):
        metric_responses = [
            last([r for r in requests[key] if f"metricType={metric}" in r.pairs])
            for metric in ("MAXIMUM", "AVERAGE")
        ]
        if all(metric_responses):
            yield metric_responses[0] + metric_responses[1]


def events(data_dir):
    return [
        r.plus(
            event_id=r.id,
            event_date=r.date,
            event_date_offset_minutes=offset(r.date),
            business_date=to_date(r.date),
            event_type=r.type,
            revision=r.response.revision,
            attribute_count=len(r.children),
        )
        for r in first(valid(get_valid_responses(data_dir, "events")), "id")
    ]


def event_attributes(data_dir):
    return [
        e.plus(
            attr_position=a.position,
            attr_name=a.name,
            attr_value=a.value,
            attr_type=a.type,
        )
        for e in events(data_dir)
        for a in e.children
    ]


def invoices(data_dir):
    return last(valid(get_valid_responses(data_dir, "invoices")), "document_number")


def invoice_items(data_dir):
    return [
        invoice.plus(**item, line_position=item.position)
        for invoice in invoices(data_dir)
        for item in invoice.children
        if item.valid
    ]


def recipes(data_dir):
    return [
        r.plus(
            chart_id=r.id,
            writeoff_strategy=r.product_writeoff_strategy,
            size_strategy=r.product_size_assembly_strategy,
        )
        for r in first(get_latest_valid_records(data_dir, "recipes"), "id")
    ]


def recipe_items(data_dir):
    items = [
        recipe.plus(
            **item, item_id=item.id, product_size_spec=item.product_size_specification
        )
        for recipe in recipes(data_dir)
        for item in recipe.children
        if item.valid
    ]
    return first(items, "item_id")


DOCUMENT_LOADERS = {
    loader.__name__: loader
    for loader in (
        events,
        event_attributes,
        invoices,
        invoice_items,
        recipes,
        recipe_items,
    )
}


def expected_after_load(data_dir, table_name):
    """Return the expected table rows after a daily or on-demand load."""
    if table_name in SNAPSHOT_TRANSFORMS:
        return get_current_snapshot(data_dir, table_name)
    if table_name in DOCUMENT_LOADERS:
        return DOCUMENT_LOADERS[table_name](data_dir)
    daily_responses = get_valid_responses(data_dir, table_name, "daily")
    match table_name:
        case "delivery_regions":
            non_empty = [
                response
                for response in get_valid_responses(data_dir, table_name)
                if response.records
            ]
            return [r.plus(region=r.region or "") for r in valid(last(non_empty))]
        case "attendances":
            return first(build_dated_rows(daily_responses), "id")
        case "delivery_consolidated":
            return last(build_dated_rows(daily_responses), "business_date")
        case "cash_shifts":
            return first(overwrite_by_day([], daily_responses), "id")
        case "store_balances":
            return overwrite_by_day(table(data_dir, table_name), daily_responses)
        case "delivery_loyalty":
            partitions = {}
            for pair in pair_loyalty_responses(data_dir, "daily"):
                partitions |= groups(build_dated_rows(pair), "site_id", "business_date")
            return flatten(partitions)
    return overwrite_by_day([], daily_responses)


def expected_after_backfill(data_dir, feed):
    """Return the expected table rows after a daily load followed by a backfill."""
    rows = expected_after_load(data_dir, feed)
    backfill_responses = get_valid_responses(data_dir, feed, "backfill")
    match feed:
        case "order_cycle":
            return rows
        case "cash_shifts":
            return first([*rows, *build_dated_rows(backfill_responses)], "id")
        case "delivery_loyalty":
            batches = pair_loyalty_responses(data_dir, "backfill")
        case "attendances" | "delivery_consolidated" | "store_operations":
            batches = [[response] for response in last(backfill_responses)]
        case _:
            return overwrite_by_day(rows, backfill_responses)
    rows_by_site = groups(rows, "site_id")
    for batch in batches:
        site = (batch[0].site_id,)
        end = min(response.last_date for response in batch)
        retained_rows, new_rows = overwrite_date_range(
            rows_by_site.get(site, []), batch, batch[0].request_date, end
        )
        rows_by_site[site] = retained_rows + new_rows
        if feed == "attendances":
            rows_by_site[site] = first(new_rows + retained_rows, "id")
        if feed == "delivery_consolidated":
            rows_by_site[site] = last(retained_rows + new_rows, "business_date")
    return flatten(rows_by_site)
