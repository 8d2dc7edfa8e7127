"""Reference implementations of the reports that read responses, each named after its job."""

from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import product

from tests.by_hand import loads
from tests.by_hand.wire import (
    FEED_LAYOUTS,
    LENGTH_LIMITED_FIELDS,
    parse_money_or_zero,
    first,
    get_valid_responses,
    groups,
    landed,
    last,
    get_latest_valid_records,
    split_field,
    live,
    table,
    valid,
)


def total(rows, name):
    return sum(row[name] or 0 for row in rows)


def minutes(start, end):
    return (end - start).total_seconds() / 60


def get_latest_responses(responses):
    return last(sorted(responses, key=lambda response: response.request_date))


def upsert_attendances(data_dir):
    return last(
        loads.build_dated_rows(get_valid_responses(data_dir, "attendances")), "id"
    )


def stream_attendances(data_dir):
    return first(
        loads.build_dated_rows(get_valid_responses(data_dir, "attendances")), "id"
    )


def stream_delivery_consolidated(data_dir):
    return last(
        loads.build_dated_rows(get_valid_responses(data_dir, "delivery_consolidated")),
        "business_date",
    )


def stream_delivery_loyalty(data_dir):
    return loads.expected_after_load(data_dir, "delivery_loyalty")


def stream_events(data_dir):
    return loads.events(data_dir)


def bad_responses(data_dir):
    request_keys = ("site_id", "feed", "run_kind", "request_date", "last_date", "pairs")
    for attempts in groups(landed(data_dir), *request_keys).values():
        recovered = (
            None
            if attempts[0].feed == "invoices"
            else any(not r.reason for r in attempts)
        )
        yield from (r.plus(recovered=recovered) for r in attempts if r.reason)


def backfill_gaps(data_dir):
    feeds = """attendances cash_shifts counteragent_balances delivery_consolidated delivery_couriers
        delivery_half_hour store_balances store_operations""".split()
    requests = [(feed, "") for feed in feeds]
    requests += [("delivery_loyalty", "MAXIMUM"), ("delivery_loyalty", "AVERAGE")]
    sites = {row.site_id for row in table(data_dir, "payloads")}
    grouped_responses = groups(landed(data_dir), "site_id", "feed", "run_kind")
    for site, (feed, metric) in product(sites, requests):
        for day_offset in range(13 if feed == "delivery_half_hour" else 14):
            day = date(2025, 2, 24) + timedelta(day_offset)
            attempts = [
                r
                for r in grouped_responses.get((site, feed, "backfill"), [])
                if r.request_date <= day <= r.last_date
                and (not metric or f"metricType={metric}" in r.pairs)
            ]
            if all(r.reason for r in attempts):
                gap = {
                    "site_id": site,
                    "feed": feed,
                    "business_date": day,
                    "metric_type": metric,
                }
                yield gap | {"attempts": len(attempts)}


def feed_freshness(data_dir):
    daily_payloads = [
        row for row in table(data_dir, "payloads") if row.run_kind == "daily"
    ]
    latest_run_date = max(row.request_date for row in daily_payloads)
    feeds = FEED_LAYOUTS.keys() - {
        "order_cycle",
        "delivery_regions",
        "recipes",
        "invoices",
    }
    grouped_responses = groups(landed(data_dir), "site_id", "feed", "run_kind")
    for site, feed in product({row.site_id for row in daily_payloads}, feeds):
        attempts = grouped_responses.get((site, feed, "daily"), [])
        valid_by_date = groups([r for r in attempts if not r.reason], "request_date")
        required = {
            f"metricType={m}"
            for m in ("MAXIMUM", "AVERAGE")
            if feed == "delivery_loyalty"
        }
        params = {
            day: {p for r in group for p in r.pairs}
            for (day,), group in valid_by_date.items()
        }
        complete_dates = [day for day in params if required <= params[day]]
        last_success_date = max(complete_dates, default=None)
        yield {
            "site_id": site,
            "feed": feed,
            "bad_responses": sum(bool(r.reason) for r in attempts),
            "last_good_date": last_success_date,
            "days_behind": last_success_date
            and (latest_run_date - last_success_date).days,
        }


def load_counts(data_dir):
    feeds = "attendances cash_shifts counteragent_balances store_balances store_operations".split()
    for responses in groups(
        landed(data_dir), "feed", "run_kind", "request_date"
    ).values():
        if responses[0].feed in feeds:
            loaded = last([r for r in responses if not r.reason])
            valid_flags = [
                record.valid for response in loaded for record in response.records
            ]
            yield responses[0].plus(
                responses=len(responses),
                bad_responses=sum(bool(r.reason) for r in responses),
                sites_loaded=len(loaded),
                valid_records=valid_flags.count(True),
                invalid_records=valid_flags.count(False),
            )


def cash_shift_quarantine(data_dir):
    for response in get_valid_responses(data_dir, "cash_shifts"):
        seen_ids = set()
        for r in response.records:
            rules = {
                "missing_id": r.missing,
                "bad_integer": r.junk,
                "too_long": r.too_long,
                "repeated_id": r.id in seen_ids,
            }
            if reasons := ",".join(
                reason for reason, failed in rules.items() if failed
            ):
                lineage = {
                    "payload_id": response.payload_id,
                    "record_position": r.position,
                }
                yield r.plus(reasons=reasons, **lineage)
            if r.valid:
                seen_ids.add(r.id)


def cash_shift_daily_totals(data_dir):
    measures = ["sales_cash", "sales_card", "sales_credit", "cash_diff"]
    shifts = last(
        loads.build_dated_rows(get_valid_responses(data_dir, "cash_shifts")), "id"
    )
    for (_, day), rows in groups(shifts, "site_id", "business_date").items():
        if day:
            yield rows[0].plus(
                shift_count=len(rows),
                open_shifts=sum(r.close_date is None for r in rows),
                short_shifts=sum(
                    parse_money_or_zero(r.texts["cash_diff"]) < 0 for r in rows
                ),
                **{
                    name: sum(parse_money_or_zero(r.texts[name]) for r in rows)
                    for name in measures
                },
            )


def counteragent_balances_as_of(data_dir):
    cutoff = datetime(2025, 3, 7, tzinfo=UTC)
    responses = [
        r
        for r in get_valid_responses(data_dir, "counteragent_balances")
        if r.fetched_at <= cutoff
    ]
    for rows in groups(
        loads.build_dated_rows(get_latest_responses(responses)), "site_id", "account"
    ).values():
        yield rows[0].plus(record_count=len(rows), balance=total(rows, "sum"))


def chain(parents, node):
    """Return a node and its ancestors, stopping if a cycle is detected."""
    visited = {}
    while node in parents and node not in visited:
        visited[node], node = True, parents[node]
    return list(visited)


def account_tree_balances(data_dir):
    accounts = [
        a
        for a in first(live(get_latest_valid_records(data_dir, "accounts")), "id")
        if a.id
    ]
    parents = {(a.site_id, a.id): (a.site_id, a.account_parent_id) for a in accounts}
    entries = groups(
        first(table(data_dir, "ledger_entries"), "entry_id"), "site_id", "account"
    )
    direct_balances = {
        node: total(entries.get(node, []), "entry_sum") for node in parents
    }
    subtree_balances = defaultdict(list)
    for node in parents:
        for ancestor in chain(parents, node):
            subtree_balances[ancestor].append(direct_balances[node])
    for a, node in zip(accounts, parents):
        yield a.plus(
            account_id=a.id,
            account_name=a.name,
            account_count=len(subtree_balances[node]),
            own_balance=direct_balances[node],
            total_balance=sum(subtree_balances[node]),
        )


def events_since_revision(data_dir):
    def get_max_revision(responses):
        return max(
            (r.revision for r in responses if r.revision is not None), default=-1
        )

    responses_by_site = groups(get_valid_responses(data_dir, "events"), "site_id")
    for site, events in groups(loads.events(data_dir), "site_id").items():
        start = get_max_revision(
            r for r in responses_by_site[site] if r.request_date < date(2025, 3, 8)
        )
        end = get_max_revision(responses_by_site[site])
        for event in events:
            if start == -1 or (event.revision is not None and event.revision >= start):
                yield event.plus(from_revision=start, next_revision=end)


def event_activity_by_employee(data_dir):
    def get_attribute(event, name):
        return next((a.value for a in event.children if a.name == name), None) or ""

    employee_names = {
        (e.site_id, e.id): e.name
        for e in loads.get_current_snapshot(data_dir, "employees")
    }
    events = [
        e.plus(
            employee_id=get_attribute(e, "user").lower(),
            amount=parse_money_or_zero(get_attribute(e, "sum")),
        )
        for e in loads.events(data_dir)
    ]
    for (site, employee_id, day), rows in groups(
        events, "site_id", "employee_id", "business_date"
    ).items():
        if employee_id and day:
            paid = [e for e in rows if e.type == "orderPaid"]
            voided = [e for e in rows if e.type == "orderVoided"]
            yield rows[0].plus(
                employee_name=employee_names.get((site, employee_id)),
                event_count=len(rows),
                paid_count=len(paid),
                paid_sum=total(paid, "amount"),
                voided_count=len(voided),
                voided_sum=total(voided, "amount"),
            )


def measure_overlap(start, end, spans):
    """Return the overlapping span count, minutes covered, and minutes until the first overlap."""
    overlaps = sorted((a, b) for a, b in spans if a < end and b > start)
    covered_minutes, covered_until = 0, start
    for a, b in overlaps:
        covered_minutes += max(0, minutes(max(a, covered_until), min(b, end)))
        covered_until = max(covered_until, b)
    return (
        len(overlaps),
        covered_minutes,
        max(0, minutes(start, overlaps[0][0])) if overlaps else None,
    )


def planned_and_worked_shifts(data_dir):
    def is_valid_shift(r):
        return r.employee_id and r.date_from and r.date_to and r.date_from < r.date_to

    attendances_by_employee = groups(
        filter(is_valid_shift, upsert_attendances(data_dir)), "site_id", "employee_id"
    )
    for shift in filter(
        is_valid_shift, loads.get_current_snapshot(data_dir, "employee_shifts")
    ):
        attendances = attendances_by_employee.get(
            (shift.site_id, shift.employee_id), []
        )
        spans = [(a.date_from, a.date_to) for a in attendances]
        count, worked_minutes, late_minutes = measure_overlap(
            shift.date_from, shift.date_to, spans
        )
        yield shift.plus(
            shift_id=shift.id,
            shift_start=shift.date_from,
            planned_minutes=minutes(shift.date_from, shift.date_to),
            attendance_count=count,
            worked_minutes=worked_minutes,
            late_minutes=late_minutes,
        )


def attendance_pay_with_salary(data_dir):
    salaries = groups(
        get_latest_valid_records(data_dir, "employee_salaries"),
        "site_id",
        "employee_id",
    )
    roles = loads.get_current_snapshot(data_dir, "employee_roles")
    rates = {(role.site_id, role.id): role.payment_per_hour for role in roles}
    payment_fields = ["regular_payment_sum", "overtime_payed_sum", "other_payments_sum"]
    for a in upsert_attendances(data_dir):
        salary_history = [
            (s.date_from, s.position, s.payment)
            for s in salaries.get((a.site_id, a.employee_id), [])
            if a.employee_id and a.business_date and s.date_from <= a.business_date
        ]
        effective_from, _, salary = max(salary_history, default=(None, None, None))
        yield a.plus(
            attendance_id=a.id,
            paid_sum=sum(parse_money_or_zero(a.texts[name]) for name in payment_fields),
            payment_per_hour=rates.get((a.site_id, a.role_id)),
            salary_from=effective_from,
            salary=salary,
        )


def supplier_purchase_prices(data_dir):
    product_names = {p.id: p.name for p in table(data_dir, "products")}
    supplier_keys = {
        (s.site_id, s.id) for s in get_latest_valid_records(data_dir, "suppliers")
    }
    lines = [
        r
        for r in loads.invoice_items(data_dir)
        if None not in (r.supplier, r.date_incoming, r.product, r.sum, r.amount)
        and r.amount > 0
    ]
    lines.sort(
        key=lambda r: (r.date_incoming, r.response.fetched_at, r.response.payload_id)
    )
    for (site, supplier, product_id), rows in groups(
        lines, "site_id", "supplier", "product"
    ).items():
        yield rows[0].plus(
            supplier_id=supplier,
            product_id=product_id,
            product_name=product_names.get(product_id),
            supplier_known=(site, supplier) in supplier_keys,
            line_count=len(rows),
            total_amount=total(rows, "amount"),
            total_sum=total(rows, "sum"),
            average_price=float(total(rows, "sum") / total(rows, "amount")),
            last_price=rows[-1].price,
        )


def scan_invoice_files(data_dir):
    invoices = valid(get_valid_responses(data_dir, "invoices"))
    for documents in groups(invoices, "supplier", "date_incoming").values():
        items = [
            item for document in documents for item in document.children if item.valid
        ]
        yield documents[0].plus(
            documents=len(documents),
            item_count=len(items),
            total_sum=total(items, "sum"),
        )


def stock_value_from_feeds(data_dir):
    stores = {
        (s.site_id, s.id): s.name
        for s in loads.get_current_snapshot(data_dir, "stores")
    }
    products = {
        (p.site_id, p.id) for p in loads.get_current_snapshot(data_dir, "products")
    }
    stock = [
        r.plus(store_name=stores[r.site_id, r.store])
        for r in valid(
            get_latest_responses(get_valid_responses(data_dir, "store_balances"))
        )
        if (r.sum or 0) > 0
        and (r.site_id, r.store) in stores
        and (r.site_id, r.product) in products
    ]
    for rows in groups(stock, "store_name").values():
        has_amount = any(r.amount is not None for r in rows)
        yield rows[0].plus(
            total_amount=total(rows, "amount") if has_amount else None,
            value_millions=total(rows, "sum") / 1e6,
        )


def report_store_operations_by_preset(data_dir):
    lines = first(table(data_dir, "stock_movements"), "line_id")
    lines_by_site = groups(
        [line.plus(incoming=bool(line.incoming)) for line in lines], "site_id"
    )
    for preset in loads.get_current_snapshot(data_dir, "store_report_presets"):
        matching_lines = [
            line
            for line in lines_by_site.get((preset.site_id,), [])
            if preset.data_direction != ("OUT" if line.incoming else "IN")
            and (not preset.types or line.transaction_type in preset.types)
        ]
        for document in groups(matching_lines, "document_id").values():
            for rows in groups(
                document, "product_id", "transaction_type", "incoming"
            ).values():
                yield rows[0].plus(
                    preset_id=preset.id,
                    amount=total(rows, "amount"),
                    operation_sum=total(rows, "line_sum"),
                    operation_cost=total(rows, "line_cost"),
                    document_sum=total(document, "line_sum"),
                )


def traverse_ingredient_paths(ingredients, path, amount=1.0):
    """Yield the base ingredient, amount and depth for each path, or None for a cycle."""
    for ingredient, amount_per_unit in ingredients[path[-1]]:
        if ingredient in path:
            yield None
        elif ingredient in ingredients:
            yield from traverse_ingredient_paths(
                ingredients, [*path, ingredient], amount * amount_per_unit
            )
        else:
            yield {
                "part": ingredient,
                "amount": amount * amount_per_unit,
                "steps": len(path),
            }


def get_ingredients_as_of(data_dir, day):
    effective_recipes = [
        r
        for r in loads.recipes(data_dir)
        if r.assembled_product_id
        and (r.assembled_amount or 0) > 0
        and (r.date_from or date.max) <= day < (r.date_to or date.max)
    ]
    effective_recipes.sort(key=lambda r: (r.date_from, -r.position))
    return {
        (r.site_id, r.assembled_product_id): [
            ((r.site_id, item.product_id), item.amount_in / r.assembled_amount)
            for item in first([item for item in r.children if item.valid], "id")
            if item.product_id and (item.amount_in or 0) > 0
        ]
        for r in effective_recipes
    }


def recipe_base_ingredients(data_dir):
    ingredients = get_ingredients_as_of(data_dir, date(2025, 3, 9))
    for site, product_id in ingredients:
        paths = list(traverse_ingredient_paths(ingredients, [(site, product_id)]))
        if None not in paths:
            for leaves in groups(paths, "part").values():
                yield {
                    "site_id": site,
                    "product_id": product_id,
                    "ingredient_id": leaves[0]["part"][1],
                    "amount_per_unit": total(leaves, "amount"),
                    "depth": max(leaf["steps"] for leaf in leaves),
                }


def dish_costs(data_dir):
    receipts = [
        line.plus(amount=0) if line.is_cost_correction else line
        for line in first(table(data_dir, "stock_movements"), "line_id")
        if line.incoming
        and (line.is_cost_correction or (line.amount or 0) > 0)
        and line.line_cost is not None
        and (line.business_date or date.max) <= date(2025, 3, 9)
    ]
    prices = {
        key: float(total(lines, "line_cost") / total(lines, "amount"))
        for key, lines in groups(receipts, "site_id", "product_id").items()
        if total(lines, "amount")
    }
    for ingredients in groups(
        recipe_base_ingredients(data_dir), "site_id", "product_id"
    ).values():
        costs = [
            ingredient["amount_per_unit"] * prices[key]
            for ingredient in ingredients
            if (key := (ingredient["site_id"], ingredient["ingredient_id"])) in prices
        ]
        yield ingredients[0] | {
            "ingredient_count": len(ingredients),
            "unpriced_ingredients": len(ingredients) - len(costs),
            "cost_per_unit": sum(costs),
        }


def get_opened_orders(data_dir):
    return [
        o for o in first(table(data_dir, "delivery_orders"), "order_id") if o.opened_at
    ]


def theoretical_usage(data_dir):
    orders = {order.order_id: order for order in get_opened_orders(data_dir)}
    days = {order.opened_at.date() for order in orders.values()}
    recipes = {day: get_ingredients_as_of(data_dir, day) for day in days}
    usage = defaultdict(float)
    write_offs = defaultdict(int)
    for item in {
        item.item_id: item for item in table(data_dir, "order_items")
    }.values():
        if (
            item.product_id is not None
            and (item.amount or 0) > 0
            and item.order_id in orders
        ):
            site, day = (
                orders[item.order_id].site_id,
                orders[item.order_id].opened_at.date(),
            )
            product_key = site, item.product_id
            paths = [{"part": product_key, "amount": 1}]
            if product_key in recipes[day]:
                paths = list(traverse_ingredient_paths(recipes[day], [product_key]))
            for path in [] if None in paths else paths:
                usage[site, day, path["part"][1]] += float(item.amount) * path["amount"]
    for line in first(table(data_dir, "stock_movements"), "line_id"):
        key = line.site_id, line.business_date, line.product_id
        is_outgoing = not (line.incoming or line.is_cost_correction)
        if (
            None not in key
            and line.transaction_type in ("SALE", "WASTE")
            and is_outgoing
        ):
            write_offs[key] += line.amount or 0
    for key in {*usage, *write_offs}:
        yield dict(zip(["site_id", "business_date", "ingredient_id"], key)) | {
            "theoretical_amount": usage[key],
            "written_off_amount": write_offs[key],
            "written_off_percent": (
                100 * float(write_offs[key]) / usage[key] if usage[key] else None
            ),
        }


def product_history(data_dir):
    tracked = {"parent_id": "parent", "category_id": "category"}
    tracked |= {name: name for name in ("code", "name", "type", "num")}
    snapshots = last(get_valid_responses(data_dir, "products"), "request_date")
    snapshots.sort(key=lambda response: response.request_date)
    for (site,), responses in groups(snapshots, "site_id").items():
        open_versions = {}
        for response in responses:
            records = first(
                [r for r in response.records if r.valid and not r.deleted], "id"
            )
            states = {
                r.id: {name: r[field] for name, field in tracked.items()}
                for r in records
            }
            for key, version in list(open_versions.items()):
                if key not in states or not states[key].items() <= version.items():
                    reason = "changed" if key in states else "removed"
                    yield open_versions.pop(key) | {
                        "valid_to": response.request_date,
                        "end_reason": reason,
                    }
            for key, state in states.items():
                version_key = {
                    "site_id": site,
                    "product_id": key,
                    "valid_from": response.request_date,
                }
                open_versions.setdefault(
                    key, state | version_key | {"valid_to": None, "end_reason": None}
                )
        yield from open_versions.values()


def reject_summary(data_dir):
    errors_by_key = defaultdict(list)
    for response in (r for r in landed(data_dir) if not r.reason):
        children = [child for record in response.records for child in record.children]
        layouts = FEED_LAYOUTS[response.feed].split(maxsplit=1)[1].split(">")
        levels = [("record", response.records), ("child", children)]
        for (level, records), layout in zip(levels, layouts):
            paths = dict(split_field(field)[:2] for field in layout.split()[1:])
            for record in records:
                limited_fields = LENGTH_LIMITED_FIELDS if record.too_long else []
                oversized = [
                    name
                    for name in limited_fields
                    if len(record.texts[name] or "") > 50
                ]
                for name in record.missing + record.junk + oversized:
                    reason = "missing" if name in record.missing else "junk"
                    key = response.site_id, response.feed, level, paths[name], reason
                    errors_by_key[key].append((response.payload_id, record.texts[name]))
    for key, errors in errors_by_key.items():
        yield dict(
            zip(["site_id", "feed", "record_level", "field_name", "reason"], key)
        ) | {
            "record_count": len(errors),
            "response_count": len({payload_id for payload_id, _ in errors}),
            "example_value": min((text for _, text in errors if text), default=None),
        }


def site_daily_margin(data_dir):
    daily_totals = defaultdict(lambda: defaultdict(int))
    for order in get_opened_orders(data_dir):
        daily_totals[order.site_id, order.opened_at.date()]["revenue"] += (
            order.revenue or 0
        )
        daily_totals[order.site_id, order.opened_at.date()]["food_cost"] += (
            order.order_cost or 0
        )
    for line in first(table(data_dir, "stock_movements"), "line_id"):
        if (
            line.transaction_type == "WASTE"
            and not line.incoming
            and line.business_date
        ):
            daily_totals[line.site_id, line.business_date]["waste_cost"] += (
                line.line_cost or 0
            )
    for attendance in attendance_pay_with_salary(data_dir):
        if attendance.business_date:
            daily_totals[attendance.site_id, attendance.business_date][
                "labour_cost"
            ] += attendance.paid_sum
    for (site, day), sums in daily_totals.items():
        labour = sums.get("labour_cost")
        revenue = sums["revenue"]
        margin = None
        percent = None
        if labour is not None:
            margin = revenue - sums["food_cost"] - sums["waste_cost"] - labour
            percent = float(100 * margin / revenue) if revenue else None
        row_key = {"site_id": site, "business_date": day}
        yield sums | row_key | {
            "labour_cost": labour,
            "margin": margin,
            "margin_percent": percent,
        }


def staffing_against_orders(data_dir):
    def floor_to_half_hour(timestamp):
        return timestamp.replace(
            minute=timestamp.minute // 30 * 30, second=0, microsecond=0
        )

    bucket_size = timedelta(minutes=30)
    order_counts = defaultdict(int)
    spans = defaultdict(list)
    for order in get_opened_orders(data_dir):
        order_counts[order.site_id, floor_to_half_hour(order.opened_at)] += 1
    for a in upsert_attendances(data_dir):
        start = a.date_from
        while a.employee_id and start and a.date_to and start < a.date_to:
            end = min(floor_to_half_hour(start) + bucket_size, a.date_to)
            spans[a.site_id, floor_to_half_hour(start)].append(
                (a.employee_id, start, end)
            )
            start = end
    for site, bucket in {*order_counts, *spans}:
        worked_minutes, covered_until = 0.0, {}
        for employee, start, end in sorted(spans[site, bucket]):
            start = max(start, covered_until.get(employee, start))
            covered_until[employee] = max(start, end)
            worked_minutes += (covered_until[employee] - start).total_seconds() / 60
        yield {
            "site_id": site,
            "half_hour_date": bucket,
            "order_count": order_counts[site, bucket],
            "staff_count": len(covered_until),
            "worked_minutes": worked_minutes,
            "orders_per_worked_hour": (
                60 * order_counts[site, bucket] / worked_minutes
                if worked_minutes
                else None
            ),
        }
