"""Working time and payroll reports, computed from the latest record of each attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds.staff import (
    ATTENDANCES,
    EMPLOYEE_ROLES,
    EMPLOYEE_SALARIES,
    EMPLOYEE_SHIFTS,
)
from tillhouse.functions.amounts import MONEY, total
from tillhouse.functions.parsing import parse_money_or_zero
from tillhouse.functions.times import (
    microseconds_to_minutes,
    elapsed_minutes,
    half_hour_start,
    microseconds_between,
)
from tillhouse.operators.daily import as_of_join
from tillhouse.operators.intervals import compute_interval_coverage
from tillhouse.operators.keys import aggregate, join_lookup
from tillhouse.session import checkpoint, materialize_with_metrics, save
from tillhouse.sources.records import read_current_records, read_deduplicated_records
from tillhouse.sources.tables import read_facts, read_table

HALF_HOURS_PER_TASK = 1_000_000

# 30 minutes in microseconds, as a SQL bigint literal.
_HALF_HOUR_MICROS = "1800000000L"


def planned_and_worked_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the employee's minutes worked and minutes late for each planned shift.

    Overlapping attendance time is counted once. `late_minutes` is null for an absence.
    """
    payloads = read_table(spark, data_dir, "payloads")
    interval_cols = ["employee_id", "date_from AS start", "date_to AS end"]
    is_valid = "employee_id IS NOT NULL AND start < end"
    shifts = read_current_records(payloads, EMPLOYEE_SHIFTS, *interval_cols).filter(
        is_valid
    )
    attendances = read_deduplicated_records(
        payloads, ATTENDANCES, "last", *interval_cols
    ).filter(is_valid)
    return compute_interval_coverage(
        shifts, attendances, ["site_id", "employee_id"]
    ).selectExpr(
        "site_id",
        "id AS shift_id",
        "employee_id",
        "start AS shift_start",
        f"{elapsed_minutes('start', 'end')} AS planned_minutes",
        "overlap_count AS attendance_count",
        "covered_minutes AS worked_minutes",
        "wait_minutes AS late_minutes",
    )


def attendance_pay_with_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attendance's pay, role hourly rate and salary as of that day, for payroll."""
    payloads = read_table(spark, data_dir, "payloads")
    columns = ["employee_id", "role_id", "business_date", _paid_sum_sql()]
    attendances = checkpoint(
        read_deduplicated_records(payloads, ATTENDANCES, "last", *columns)
    )
    salaries = read_current_records(
        payloads, EMPLOYEE_SALARIES, "employee_id", "date_from", "payment"
    )
    rates = read_current_records(
        payloads, EMPLOYEE_ROLES, "payment_per_hour"
    ).selectExpr("site_id", "id AS role_id", "payment_per_hour")
    employee_keys = ["site_id", "employee_id"]
    with_salary = as_of_join(
        attendances, "business_date", salaries, "date_from", employee_keys, "landed"
    )
    return join_lookup(with_salary, rates, ["site_id", "role_id"]).selectExpr(
        "site_id",
        "id AS attendance_id",
        "employee_id",
        "business_date",
        "paid_sum",
        "payment_per_hour",
        "in_force.date_from AS salary_from",
        "in_force.payment AS salary",
    )


def site_daily_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily margin after food, waste and labour costs.

    On a day without attendances the labour cost is unknown, so it and the margin are null.
    """
    columns = ["site_id", "date(opened_at) AS business_date", "revenue", "order_cost"]
    orders = read_facts(spark, data_dir, "delivery_orders", *columns)
    columns = ["site_id", "business_date", "line_cost"]
    waste_filter = "transaction_type = 'WASTE' AND incoming IS NOT TRUE"
    waste = read_facts(spark, data_dir, "stock_movements", *columns, where=waste_filter)
    payloads = read_table(spark, data_dir, "payloads")
    pay = read_deduplicated_records(
        payloads, ATTENDANCES, "last", "business_date", _paid_sum_sql()
    )
    costs = waste.unionByName(pay, allowMissingColumns=True)
    daily_totals = aggregate(
        orders.unionByName(costs, allowMissingColumns=True).filter(
            "business_date IS NOT NULL"
        ),
        ["site_id", "business_date"],
        revenue=total("revenue", MONEY),
        food_cost=total("order_cost", MONEY),
        waste_cost=total("line_cost", MONEY),
        labour_cost=f"try_cast(sum(paid_sum) AS {MONEY})",
    )
    margin_expr = f"try_cast(revenue - food_cost - waste_cost - labour_cost AS {MONEY})"
    percent_expr = f"try_divide(100 * double({margin_expr}), double(revenue))"
    return daily_totals.selectExpr(
        "*", f"{margin_expr} AS margin", f"{percent_expr} AS margin_percent"
    )


def staffing_against_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staffing with order volume per site and half hour to show peak and idle periods.

    Overlapping attendance time for the same employee is counted once.
    """
    payloads = read_table(spark, data_dir, "payloads")
    midnight_expr = "cast(day AS timestamp_ntz)"
    # Explode by day first to keep the arrays small, even for an implausibly long attendance.
    attendance_spans = (
        read_deduplicated_records(
            payloads, ATTENDANCES, "last", "employee_id", "date_from", "date_to"
        )
        .filter("employee_id IS NOT NULL AND date_from < date_to")
        .selectExpr("*", "explode(sequence(date(date_from), date(date_to))) AS day")
        .selectExpr(
            "site_id",
            "day",
            "employee_id",
            f"greatest({microseconds_between(midnight_expr, 'date_from')}, 0) AS start",
            f"least({microseconds_between(midnight_expr, 'date_to')}, 48 * {_HALF_HOUR_MICROS}) AS end",
        )
    )
    columns = ["site_id", f"{half_hour_start('opened_at')} AS half_hour_date"]
    orders = read_facts(
        spark, data_dir, "delivery_orders", *columns, where="opened_at IS NOT NULL"
    )
    start_expr = microseconds_between(midnight_expr, "half_hour_date")
    order_spans = (
        aggregate(orders, ["site_id", "half_hour_date"], orders="count(order_id)")
        .selectExpr("*", "date(half_hour_date) AS day")
        .selectExpr("site_id", "day", "orders", f"{start_expr} AS start")
        .selectExpr("*", f"start + {_HALF_HOUR_MICROS} AS end")
    )
    spans = attendance_spans.unionByName(order_spans, allowMissingColumns=True)
    spans, metrics = materialize_with_metrics(
        save, spans, half_hours=f"sum((end - start) DIV {_HALF_HOUR_MICROS} + 1)"
    )
    # Size partitions by the exploded half-hour count; Spark would use the much smaller span count.
    num_partitions = (
        spark.sparkContext.defaultParallelism
        + (metrics["half_hours"] or 0) // HALF_HOURS_PER_TASK
    )
    slot_totals = aggregate(
        _split_into_half_hours(spans.repartition(num_partitions, "site_id", "day")),
        ["site_id", "day", "slot"],
        order_count="coalesce(sum(orders), 0)",
        staff_count="count(employee_id) FILTER (WHERE arrives)",
        worked_minutes=microseconds_to_minutes(
            "sum(if(employee_id IS NULL, 0, covered))"
        ),
    )
    return slot_totals.selectExpr(
        "site_id",
        f"{midnight_expr} + slot * INTERVAL 30 MINUTES AS half_hour_date",
        "order_count",
        "staff_count",
        "worked_minutes",
        "try_divide(60 * order_count, worked_minutes) AS orders_per_worked_hour",
    )


def _split_into_half_hours(spans: DataFrame) -> DataFrame:
    """Trim overlaps between spans per employee and day, then split them into half-hour slots.

    Times are microseconds since midnight. `arrives` flags an employee's first segment in a `slot`.
    """
    prev_max_end_expr = """coalesce(max(end) OVER (PARTITION BY site_id, day, employee_id ORDER BY start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS reached"""
    slots_expr = f"sequence(greatest(start, reached) DIV {_HALF_HOUR_MICROS}, (end - 1) DIV {_HALF_HOUR_MICROS})"
    slot_start = f"slot * {_HALF_HOUR_MICROS}"
    covered_expr = f"least(end, {slot_start} + {_HALF_HOUR_MICROS}) - greatest(start, reached, {slot_start})"
    return (
        spans.selectExpr("*", prev_max_end_expr)
        .filter("end > greatest(start, reached)")
        .selectExpr("*", f"explode({slots_expr}) AS slot")
        .selectExpr(
            "*", f"reached <= {slot_start} AS arrives", f"{covered_expr} AS covered"
        )
    )


def _paid_sum_sql() -> str:
    payment_cols = ["regular_payment_sum", "overtime_payed_sum", "other_payments_sum"]
    sum_expr = " + ".join(parse_money_or_zero(f"wire_{name}") for name in payment_cols)
    return f"try_cast({sum_expr} AS {MONEY}) AS paid_sum"
