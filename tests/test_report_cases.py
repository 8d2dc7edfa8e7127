"""Report tests on small synthetic inputs with hand-calculated expected results."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import march, tag, uid, values, write_table
from tillhouse.forecasting.orders import forecast_daily_orders
from tillhouse.reports import staff
from tillhouse.reports.purchasing import scan_invoice_files
from tillhouse.reports.quality import feed_freshness
from tillhouse.reports.recipes import dish_costs


def test_forecast_averages_over_days_site_was_open(spark, tmp_path):
    opening_days = {1: datetime(2025, 2, 24, 12), 2: datetime(2024, 6, 3, 12)}
    order_times = [
        (s, day + timedelta(n % 7))
        for s, day in opening_days.items()
        for n in range(700)
    ]
    orders = [
        {"order_id": n, "site_id": s, "opened_at": ts}
        for n, (s, ts) in enumerate(order_times)
    ]
    write_table(tmp_path, "delivery_orders", orders)
    predicted = values(forecast_daily_orders(spark, str(tmp_path)), "predicted_orders")
    assert predicted == pytest.approx([100] * 14)


def test_loyalty_freshness_requires_both_metrics_for_same_day(spark, landing):
    responses = [
        (3, "MAXIMUM"),
        (3, "AVERAGE"),
        (4, "MAXIMUM"),
        (4, "MAXIMUM"),
        (5, "AVERAGE"),
    ]
    for day, metric in responses:
        landing.add(
            "delivery_loyalty", "<all/>", day=day, params=f"metricType={metric}"
        )
    loyalty = feed_freshness(spark, landing.path).filter("feed = 'delivery_loyalty'")
    assert values(loyalty, "last_good_date", "days_behind") == [(march(3), 2)]


def test_staffing_partitions_scale_with_half_hour_count(spark, landing, monkeypatch):
    shifts = [
        (1, "03-03T23:10", "03-03T23:20"),
        (1, "03-03T23:25", "03-04T00:10"),
        (1, "03-03T23:40", "03-03T23:50"),
        (1, "03-04T00:05", "03-04T00:30"),
        (2, "03-03T23:45", "03-04T00:00"),
        (3, "04-01T00:00", "07-10T00:00"),
    ]
    attendances = (
        {
            "employeeId": uid(employee),
            "dateFrom": f"2025-{start}:00",
            "dateTo": f"2025-{end}:00",
        }
        for employee, start, end in shifts
    )
    records = (
        tag("attendance", id=uid(n), **fields) for n, fields in enumerate(attendances)
    )
    landing.add("attendances", tag("all", *records))
    order_times = enumerate(datetime(2025, 3, 4, 0, minute) for minute in (0, 29, 30))
    orders = [{"order_id": n, "site_id": 1, "opened_at": ts} for n, ts in order_times]
    write_table(landing.path, "delivery_orders", orders * 2)
    monkeypatch.setattr(staff, "HALF_HOURS_PER_TASK", 100)

    report = staff.staffing_against_orders(spark, landing.path)
    assert values(report.filter("month(half_hour_date) = 3"), *report.columns[1:]) == [
        (datetime(2025, 3, 3, 23, 0), 0, 1, 15, 0),
        (datetime(2025, 3, 3, 23, 30), 0, 2, 45, 0),
        (datetime(2025, 3, 4, 0, 0), 2, 1, 30, 4),
        (datetime(2025, 3, 4, 0, 30), 1, 0, 0, None),
    ]
    partition_sizes = Counter(
        values(report.selectExpr("spark_partition_id() AS task"), "task")
    )
    assert (
        partition_sizes.total() == 4 + 100 * 48 and max(partition_sizes.values()) < 500
    )


def test_ingredient_price_includes_cost_corrections(spark, landing):
    items = [{"id": uid(3), "productId": uid(4), "amountIn": 2}]
    recipe = {
        "id": uid(1),
        "assembledProductId": uid(2),
        "dateFrom": "2025-01-01",
        "items": items,
    }
    landing.add("recipes", {"assemblyCharts": [recipe | {"assembledAmount": 1}]})
    line = {
        "site_id": 1,
        "product_id": uid(4),
        "business_date": march(1),
        "incoming": True,
    }
    receipt = line | {"line_id": 1, "amount": Decimal(10), "line_cost": Decimal(100)}
    correction = line | {
        "line_id": 2,
        "is_cost_correction": True,
        "line_cost": Decimal(-20),
    }
    write_table(landing.path, "stock_movements", [receipt, correction])
    assert values(dish_costs(spark, landing.path), "cost_per_unit") == [16]


def test_invoice_archive_appends_only_new_documents(spark, landing, tmp_path):
    for count in (1, 2):
        landing.add("invoices", tag("document", tag("item", sum=5), documentNumber="7"))
        totals = scan_invoice_files(spark, landing.path, str(tmp_path / "archive"))
        assert values(totals, "documents", "total_sum") == [(count, 5 * count)]
