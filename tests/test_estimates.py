"""Tests that compare sketch estimates with exact aggregates and evaluate models on held-out days."""

import math
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from tests.by_hand.reports import minutes
from tests.by_hand.wire import first, groups, table
from tests.support import assert_rows, march, collect_rows, values, write_table
from tillhouse.forecasting.orders import forecast_daily_orders
from tillhouse.forecasting.travel import predict_travel_minutes
from tillhouse.reports.estimates import (
    approx_delivery_time_percentiles,
    approx_guest_counts,
)

CUTOFF = datetime(2025, 3, 3)


def get_unique_orders(data_dir):
    return first(table(data_dir, "delivery_orders"), "order_id")


def get_courier_orders(data_dir, start_column):
    return [
        order.plus(minutes=minutes(order[start_column], order.delivered_at))
        for order in get_unique_orders(data_dir)
        if order.delivery_type == "COURIER"
        and (order[start_column] or datetime.max)
        <= (order.delivered_at or datetime.min)
    ]


def test_guest_counts_are_within_five_percent(spark, data_dir):
    guest_orders = [
        order.plus(
            week=order.opened_at.date() - timedelta(order.opened_at.weekday()), all=None
        )
        for order in get_unique_orders(data_dir)
        if order.opened_at and order.customer_id is not None
    ]
    grains = {
        "site_week": ("site_id", "week"),
        "site": ("site_id", "all"),
        "week": ("all", "week"),
        "chain": ("all", "all"),
    }
    expected_groups = {
        (grain, *key): rows
        for grain, group_columns in grains.items()
        for key, rows in groups(guest_orders, *group_columns).items()
    }
    for row in collect_rows(approx_guest_counts(spark, data_dir)):
        orders = expected_groups.pop((row["grain"], row["site_id"], row["week_start"]))
        assert row["order_count"] == len(orders)
        assert row["guest_count"] == pytest.approx(
            len(groups(orders, "customer_id")), 0.05, 2
        )
    assert not expected_groups


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    delivered = get_courier_orders(data_dir, "opened_at")
    expected_groups = groups(delivered, "site_id") | {(None,): delivered}
    for row in collect_rows(approx_delivery_time_percentiles(spark, data_dir)):
        durations = sorted(
            order.minutes for order in expected_groups.pop((row["site_id"],))
        )
        assert row["order_count"] == len(durations)
        for percentile in (50, 90, 99):
            low = max(math.floor((percentile - 0.5) / 100 * len(durations)), 1)
            high = min(
                math.ceil((percentile + 0.5) / 100 * len(durations)) + 1, len(durations)
            )
            assert (
                durations[low - 1]
                <= row[f"p{percentile}_minutes"]
                <= durations[high - 1]
            )
    assert not expected_groups


def test_order_forecast_outperforms_daily_mean_baseline(spark, sample_dir, warehouse):
    orders = [
        o.plus(day=o.opened_at.date())
        for o in get_unique_orders(sample_dir)
        if o.opened_at
    ]
    history = groups([order for order in orders if order.opened_at < CUTOFF], "site_id")
    daily_orders = groups(orders, "site_id", "day")
    forecast_df = forecast_daily_orders(spark, sample_dir, warehouse.root.path)
    expected = [
        {
            "site_id": site,
            "business_date": day,
            "actual_orders": len(daily_orders.get((site, day), [])),
        }
        for (site,) in history
        for day in map(march, range(3, 10))
    ]
    assert_rows(forecast_df, expected, ignore=["predicted_orders"])

    rows = collect_rows(forecast_df)
    model_mae = fmean(
        abs(row["predicted_orders"] - row["actual_orders"]) for row in rows
    )
    baseline_mae = fmean(
        abs(len(history[row["site_id"],]) / 35 - row["actual_orders"]) for row in rows
    )
    assert model_mae <= 0.85 * baseline_mae
    metrics = {
        "predictions": len(rows),
        "model_error": model_mae,
        "baseline_error": baseline_mae,
    }
    assert_rows(warehouse.read(warehouse.table("daily_orders_errors")), [metrics])


def test_travel_predictions_outperform_mean_baseline(spark, sample_dir, warehouse):
    delivered = get_courier_orders(sample_dir, "sent_at")
    held_out = [
        o.plus(actual_minutes=o.minutes) for o in delivered if o.sent_at >= CUTOFF
    ]
    train_mean = fmean(order.minutes for order in delivered if order.sent_at < CUTOFF)
    predictions_df = predict_travel_minutes(spark, sample_dir, warehouse.root.path)
    assert_rows(predictions_df, held_out, ignore=["predicted_minutes"])

    rows = collect_rows(predictions_df)
    model_mae = fmean(
        abs(row["predicted_minutes"] - row["actual_minutes"]) for row in rows
    )
    baseline_mae = fmean(abs(train_mean - order.minutes) for order in held_out)
    assert model_mae <= 0.6 * baseline_mae
    metrics = {
        "predictions": len(held_out),
        "model_error": model_mae,
        "baseline_error": baseline_mae,
    }
    assert_rows(warehouse.read(warehouse.table("travel_minutes_errors")), [metrics])


def test_held_out_week_does_not_leak_into_forecast(spark, tiny_dir, tmp_path):
    history = [
        order
        for order in get_unique_orders(tiny_dir)
        if order.opened_at and order.opened_at < CUTOFF
    ]
    write_table(tmp_path, "delivery_orders", history)
    history_only_forecast = collect_rows(forecast_daily_orders(spark, str(tmp_path)))
    assert_rows(
        forecast_daily_orders(spark, tiny_dir),
        history_only_forecast,
        ignore=["actual_orders"],
    )


def test_delivery_times_do_not_leak_into_travel_predictions(spark, tiny_dir, tmp_path):
    def perturb_delivery_time(order):
        arrival = datetime(2025, 4, 1) if order.order_id % 2 else None
        return (
            order.plus(delivered_at=arrival)
            if (order.sent_at or CUTOFF) >= CUTOFF
            else order
        )

    write_table(
        tmp_path,
        "delivery_orders",
        map(perturb_delivery_time, get_unique_orders(tiny_dir)),
    )
    before, after = (
        dict(
            values(
                predict_travel_minutes(spark, input_dir),
                "order_id",
                "predicted_minutes",
            )
        )
        for input_dir in (tiny_dir, str(tmp_path))
    )
    common_ids = sorted(before.keys() & after.keys())
    assert common_ids
    assert [before[key] for key in common_ids] == pytest.approx(
        [after[key] for key in common_ids]
    )


def test_models_handle_missing_training_data(spark, odd_dir):
    assert forecast_daily_orders(spark, odd_dir).collect() == []
    predicted = values(predict_travel_minutes(spark, odd_dir), "predicted_minutes")
    assert predicted and all(0 <= value < math.inf for value in predicted)
