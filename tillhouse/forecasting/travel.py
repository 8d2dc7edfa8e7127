"""Courier travel time prediction at dispatch.

Log travel time is modelled as the chain-wide mean plus three effects, each fitted to the residuals
of the previous ones: traffic (order hour and number of orders on the trip), site, and region within
the site. The log transform limits the influence of outliers, such as a five-hour delivery. Effects
estimated from few deliveries are shrunk towards 0, and the effect of an unseen site or region is 0.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.forecasting.scoring import score
from tillhouse.functions.parsing import strip
from tillhouse.functions.times import date_literal, elapsed_minutes
from tillhouse.operators.keys import aggregate, join_lookup
from tillhouse.session import checkpoint, materialize_with_metrics
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_facts

MODEL = "travel_minutes"
# Trip size is capped at this many orders, so larger trips share the same effect.
LARGE_TRIP = 5
# Shrinkage priors: the number of deliveries at which each effect is shrunk by half.
TRAFFIC_PRIOR, SITE_PRIOR, REGION_PRIOR = 20, 5, 1

_TRAFFIC_KEYS = ["hour", "trip_size"]
_REGION_KEYS = ["site_id", "region"]


def predict_travel_minutes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2025, 3, 3),
) -> DataFrame:
    """Return predicted and actual travel minutes for courier orders sent on or after `first_day`.

    The model is trained only on deliveries sent before that date. Errors for the model and the
    baseline (the mean travel time in the training set) are written to `travel_minutes_errors`.
    """
    deliveries, training_means = materialize_with_metrics(
        checkpoint,
        _build_delivery_features(spark, data_dir, first_day),
        minutes="avg(if(training, minutes, NULL))",
        log_minutes="avg(if(training, log1p(minutes), NULL))",
    )
    mean_minutes, mean_log_minutes = (
        f"{training_means[name] or 0}D" for name in ("minutes", "log_minutes")
    )

    residual_expr = f"log1p(minutes) - {mean_log_minutes}"
    train_set = deliveries.filter("training")
    traffic_effects = aggregate(
        train_set,
        _TRAFFIC_KEYS,
        traffic_effect=f"sum({residual_expr}) / (count(*) + {TRAFFIC_PRIOR})",
    )
    # Small enough to broadcast: at most 24 hours * LARGE_TRIP trip sizes.
    traffic_effects = traffic_effects.hint("broadcast")
    region_residuals = aggregate(
        train_set.join(traffic_effects, _TRAFFIC_KEYS),
        _REGION_KEYS,
        excess=f"sum({residual_expr} - traffic_effect)",
        seen="count(*)",
    )
    site_effects = aggregate(
        region_residuals,
        ["site_id"],
        site_effect=f"sum(excess) / (sum(seen) + {SITE_PRIOR})",
    )
    region_effect_expr = f"(excess - seen * site_effect) / (seen + {REGION_PRIOR})"
    total_effect_expr = " + ".join(
        f"coalesce({effect}, 0)"
        for effect in ("traffic_effect", "site_effect", region_effect_expr)
    )

    test_set = deliveries.filter("NOT training").join(
        traffic_effects, _TRAFFIC_KEYS, "left"
    )
    predictions = join_lookup(
        join_lookup(test_set, region_residuals, _REGION_KEYS), site_effects, ["site_id"]
    ).selectExpr(
        "order_id",
        "site_id",
        "minutes AS actual_minutes",
        f"greatest(expm1({mean_log_minutes} + {total_effect_expr}), 0D) AS predicted_minutes",
        f"{mean_minutes} AS baseline",
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return score(predictions, "actual_minutes", "predicted_minutes", MODEL, warehouse)


def _build_delivery_features(
    spark: SparkSession, data_dir: str, first_day: date
) -> DataFrame:
    """Return delivered courier orders with the features available at dispatch time."""
    orders = read_facts(
        spark,
        data_dir,
        "delivery_orders",
        "site_id",
        "trip_id",
        f"lower({strip('''coalesce(region, '')''')}) AS region",
        "hour(coalesce(opened_at, sent_at)) AS hour",
        f"date(sent_at) < {date_literal(first_day)} AS training",
        f"{elapsed_minutes('sent_at', 'delivered_at')} AS minutes",
        where="delivery_type = 'COURIER' AND delivered_at >= sent_at",
    )
    # Trip size includes undelivered orders to avoid leakage: the outcome is unknown at dispatch.
    trip_keys = ["site_id", "trip_id"]
    trip_orders = read_facts(
        spark, data_dir, "delivery_orders", *trip_keys, where="trip_id IS NOT NULL"
    )
    trip_sizes = aggregate(
        trip_orders, trip_keys, trip_size=f"least(count(*), {LARGE_TRIP})"
    )
    orders_with_trip_size = join_lookup(
        orders, trip_sizes.filter("trip_size > 1"), trip_keys
    )
    return orders_with_trip_size.fillna({"trip_size": 1}).drop("trip_id")
