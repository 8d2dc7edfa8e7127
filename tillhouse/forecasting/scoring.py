"""Evaluation of model predictions against actual values."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillhouse.session import checkpoint, materialize_with_metrics
from tillhouse.sinks.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


def define_metrics_table(model_name: str) -> Table:
    """Define the single-row table of model and baseline mean absolute errors for the latest run."""
    columns = {
        "predictions": "bigint",
        "model_error": "double",
        "baseline_error": "double",
    }
    return Table(f"{model_name}_errors", columns, f"{model_name}_errors")


def score(
    predictions: DataFrame,
    actual_col: str,
    predicted_col: str,
    model_name: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Log and store model and baseline MAE, and return the predictions without `baseline`."""
    metric_exprs = {
        "predictions": "count(*)",
        "model_error": f"avg(abs({predicted_col} - {actual_col}))",
        "baseline_error": f"avg(abs(baseline - {actual_col}))",
    }
    predictions, metrics = materialize_with_metrics(
        checkpoint, predictions, **metric_exprs
    )
    logger.info("Mean absolute errors of %s: %s", model_name, metrics)
    select_list = ", ".join(f":{name} AS {name}" for name in metric_exprs)
    warehouse.overwrite(
        {
            define_metrics_table(model_name): warehouse.spark.sql(
                f"SELECT {select_list}", metrics
            )
        }
    )
    return predictions.drop("baseline")
