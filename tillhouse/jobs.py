"""Job registry: public functions whose first parameters are `spark` and `data_dir`, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.forecasting import orders, travel
from tillhouse.plans import backfills, event_sync, loads, routines, runs
from tillhouse.reports import (
    catalog,
    delivery,
    estimates,
    finance,
    journal,
    purchasing,
    quality,
    recipes,
    staff,
    stock_movements,
    stock_value,
)
from tillhouse.sinks import database
from tillhouse.streaming import feeds, half_hours

_MODULES = (
    runs,
    routines,
    loads,
    backfills,
    feeds,
    half_hours,
    stock_value,
    stock_movements,
    catalog,
    recipes,
    purchasing,
    delivery,
    estimates,
    finance,
    staff,
    journal,
    quality,
    orders,
    travel,
    database,
    event_sync,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
