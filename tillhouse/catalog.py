"""Registry of the reports and jobs that can be run by name against a directory of tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    customers,
    dashboards,
    forecast,
    history,
    models,
    operations,
    products,
    sales,
)
from tillhouse.plans import audit, gate, load, preload, review, steps
from tillhouse.quality import breaches, dimensions, feeds, store
from tillhouse.streaming import loads, monitors, summaries

_MODULES = (
    *(gate, preload, steps, load, review, audit),
    *(breaches, feeds, store, dimensions),
    *(sales, customers, products, operations, forecast, history, models, dashboards),
    *(loads, monitors, summaries),
)


def _discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the module's public functions that require only ``spark`` and ``source`` and return a DataFrame."""
    queries = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        required_params = [
            p.name for p in signature.parameters.values() if p.default is p.empty
        ]
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if (
            is_public
            and required_params == ["spark", "source"]
            and signature.return_annotation == "DataFrame"
        ):
            queries[name] = function
    return queries


QUERIES = {
    name: function
    for module in _MODULES
    for name, function in _discover_queries(module).items()
}
