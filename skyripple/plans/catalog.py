"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyripple.plans import (
    archive,
    models,
    network,
    observations,
    older,
    phase,
    products,
    signals,
    tec,
    validation,
)

_QUERY_MODULES = (
    archive,
    observations,
    phase,
    products,
    older,
    signals,
    tec,
    network,
    validation,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public DataFrame-returning functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }
