"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.queries import (
    dashboard,
    loading,
    maps,
    models,
    quality,
    reports,
    sanitizing,
    streams,
    upkeep,
)

TOPICS = (
    sanitizing,
    loading,
    maps,
    dashboard,
    upkeep,
    reports,
    quality,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
