"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstar.queries import (
    cleaning,
    files,
    predictions,
    quality,
    refresh,
    reports,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    refresh,
    warehouse,
    cleaning,
    quality,
    files,
    reports,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in module order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
