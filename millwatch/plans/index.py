"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from millwatch.plans import (
    aggregates,
    alerting,
    clocks,
    detection,
    enrichment,
    hot_store,
    ingestion,
    lake,
    maintenance,
    registry,
)

_MODULES = (
    ingestion,
    clocks,
    registry,
    enrichment,
    aggregates,
    lake,
    hot_store,
    detection,
    alerting,
    maintenance,
)


def discover_queries(
    modules: Iterable[ModuleType] = _MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
