"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline.queries import (
    deliveries,
    deltas,
    exploration,
    extract,
    features,
    loading,
    matching,
    models,
    monitoring,
    quality,
    scores,
    streams,
)

_QUERY_MODULES = (
    quality,
    loading,
    extract,
    deltas,
    deliveries,
    matching,
    features,
    exploration,
    models,
    scores,
    monitoring,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
