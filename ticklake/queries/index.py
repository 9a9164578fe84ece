"""Registry of built-in queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticklake.queries import (
    candles,
    estimates,
    ingestion,
    instruments,
    live,
    marts,
    quality,
    ticks,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            live,
            marts,
            quality,
            instruments,
            ticks,
            candles,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
