"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import (
    combined,
    customers,
    exploring,
    fraud,
    model_inputs,
    outliers,
    overview,
    quality,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            quality,
            overview,
            exploring,
            model_inputs,
            fraud,
            customers,
            outliers,
            combined,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
