"""Discovery of predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "loading",
    "documents",
    "quality",
    "reports",
    "logistics",
    "models",
    "operations",
)


def discover_queries() -> dict[str, Query]:
    """Return the public `(spark, data_dir)` functions in each area's `queries` module, by name."""
    return {
        name: function
        for area in AREAS
        for name, function in vars(
            import_module(f"{__package__}.{area}.queries")
        ).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
