"""Every job and report, exposed as a function of ``(spark, data_dir)``.

``data_dir`` is a directory with one ``NAME.parquet`` per table in :data:`threatlens.schemas.TABLE_SCHEMAS`.
Jobs that publish output write it to a new directory in the shared workspace. The ``*_sql``
modules provide equivalent DuckDB SQL queries as an independent check.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "enrichment",
    "dashboard",
    "uploads",
    "logs",
    "feed",
    "streams",
    "features",
    "verdicts",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name, for the CLI."""
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
