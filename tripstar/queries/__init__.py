"""Predefined queries that run every job and report on a folder of exported tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write use a new scratch
folder, never ``data_dir``. A constant ending in ``_SQL`` is an independent reference implementation in DuckDB SQL, and
the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("inputs", "sql_parts")


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(__path__)
        if module.name not in _HELPER_MODULES
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, if it has any."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
