"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that can be expressed in SQL have a DuckDB reference statement that the tests compare
results against. Queries that run a job write their tables to a new scratch directory.

In all queries, duplicate lines are counted, names are matched exactly, and strings sort by code
point.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = (
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
