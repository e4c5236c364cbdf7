"""Predefined queries over a directory of the standard tables.

Each query is a function that takes ``(spark, data_dir)``. Queries with exact results have an
equivalent DuckDB query in an adjacent ``*_SQL`` constant, which the tests use as a reference.
Queries that maintain tables write them to a new directory in the shared workspace.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(__path__))
    modules = [
        importlib.import_module(f"{__name__}.{name}")
        for name in module_names
        if name[0] != "_"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name[0] != "_"
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
