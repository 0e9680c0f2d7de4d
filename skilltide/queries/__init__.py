"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory holds either plain input tables or a warehouse, whose persisted results are reused;
see :mod:`skilltide.dataset`. Queries that write tables use a new directory under
``spark.checkpoint.dir`` and return the data read back from it.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    module_names = [
        module.name for module in pkgutil.iter_modules(__path__) if not module.ispkg
    ]
    modules = [import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
