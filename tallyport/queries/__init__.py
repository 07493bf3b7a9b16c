"""Predefined queries that run the library over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a new
scratch folder and never modify ``data_dir``. The ``*_SQL`` constant after each query is the
equivalent DuckDB SQL; the tests compare their results.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyport.queries import (
    audits,
    estimates,
    exports,
    history,
    ingestion,
    landing,
    maintenance,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's queries, which are the public functions it defines."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by their command-line name."""
    modules = (
        text,
        landing,
        ingestion,
        maintenance,
        exports,
        history,
        audits,
        streams,
        estimates,
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
