"""Predefined queries over a dataset folder, each with the signature ``(spark, data_dir)``.

Queries with an exactly reproducible result have a matching ``*_SQL`` constant with the equivalent
DuckDB SQL. The library never runs that SQL; the tests use it as a reference implementation.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "jobs",
    "files",
    "quality",
    "cleaning",
    "summaries",
    "anomalies",
    "coverage",
    "fleet",
    "streams",
    "models",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
