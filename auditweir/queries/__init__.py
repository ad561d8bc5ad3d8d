"""Predefined jobs over a directory of tables. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the tables defined in `sources.tables`. Jobs that write output use a new directory under
`spark.checkpoint.dir` and return the written data; use the CLI or the `streaming` package to choose output
paths. Jobs that can be expressed in plain SQL have a DuckDB reference query in `sql/`, which tests compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "transport",
    "mapping",
    "approvals",
    "health",
    "investigation",
    "detection",
    "live",
    "learning",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs (the public functions of the query modules), keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
