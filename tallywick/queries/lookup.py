"""Look up and run the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywick.queries import (
    audience,
    experiments,
    forecasts,
    intake,
    kpis,
    live,
    reports,
)
from tallywick.sources.tables import write_and_read_back


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (reports, kpis, audience, intake, experiments, forecasts, live)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def print_queries() -> None:
    """Print each built-in query's name and the first line of its docstring."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on the tables in ``data_dir``, optionally writing to ``output``."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    return write_and_read_back(result, output) if output else result
