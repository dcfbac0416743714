"""Run analysts' SQL queries against a database in the Spark catalog."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DATABASE_PLACEHOLDER = "{db}"

# All threads and sessions of an application share one global temporary database.
_TEMPORARY_DATABASE_LOCK = threading.RLock()


def _quote_identifier(name: str) -> str:
    return ".".join("`{}`".format(part.replace("`", "``")) for part in name.split("."))


def _quote_string_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def run_sql(
    spark: SparkSession,
    query: str,
    database: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL, substituting ``database`` for ``{db}`` and binding ``:name`` parameters.

    The database name is quoted and the values are bound, which prevents SQL injection.
    """
    statement = query.replace(DATABASE_PLACEHOLDER, _quote_identifier(database))
    return spark.sql(statement, args=dict(parameters or {}))


@contextmanager
def temporary_database(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[str]:
    """Register ``tables`` as global temporary views and yield the name of their database.

    The views are dropped on exit. DataFrames created inside the block remain usable afterwards.
    """
    with _TEMPORARY_DATABASE_LOCK, ExitStack() as cleanup:
        for name, df in tables.items():
            df.createGlobalTempView(name)
            cleanup.callback(spark.catalog.dropGlobalTempView, name)
        yield spark.conf.get("spark.sql.globalTempDatabase")


def register_partitioned_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Create an external Parquet table partitioned by ``event_date`` if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY (event_date) LOCATION {_quote_string_literal(path)}"
    )
