"""Read from and publish to an external SQL database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallywick.periods import Period
from tallywick.session import materialize
from tallywick.sources.tables import create_empty_df

SETTINGS_PREFIX = "spark.tallywick.database."

_MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL with connection ``options`` such as ``user``, ``password`` and ``driver``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database that ``spark.tallywick.database.url``, ``.user`` and so on describe."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(options.pop("url"), options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database for local runs. It is visible only to this JVM."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def generate_table_name(prefix: str) -> str:
    """Return a unique table name that starts with ``prefix``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def read_query(
    spark: SparkSession,
    database: Database,
    query: str,
    split_by: tuple[str, Period] | None = None,
) -> DataFrame:
    """Return the result of ``query``, which the database runs in its own SQL dialect.

    ``split_by`` gives a date column of the result and the period that covers most of its values.
    The read is then partitioned across several connections. Rows outside the period are still
    returned exactly once.
    """
    reader = spark.read.format("jdbc").options(
        **database.options,
        url=database.url,
        dbtable=f"({query}) query_result",
        fetchsize=10_000,
    )
    if split_by:
        partition_column, period = split_by
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(period.start),
            upperBound=str(period.end + timedelta(1)),
            numPartitions=min(database.max_connections, len(period.days())),
        )
    return reader.load()


def append_rows(df: DataFrame, database: Database, table: str) -> None:
    """Append ``df`` to ``table``, creating it if needed. A retried task may write duplicates."""
    df.write.format("jdbc").mode("append").options(
        **database.options,
        url=database.url,
        dbtable=table,
        numPartitions=database.max_connections,
        batchsize=10_000,
    ).save()


def _execute_in_transaction(
    spark: SparkSession, database: Database, *statements: str
) -> None:
    """Run the statements in one transaction.

    Double quotes are replaced with the database's identifier quote character.
    """
    properties = spark._jvm.java.util.Properties()
    for key, value in database.options.items():
        properties.setProperty(key, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        connection.setAutoCommit(False)
        quote = connection.getMetaData().getIdentifierQuoteString()
        for statement in statements:
            connection.createStatement().executeUpdate(statement.replace('"', quote))
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def _write_staging_table(df: DataFrame, database: Database, staging_table: str) -> None:
    """Load the staging table, clearing and reloading it if the row count does not match.

    A task that is lost after committing runs again and writes duplicate rows.
    """
    spark = df.sparkSession
    expected_count = df.count()
    for _ in range(_MAX_STAGING_ATTEMPTS):
        append_rows(df, database, staging_table)
        count_df = read_query(
            spark, database, f"SELECT COUNT(*) AS staged FROM {staging_table}"
        )
        if count_df.first()[0] == expected_count:
            return
        _execute_in_transaction(spark, database, f"DELETE FROM {staging_table}")
    raise RuntimeError(
        f"{staging_table} did not get its {expected_count} rows in {_MAX_STAGING_ATTEMPTS} attempts"
    )


def publish_days(df: DataFrame, database: Database, table: str, period: Period) -> None:
    """Replace the rows of ``table`` in ``period`` with ``df``, creating the table if needed.

    Executors write to a staging table. Once its row count is verified, a single transaction
    replaces the target rows, so readers never see a partial day and retries are idempotent.
    """
    spark = df.sparkSession
    df = materialize(df)
    staging_table = generate_table_name(table)
    columns = ", ".join(f'"{name}"' for name in df.columns)
    period_filter = f"\"event_date\" BETWEEN '{period.start}' AND '{period.end}'"
    for name in (table, staging_table):
        append_rows(create_empty_df(spark, df.schema), database, name)
    try:
        _write_staging_table(df, database, staging_table)
        _execute_in_transaction(
            spark,
            database,
            f"DELETE FROM {table} WHERE {period_filter}",
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
        )
    finally:
        _execute_in_transaction(spark, database, f"DROP TABLE {staging_table}")
