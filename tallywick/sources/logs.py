"""Read application logs and calendars, validating them against their declared schemas.

A source is the path of a Parquet file or directory, or ``table:NAME`` for a catalog table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywick import schemas

CATALOG_PREFIX = "table:"


def _read_source(spark: SparkSession, source: str) -> DataFrame:
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(source)


def read_with_schema_check(
    spark: SparkSession, source: str, schema: StructType
) -> DataFrame:
    """Read the columns in ``schema``, failing fast if one is missing or has the wrong type."""
    df = _read_source(spark, source)
    schemas.validate_schema(df.schema, schema, source)
    return df.select(*schema.names)


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, the calendar date of ``time``, which all operators use."""
    return df.withColumn("event_date", F.col("time").cast("date"))


def _to_local_timestamps(df: DataFrame, zone: str) -> DataFrame:
    def to_local_time(column_name: str) -> Column:
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        utc_time = F.timestamp_add("MICROSECOND", F.unix_micros(column_name), epoch)
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)

    return df.withColumns(
        {
            name: to_local_time(name)
            for name, data_type in df.dtypes
            if data_type == "timestamp"
        }
    )


def _read_log(
    spark: SparkSession, source: str, schema: StructType, zone: str | None
) -> DataFrame:
    df = _read_source(spark, source)
    if zone:
        df = _to_local_timestamps(df, zone)
    schemas.validate_schema(df.schema, schema, source)
    # An ingested log is partitioned by event_date; reusing that column enables partition pruning.
    if ("event_date", "date") not in df.dtypes:
        df = with_event_date(df)
    return df.select(*schema.names, "event_date")


def read_feed(spark: SparkSession, source: str, zone: str | None = None) -> DataFrame:
    """Read the feed log with an ``event_date`` column.

    Timestamps are expected to be ``timestamp_ntz``. If the log stores instants (``timestamp``),
    pass ``zone`` to convert them to the time zone that defines the calendar days.
    """
    return _read_log(spark, source, schemas.FEED_SCHEMA, zone)


def read_messages(
    spark: SparkSession, source: str, zone: str | None = None
) -> DataFrame:
    """Read the message log with an ``event_date`` column. See ``read_feed`` for ``zone``."""
    return _read_log(spark, source, schemas.MESSAGES_SCHEMA, zone)
