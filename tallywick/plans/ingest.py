"""Ingest logs and text exports, quarantine invalid rows, and write TSV extracts."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators import screening
from tallywick.operators.activity import USER_DAY_KEY, feed_user_day
from tallywick.schemas import EXPORT_LINES_SCHEMA, PROFILE_COLUMNS
from tallywick.sources.deliveries import write_commit_marker
from tallywick.sources.logs import read_with_schema_check, read_feed, read_messages
from tallywick.sources.tables import (
    rebalance_by_day,
    read_partitions,
    overwrite_matching_partitions,
)
from tallywick.sources.tsv import read_tsv, write_tsv


def accepted_table_path(target: str) -> str:
    """Return the path of the valid rows under an ingest target."""
    return f"{target}/zone=accepted"


def quarantine_table_path(target: str) -> str:
    """Return the path of the quarantined rows, stored with their status, under an ingest target."""
    return f"{target}/zone=quarantine"


def _write_zones(
    df: DataFrame, is_valid: Column, target: str, delivery: str, *partition_columns: str
) -> DataFrame:
    """Write the accepted and quarantine zones in one pass, and read the delivery back.

    The output is partitioned by delivery, so a rerun overwrites only its own rows and preserves
    other deliveries' rows for the same days.
    """
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", delivery):
        raise ValueError(
            f"name a delivery with letters, digits, '_', '.' and '-', not {delivery!r}"
        )
    zone = F.when(is_valid, "accepted").otherwise("quarantine")
    zoned_df = df.withColumns({"zone": zone, "delivery": F.lit(delivery)})
    partition_spec = {column: "*" for column in ("zone", *partition_columns)} | {
        "delivery": delivery
    }
    partition_dirs = overwrite_matching_partitions(zoned_df, target, partition_spec)
    return read_partitions(df.sparkSession, target, zoned_df.schema, partition_dirs)


def write_log_delivery(
    validated_df: DataFrame, target: str, delivery: str
) -> DataFrame:
    """Write a delivery partitioned by zone and day, and return the written rows.

    Downstream jobs read ``target`` itself, including both zones, because most reports count some
    quarantined rows, such as views with no user ID.
    """
    is_valid = F.col("status") == screening.ACCEPTED
    written_df = _write_zones(
        rebalance_by_day(validated_df), is_valid, target, delivery, "event_date"
    )
    write_commit_marker(validated_df.sparkSession, target, delivery)
    return written_df


def ingest_feed(
    spark: SparkSession, feed: str, target: str, delivery: str = "full"
) -> DataFrame:
    """Ingest a feed log delivery, and return written row counts by day and status."""
    validated_df = screening.validate_feed(read_feed(spark, feed))
    return screening.count_feed_by_status(
        write_log_delivery(validated_df, target, delivery)
    )


def ingest_messages(
    spark: SparkSession, messages: str, target: str, delivery: str = "full"
) -> DataFrame:
    """Ingest a message log delivery, and return written row counts by day and status."""
    validated_df = screening.validate_messages(read_messages(spark, messages))
    return screening.count_messages_by_status(
        write_log_delivery(validated_df, target, delivery)
    )


def write_export_lines(lines: DataFrame, target: str, delivery: str) -> DataFrame:
    """Parse export lines into typed rows, quarantine invalid lines, and return the written rows.

    Every row keeps its file name and line number. Only quarantined rows keep their raw text.
    """
    is_valid = F.col("status") == screening.OK
    parsed_df = screening.parse_export_lines(lines)
    output_df = parsed_df.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    return _write_zones(output_df, is_valid, target, delivery)


def import_exports(
    spark: SparkSession, lines: str, target: str, delivery: str = "full"
) -> DataFrame:
    """Import a table of tab-separated export lines, and return every line with its status."""
    return write_export_lines(
        read_with_schema_check(spark, lines, EXPORT_LINES_SCHEMA), target, delivery
    )


def extract_user_days(spark: SparkSession, feed: str, target: str) -> DataFrame:
    """Export likes and views per user, day and profile as TSV files, and read them back."""
    extract_df = feed_user_day(read_feed(spark, feed)).select(
        *USER_DAY_KEY, *PROFILE_COLUMNS, "likes", "views"
    )
    write_tsv(extract_df, target)
    return read_tsv(spark, target, extract_df.schema)
