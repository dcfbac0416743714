"""Rebuild the report table from its run history, merge late-arriving rows, and reconcile it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators import freshness
from tallywick.operators.activity import daily_report
from tallywick.operators.reshape import conform_to_schema
from tallywick.plans.daily_load import (
    ensure_report_table,
    read_report,
    resolve_report_dimensions,
)
from tallywick.schemas import FEED_SCHEMA, LOAD_RUNS_SCHEMA, MESSAGES_SCHEMA, REPORT
from tallywick.session import materialize, repartition_across_cores
from tallywick.sources.deliveries import DeliveryBookmark
from tallywick.sources.logs import read_with_schema_check, read_feed, read_messages
from tallywick.sources.tables import (
    VersionedTable,
    replace_days,
    replace_table,
    write_and_read_back,
)

# Merge state: a cutoff table and a delivery bookmark per log. It shares the report's lifecycle.
_MERGED_DIR = "_progress/merged"


def _read_successful_loads(spark: SparkSession, runs: str) -> DataFrame:
    cutoffs_df = freshness.compute_load_cutoffs(
        read_with_schema_check(spark, runs, LOAD_RUNS_SCHEMA)
    )
    return cutoffs_df.filter(F.col("loaded_through").isNotNull()).drop("attempts")


def _merge_latest_cutoffs(
    cutoffs_df: DataFrame, other_cutoffs_df: DataFrame
) -> DataFrame:
    combined_df = cutoffs_df.unionByName(other_cutoffs_df)
    return combined_df.groupBy("event_date").agg(
        F.max("loaded_through").alias("loaded_through")
    )


def rebuild_as_loaded(
    spark: SparkSession,
    feed: str,
    messages: str,
    runs: str,
    target: str,
    dimensions: Sequence[str] = (),
) -> None:
    """Rebuild the report table as the scheduled runs produced it, including retries and reruns."""
    logs = read_feed(spark, feed), read_messages(spark, messages)
    dimensions = resolve_report_dimensions(spark, target, dimensions)
    report_df = freshness.build_report_as_of_cutoffs(
        *logs, _read_successful_loads(spark, runs), dimensions
    )
    replace_table(
        repartition_across_cores(conform_to_schema(report_df, REPORT), "event_date"),
        target,
        "event_date",
    )
    ensure_report_table(spark, target, dimensions)


def merge_late_rows(
    spark: SparkSession, feed: str, messages: str, runs: str, target: str, changes: str
) -> DataFrame:
    """Overwrite the loaded days that have received late rows since their last load or merge.

    Distinct partner counts and the profile a user's messages are attributed to are not additive, so
    each affected day is recomputed using the table's own dimensions. Every report row is written to
    ``changes`` with its change type, and that table is returned. A repeated merge rewrites no days.
    For an ingested log, only new deliveries and newly loaded days are scanned for late rows.
    """
    # Create the bookmarks before listing the logs, so no unread delivery is marked as processed.
    bookmarks = [
        DeliveryBookmark(spark, feed, f"{target}/{_MERGED_DIR}/feed"),
        DeliveryBookmark(spark, messages, f"{target}/{_MERGED_DIR}/messages"),
    ]
    logs = read_feed(spark, feed), read_messages(spark, messages)
    dimensions = resolve_report_dimensions(spark, target)
    ensure_report_table(spark, target, dimensions)
    loads_df = _read_successful_loads(spark, runs)
    cutoff_table = VersionedTable(
        spark, f"{target}/{_MERGED_DIR}/cutoffs", loads_df.schema
    )
    cutoffs_df = _merge_latest_cutoffs(loads_df, cutoff_table.read())

    # These collects return at most one row per report day. Literal dates let scans skip other days.
    new_days = [
        day
        for day, _ in loads_df.join(
            cutoff_table.read(), "event_date", "left_anti"
        ).collect()
    ]
    logs_to_scan = [
        (
            bookmark.unseen_rows(schema).union(
                log.filter(F.col("event_date").isin(new_days))
            )
            if bookmark.is_ingested
            else log
        )
        for log, bookmark, schema in zip(
            logs, bookmarks, (FEED_SCHEMA, MESSAGES_SCHEMA)
        )
    ]
    late_arrivals_df = freshness.missed_rows(*logs_to_scan, cutoffs_df)
    new_cutoffs_df = materialize(
        late_arrivals_df.selectExpr("event_date", "last_arrival AS loaded_through")
    )
    affected_days = sorted(day for day, _ in new_cutoffs_df.collect())

    is_affected = F.col("event_date").isin(affected_days)
    recomputed_df = daily_report(*[log.filter(is_affected) for log in logs], dimensions)
    recomputed_df = materialize(conform_to_schema(recomputed_df, REPORT))
    existing_df = read_report(spark, target)
    unchanged_df = existing_df.filter(~is_affected).withColumn(
        "change", F.lit("unchanged")
    )
    diff_df = freshness.diff_reports(existing_df.filter(is_affected), recomputed_df)
    changes_df = write_and_read_back(diff_df.unionByName(unchanged_df), changes)
    if affected_days:
        replace_days(recomputed_df, target, affected_days)
    if affected_days or new_days:
        cutoff_table.replace(_merge_latest_cutoffs(cutoffs_df, new_cutoffs_df))
    for bookmark in bookmarks:
        bookmark.move()
    return changes_df


def reconcile_report(
    spark: SparkSession, feed: str, messages: str, runs: str, target: str
) -> DataFrame:
    """Reconcile each scheduled day's report totals against counts from the source logs."""
    logs = read_feed(spark, feed), read_messages(spark, messages)
    runs_df = read_with_schema_check(spark, runs, LOAD_RUNS_SCHEMA)
    dimensions = resolve_report_dimensions(spark, target)
    return freshness.reconcile(read_report(spark, target), *logs, runs_df, dimensions)
