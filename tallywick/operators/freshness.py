"""Freshness checks and reconciliation of a stored report against late-arriving log data.

A *cutoff table* has one row per ``event_date``. Its ``loaded_through`` is the high-water mark up to
which that day's rows are included in the report, or null if the day was never loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.metrics import action_counts
from tallywick.operators.activity import PAIR_DAY_KEY, daily_report, drop_null_keys
from tallywick.operators.joins import join_lookup
from tallywick.operators.reshape import union_with_label
from tallywick.schemas import PROFILE_COLUMNS, REPORT_COUNTERS, REPORT_KEYS

SUCCESS = "success"


def compute_load_cutoffs(runs: DataFrame) -> DataFrame:
    """Build the cutoff table from the load runs, with each day's number of ``attempts``."""
    succeeded_at = F.when(F.col("outcome") == SUCCESS, F.col("started_at"))
    return runs.groupBy(F.col("report_day").alias("event_date")).agg(
        F.count("*").alias("attempts"), F.max(succeeded_at).alias("loaded_through")
    )


def _with_cutoff(log_df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    lookup_df = cutoffs.select("event_date", "loaded_through")
    return join_lookup(
        log_df, lookup_df, on=["event_date"], salt_by=["user_id", "time", "loaded_at"]
    )


def _union_reportable_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    logs = {
        "feed": drop_null_keys(feed),
        "messages": drop_null_keys(messages, PAIR_DAY_KEY),
    }
    return union_with_label(logs, "log")


def build_report_as_of_cutoffs(
    feed: DataFrame,
    messages: DataFrame,
    cutoffs: DataFrame,
    dimensions: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Build the daily report for every loaded day from the rows that had arrived by its cutoff."""
    log_df = _with_cutoff(_union_reportable_rows(feed, messages), cutoffs)
    loaded_df = log_df.filter("loaded_at <= loaded_through")
    return daily_report(
        loaded_df.filter("log = 'feed'"),
        loaded_df.filter("log = 'messages'"),
        dimensions,
    )


def missed_rows(feed: DataFrame, messages: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Count each log's late or never-loaded rows per affected day, with their ``last_arrival``."""
    missed_df = _with_cutoff(_union_reportable_rows(feed, messages), cutoffs).filter(
        "loaded_through IS NULL OR loaded_at > loaded_through"
    )
    return missed_df.groupBy("event_date").agg(
        F.count_if(F.col("log") == "feed").alias("missed_feed_rows"),
        F.count_if(F.col("log") == "messages").alias("missed_message_rows"),
        F.max("loaded_at").alias("last_arrival"),
    )


def classify_day_freshness(
    feed: DataFrame, messages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Label each scheduled day ``never_loaded``, ``stale`` or ``current`` and count missed rows."""
    cutoffs = compute_load_cutoffs(runs)
    state = (
        F.when(F.col("loaded_through").isNull(), "never_loaded")
        .when(F.col("last_arrival").isNotNull(), "stale")
        .otherwise("current")
    )
    return cutoffs.join(
        missed_rows(feed, messages, cutoffs), "event_date", "left"
    ).select(
        F.col("event_date").alias("report_day"),
        "attempts",
        F.col("loaded_through").alias("last_success_at"),
        F.coalesce("missed_feed_rows", F.lit(0)).alias("missed_feed_rows"),
        F.coalesce("missed_message_rows", F.lit(0)).alias("missed_message_rows"),
        state.alias("state"),
    )


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label every row of either report with its ``change``. Deleted rows keep their old counters."""

    def pack_counters(report: DataFrame, alias: str) -> DataFrame:
        return report.select(*REPORT_KEYS, F.struct(*REPORT_COUNTERS).alias(alias))

    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        pack_counters(before, "old")
        .join(pack_counters(after, "new"), list(REPORT_KEYS), "full")
        .withColumn("counters", F.coalesce("new", "old"))
        .select(*REPORT_KEYS, "counters.*", change_type.alias("change"))
    )


def reconcile(
    report: DataFrame,
    feed: DataFrame,
    messages: DataFrame,
    runs: DataFrame,
    dimensions: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Compare the report totals per scheduled day and dimension with counts from the source logs."""
    expected_keys = (
        runs.select(F.col("report_day").alias("event_date"))
        .distinct()
        .withColumn("dimension", F.explode(F.lit(list(dimensions))))
    )
    report_totals = report.groupBy("event_date", "dimension").agg(
        F.sum("views").alias("stored_views"),
        F.sum("likes").alias("stored_likes"),
        F.sum("messages_sent").alias("stored_sent"),
        F.sum("messages_received").alias("stored_received"),
    )
    log_totals = (
        _union_reportable_rows(feed, messages)
        .groupBy("event_date")
        .agg(
            *action_counts(),
            F.count_if(F.col("log") == "messages").alias("log_messages"),
        )
        .withColumnsRenamed({"views": "log_views", "likes": "log_likes"})
    )
    totals_match = F.expr(
        "stored_views = log_views AND stored_likes = log_likes "
        "AND stored_sent = log_messages AND stored_received = log_messages"
    )
    return (
        expected_keys.join(report_totals, ["event_date", "dimension"], "left")
        .join(log_totals, "event_date", "left")
        .fillna(0)
        .withColumn("agrees", totals_match)
        .withColumnRenamed("event_date", "report_day")
    )
