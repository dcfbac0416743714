"""Acquisition cohorts and retention, based on first-touch attribution.

A user's earliest feed row determines their cohort day and traffic source. Timestamp ties are broken
by source in ascending order, nulls last. These operators need the full history: a date filter would
misclassify existing users as new.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.labels import UNKNOWN
from tallywick.operators.activity import drop_null_keys
from tallywick.operators.day_masks import block_start, day_mask, explode_day_masks

USER_TABLE_SCHEMA = (
    "user_id bigint, first_time timestamp_ntz, first_source string, "
    "last_time timestamp_ntz, n_rows bigint"
)


def first_touch() -> Column:
    """Return a struct of ``first_time`` and ``first_source`` whose minimum is the first touch."""
    is_source_null = F.col("first_source").isNull().alias("no_source")
    return F.struct("first_time", is_source_null, "first_source")


def build_partial_user_rows(feed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build partial user table rows, one per user and source, as input to ``merge_sightings``.

    Grouping by source keeps the aggregation of raw rows a hash aggregate over fixed-width values.
    """
    return (
        drop_null_keys(feed, ["user_id", "time"])
        .groupBy(*keys, "user_id", F.col("source").alias("first_source"))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("n_rows"),
        )
    )


def merge_sightings(partial_rows: DataFrame) -> DataFrame:
    """Merge partial rows into one row per user. The result can be merged again with newer rows."""
    earliest = F.min(first_touch())
    return partial_rows.groupBy("user_id").agg(
        earliest["first_time"].alias("first_time"),
        earliest["first_source"].alias("first_source"),
        F.max("last_time").alias("last_time"),
        F.sum("n_rows").alias("n_rows"),
    )


def cohort_visits(feed: DataFrame) -> DataFrame:
    """Return one row per user and active day with ``cohort_day``, ``source`` and ``day_offset``."""
    masks_by_source = (
        drop_null_keys(feed)
        .groupBy("user_id", block_start(), F.col("source").alias("first_source"))
        .agg(day_mask(), F.min("time").alias("first_time"))
    )
    masks = (
        masks_by_source.repartition("user_id")
        .groupBy("user_id", "block_start")
        .agg(
            F.bit_or("day_mask").alias("day_mask"),
            F.min(first_touch()).alias("arrival"),
        )
        .withColumn("arrival", F.min("arrival").over(Window.partitionBy("user_id")))
        .withColumn("cohort_day", F.col("arrival.first_time").cast("date"))
        .withColumn("source", F.coalesce("arrival.first_source", F.lit(UNKNOWN)))
    )
    day_offset = F.datediff("event_date", "cohort_day").alias("day_offset")
    return explode_day_masks(masks).select(
        "user_id", "cohort_day", "source", day_offset
    )


def compute_retention(
    visits: DataFrame, cohort_keys: Sequence[str] = ("cohort_day", "source")
) -> DataFrame:
    """Compute the share of each cohort that is active ``day_offset`` days after acquisition."""
    active_counts = visits.groupBy(*cohort_keys, "day_offset").agg(
        F.count("*").alias("active_users")
    )
    # Every user is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy(*cohort_keys))
    return active_counts.select(
        *cohort_keys, "day_offset", cohort_size.alias("cohort_size"), "active_users"
    ).withColumn("retention", F.col("active_users") / F.col("cohort_size"))


def campaign_visits(
    visits: DataFrame, campaign_day: date, baseline_day: date
) -> DataFrame:
    """Filter and label ``cohort_visits`` for a campaign cohort and two comparison cohorts.

    ``cohort`` is ``campaign_ads`` or ``campaign_organic`` for users acquired from those sources on
    ``campaign_day``, and ``baseline_all`` for all users acquired on ``baseline_day``.
    """
    is_campaign_day = F.col("cohort_day") == campaign_day
    cohort_labels = F.array(
        F.when(is_campaign_day & (F.col("source") == "ads"), "campaign_ads"),
        F.when(is_campaign_day & (F.col("source") == "organic"), "campaign_organic"),
        F.when(F.col("cohort_day") == baseline_day, "baseline_all"),
    )
    return (
        visits.filter(F.col("cohort_day").isin(campaign_day, baseline_day))
        .select(F.explode(cohort_labels).alias("cohort"), "user_id", "day_offset")
        .filter(F.col("cohort").isNotNull())
    )


def campaign_retention(visits: DataFrame) -> DataFrame:
    """Compute ``retention`` and day-1 drop-off (``next_day_loss``) from ``campaign_visits``."""
    next_day_retention = F.when(F.col("day_offset") == 1, F.col("retention")).otherwise(
        0.0
    )
    next_day_loss = 1 - F.max(next_day_retention).over(Window.partitionBy("cohort"))
    return compute_retention(visits, ["cohort"]).withColumn(
        "next_day_loss", next_day_loss
    )


def usage_frequency(visits: DataFrame) -> DataFrame:
    """Compute the distribution of return days per user for each cohort in ``campaign_visits``."""
    return (
        visits.groupBy("cohort", "user_id")
        .agg((F.count("*") - 1).cast("int").alias("return_days"))
        .groupBy("cohort", "return_days")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "share", F.col("users") / F.sum("users").over(Window.partitionBy("cohort"))
        )
    )
