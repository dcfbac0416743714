"""Jobs that refresh the audience dashboard tables. Each job returns the refreshed table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators import audience, cohorts, sketches
from tallywick.periods import Period
from tallywick.sources.logs import read_feed, read_messages
from tallywick.sources.tables import write_and_read_back


def refresh_service_overlap(
    spark: SparkSession, feed: str, messages: str, target: str
) -> DataFrame:
    """Refresh the daily counts of users of the feed only, the messenger only and both."""
    usage = audience.service_usage(
        read_feed(spark, feed), read_messages(spark, messages)
    )
    return write_and_read_back(audience.service_overlap(usage), target)


def refresh_campaign_retention(
    spark: SparkSession, feed: str, target: str, campaign_day: date, baseline_day: date
) -> DataFrame:
    """Refresh retention for the campaign, same-day organic and baseline-day cohorts."""
    visits = cohorts.cohort_visits(read_feed(spark, feed))
    comparison_visits = cohorts.campaign_visits(visits, campaign_day, baseline_day)
    return write_and_read_back(cohorts.campaign_retention(comparison_visits), target)


def refresh_weekly_lifecycle(
    spark: SparkSession, feed: str, messages: str, target: str
) -> DataFrame:
    """Refresh the weekly app-wide counts of new, retained, reactivated and churned users."""
    usage = audience.service_usage(
        read_feed(spark, feed), read_messages(spark, messages)
    )
    return write_and_read_back(audience.weekly_lifecycle(usage), target)


def add_user_sketches(
    spark: SparkSession, feed: str, target: str, period: Period | None = None
) -> DataFrame:
    """Append daily sketches of feed users for estimating audience sizes.

    Merging sketches is idempotent, so it is safe to retry or to rerun for late-arriving rows.
    """
    events = read_feed(spark, feed)
    daily_sketches = sketches.build_daily_user_sketches(
        events.filter(period.covers()) if period else events
    )
    daily_sketches.write.mode("append").parquet(target)
    return spark.read.schema(daily_sketches.schema).parquet(target)
