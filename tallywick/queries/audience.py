"""Audience dashboards, cohort analyses and approximate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators import audience, cohorts, sketches
from tallywick.plans import dashboards
from tallywick.plans.user_table import get_user_table
from tallywick.queries.app_data import AppData
from tallywick.queries.calendar import BASELINE_DAY, CAMPAIGN
from tallywick.session import materialize, new_run_dir
from tallywick.streaming.replay import NUM_DELIVERIES, delivery_number


def service_overlap_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed only, the messenger only and both."""
    target = new_run_dir(spark, "service-overlap")
    return dashboards.refresh_service_overlap(
        spark, *AppData(spark, data_dir).log_paths, target
    )


def campaign_retention_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention of the campaign cohort with the same-day organic and baseline cohorts."""
    feed = AppData(spark, data_dir).feed_path
    target = new_run_dir(spark, "campaign-retention")
    return dashboards.refresh_campaign_retention(
        spark, feed, target, CAMPAIGN.start, BASELINE_DAY
    )


def weekly_lifecycle_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users for every week since launch."""
    target = new_run_dir(spark, "weekly-lifecycle")
    return dashboards.refresh_weekly_lifecycle(
        spark, *AppData(spark, data_dir).log_paths, target
    )


def trailing_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact feed DAU and rolling WAU and MAU for every day."""
    return audience.rolling_active_users(AppData(spark, data_dir).feed())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day retention of every arrival cohort, by traffic source."""
    return cohorts.compute_retention(
        cohorts.cohort_visits(AppData(spark, data_dir).feed())
    )


def campaign_usage_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by number of return days in the campaign cohort and both comparison cohorts."""
    visits_df = cohorts.cohort_visits(AppData(spark, data_dir).feed())
    return cohorts.usage_frequency(
        cohorts.campaign_visits(visits_df, CAMPAIGN.start, BASELINE_DAY)
    )


def user_first_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed deliveries into the user table in arrival order, and return the table."""
    feed = AppData(spark, data_dir).feed()
    user_table = get_user_table(spark, new_run_dir(spark, "users"))
    deliveries_df = feed.withColumn("delivery", delivery_number(feed))
    partial_users_df = materialize(
        cohorts.build_partial_user_rows(deliveries_df, ["delivery"])
    )
    for delivery in range(NUM_DELIVERIES):
        user_table.add(
            delivery, partial_users_df.filter(partial_users_df["delivery"] == delivery)
        )
    return user_table.read()


def approx_trailing_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed DAU and rolling WAU and MAU from stored daily sketches."""
    feed = AppData(spark, data_dir).feed_path
    target = new_run_dir(spark, "user-sketches")
    return sketches.estimate_trailing_users(
        dashboards.add_user_sketches(spark, feed, target)
    )


def approx_slice_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct users for each gender, OS and age."""
    return sketches.estimate_monthly_reach(AppData(spark, data_dir).feed())


def approx_weekly_service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly users of the feed, the messenger, either and both."""
    return sketches.estimate_weekly_overlap(
        audience.service_usage(*AppData(spark, data_dir).logs())
    )


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 0.9 quantile of user CTR per day and experiment group."""
    return sketches.estimate_ctr_quantiles(AppData(spark, data_dir).feed())
