"""Approximate audience metrics using mergeable sketches, which avoid shuffling raw user IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.metrics import action_counts, ctr, sum_counters
from tallywick.operators.activity import USER_DAY_KEY, drop_null_keys
from tallywick.operators.audience import AUDIENCE_WINDOWS
from tallywick.operators.reshape import SLICE_COLUMNS, unpivot_dimensions
from tallywick.schemas import FEED_COUNTERS, PROFILE_COLUMNS

# Sketches of 2^14 entries have a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# Approximate quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1000


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each day's users. Sketches can be merged across days."""
    return (
        drop_null_keys(events)
        .groupBy("event_date")
        .agg(F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_trailing_users(sketches: DataFrame) -> DataFrame:
    """Estimate ``dau``, ``wau`` and ``mau`` from the output of ``build_daily_user_sketches``.

    A day may have several sketches, so late-arriving rows can be appended as a separate sketch.
    """
    days_since = F.col("days_since")

    def estimate_users(window_days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(days_since < window_days, F.col("sketch")))
        )

    estimates = [
        estimate_users(days).alias(name) for name, days in AUDIENCE_WINDOWS.items()
    ]
    offsets = F.sequence(F.lit(0), F.lit(AUDIENCE_WINDOWS["mau"] - 1))
    return (
        sketches.withColumn("days_since", F.explode(offsets))
        .groupBy(F.date_add("event_date", days_since).alias("date"))
        .agg(F.bool_or(days_since == 0).alias("has_activity"), *estimates)
        .filter("has_activity")
        .drop("has_activity")
    )


def estimate_monthly_reach(
    feed: DataFrame, dimensions: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Compute approximate ``users`` and exact views and likes per month and dimension value."""
    profile_sketches = (
        drop_null_keys(feed)
        .groupBy(F.trunc("event_date", "month").alias("month_start"), *dimensions)
        .agg(
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"),
            *action_counts(),
        )
    )
    estimated_users = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        unpivot_dimensions(
            profile_sketches, dimensions, keep=["month_start", "sketch", *FEED_COUNTERS]
        )
        .groupBy("month_start", *SLICE_COLUMNS)
        .agg(estimated_users.alias("users"), *sum_counters(FEED_COUNTERS))
    )


def estimate_weekly_overlap(usage: DataFrame) -> DataFrame:
    """Estimate weekly users of each service, of either and of both from ``service_usage`` rows.

    Theta sketches support intersection, so the overlap is estimated directly rather than by
    subtracting noisy estimates.
    """

    def build_user_sketch(service: str) -> Column:
        user_id = F.when(F.col("service") == service, F.col("user_id"))
        return F.theta_sketch_agg(user_id, HLL_LG_CONFIG_K).alias(service)

    weekly_sketches = usage.groupBy(
        F.trunc("event_date", "week").alias("week_start")
    ).agg(build_user_sketch("feed"), build_user_sketch("messenger"))
    return weekly_sketches.select(
        "week_start",
        F.theta_sketch_estimate("feed").alias("feed_users"),
        F.theta_sketch_estimate("messenger").alias("messenger_users"),
        F.theta_sketch_estimate(
            F.theta_union("feed", "messenger", HLL_LG_CONFIG_K)
        ).alias("any_users"),
        F.theta_sketch_estimate(F.theta_intersection("feed", "messenger")).alias(
            "both_users"
        ),
    )


def estimate_ctr_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of user CTR per day and experiment group."""
    group_keys = [*USER_DAY_KEY, "exp_group"]
    viewers = (
        drop_null_keys(feed, group_keys)
        .groupBy(*group_keys)
        .agg(*action_counts())
        .filter("views > 0")
    )
    quantiles = F.percentile_approx(ctr(), [0.5, 0.9], QUANTILE_ACCURACY)
    return viewers.groupBy(F.col("event_date").alias("date"), "exp_group").agg(
        F.count("*").alias("users"),
        quantiles[0].alias("ctr_p50"),
        quantiles[1].alias("ctr_p90"),
    )
