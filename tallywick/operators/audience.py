"""Audience metrics: service overlap, rolling active users and weekly user lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.activity import USER_DAY_KEY, drop_null_keys
from tallywick.operators.day_masks import distinct_user_days
from tallywick.operators.reshape import union_with_label

# Lookback window, in days, for each active-user metric.
AUDIENCE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def service_usage(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return a (user, day, ``service``) row per feed action or sent (not received) message."""
    logs = {
        "feed": feed.select(*USER_DAY_KEY),
        "messenger": messages.select(*USER_DAY_KEY),
    }
    return drop_null_keys(union_with_label(logs, "service"))


def service_overlap(usage: DataFrame) -> DataFrame:
    """Count daily users of the feed only, the messenger only and both, from ``service_usage``."""
    user_days = usage.groupBy(*USER_DAY_KEY).agg(
        F.bool_or(F.col("service") == "feed").alias("feed"),
        F.bool_or(F.col("service") == "messenger").alias("messenger"),
    )
    used_feed = F.col("feed")
    used_messenger = F.col("messenger")
    return user_days.groupBy(F.col("event_date").alias("date")).agg(
        F.count_if(~used_messenger).alias("feed_only"),
        F.count_if(~used_feed).alias("messenger_only"),
        F.count_if(used_feed & used_messenger).alias("both_services"),
        F.count("*").alias("active_users"),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact ``dau``, ``wau``, ``mau`` and ``stickiness`` for each day with activity.

    On any day a user is counted via their latest visit, so each visit covers the days until the
    next one. Visits are aggregated by date and number of days covered before being exploded over
    those days, which avoids replicating every user-day into thirty windows.
    """
    next_visit = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    days_covered = F.least(
        F.datediff(next_visit, "event_date"), F.lit(AUDIENCE_WINDOWS["mau"])
    )
    visit_counts = (
        distinct_user_days(drop_null_keys(events))
        .withColumn("stands_for", days_covered)
        .groupBy("event_date", "stands_for")
        .agg(F.count("*").alias("users"))
    )
    active_user_aggs = [
        F.sum(F.when(F.col("days_since") < days, F.col("users"))).alias(name)
        for name, days in AUDIENCE_WINDOWS.items()
    ]
    return (
        visit_counts.withColumn(
            "days_since", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
        )
        .groupBy(F.date_add("event_date", "days_since").alias("date"))
        .agg(*active_user_aggs)
        .filter(F.col("dau").isNotNull())
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def weekly_lifecycle(events: DataFrame) -> DataFrame:
    """Count new, retained, returned and churned users per week, up to the last week with activity.

    Weeks start on Monday. Churned users (``gone_users``) were active in the previous week but not
    in the current one.
    """
    weekly_events = drop_null_keys(events).withColumn(
        "event_date", F.trunc("event_date", "week")
    )
    user_weeks = distinct_user_days(weekly_events).withColumnRenamed(
        "event_date", "week"
    )
    prev_active_week = F.lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    gap_days = F.col("pause")
    weekly_counts = (
        user_weeks.withColumn("pause", F.datediff("week", prev_active_week))
        .groupBy("week")
        .agg(
            F.count_if(gap_days.isNull()).alias("new_users"),
            F.count_if(gap_days == 7).alias("retained_users"),
            F.count_if(gap_days > 7).alias("returned_users"),
            F.count("*").alias("active_users"),
        )
    )
    return _with_churned_users(weekly_counts)


def _with_churned_users(weekly_counts: DataFrame) -> DataFrame:
    """Add week-over-week churn. The unpartitioned window only sees one row per calendar week."""
    prev_week = F.lag(F.struct("week", "active_users")).over(Window.orderBy("week"))
    current_week_sql = """struct(
        week AS week_start, new_users, retained_users, returned_users,
        if(week = earlier.week + 7, earlier.active_users - retained_users, 0) AS gone_users,
        active_users)"""
    gap_week_sql = """struct(
        earlier.week + 7 AS week_start, 0L AS new_users, 0L AS retained_users, 0L AS returned_users,
        earlier.active_users AS gone_users, 0L AS active_users)"""
    return (
        weekly_counts.withColumn("earlier", prev_week)
        .selectExpr(
            f"inline(array({current_week_sql}, if(week > earlier.week + 7, {gap_week_sql}, NULL)))"
        )
        .filter("week_start IS NOT NULL")
    )
