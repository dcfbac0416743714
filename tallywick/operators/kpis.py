"""Core KPIs (active users, views, likes and CTR) as tables, chart series and text digests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.metrics import (
    action_counts,
    ctr,
    round_half_even,
    sum_counters,
)
from tallywick.operators.activity import PAIR_DAY_KEY, USER_DAY_KEY, drop_null_keys
from tallywick.operators.reshape import (
    SLICE_COLUMNS,
    union_with_label,
    unpivot_dimensions,
)
from tallywick.schemas import FEED_COUNTERS, PROFILE_COLUMNS

KPI_METRICS = ("dau", "views", "likes", "ctr")

# Placeholders, in order: date, DAU, views, likes, CTR.
DIGEST_TEMPLATE = "Feed metrics for %s\nDAU: %s\nViews: %s\nLikes: %s\nCTR: %s"


def compute_daily_kpis(feed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``dau``, ``views``, ``likes`` and ``ctr`` grouped by ``date`` and ``keys``.

    Dates without rows are omitted. Actions with a null user ID count towards views and likes,
    but not towards DAU.
    """
    return (
        feed.filter(F.col("event_date").isNotNull())
        .groupBy(F.col("event_date").alias("date"), *keys)
        .agg(F.count_distinct("user_id").alias("dau"), *action_counts())
        .withColumn("ctr", ctr())
    )


def compute_kpis_by_segment(
    feed: DataFrame, dimensions: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Compute daily KPIs for each value of each dimension. A user can be in several segments."""
    return compute_daily_kpis(
        unpivot_dimensions(feed, dimensions, keep=[*USER_DAY_KEY, "action"]),
        SLICE_COLUMNS,
    )


def get_kpis_for_day(kpis: DataFrame, day: date) -> DataFrame:
    """Return exactly one row of daily KPIs for ``day``, with zero counts if it has no activity."""
    counts = kpis.filter(F.col("date") == day).agg(
        *sum_counters(["dau", *FEED_COUNTERS])
    )
    return counts.select(F.lit(day).alias("date"), "*", ctr().alias("ctr"))


def with_digest(kpis: DataFrame, template: str = DIGEST_TEMPLATE) -> DataFrame:
    """Add ``message``: the KPIs formatted for chat or email, with CTR rounded to two decimals."""
    ctr_col = F.col("ctr")
    ctr_text = F.when(ctr_col.isNull(), "n/a").otherwise(
        F.format_string("%.2f", round_half_even(ctr_col))
    )
    date_text = F.col("date").cast("string")
    return kpis.withColumn(
        "message", F.format_string(template, date_text, "dau", *FEED_COUNTERS, ctr_text)
    )


def build_chart_series(kpis: DataFrame) -> DataFrame:
    """Unpivot KPIs to one row per ``date`` and ``metric``, sorted for a line chart."""
    metric_cols = [F.col(metric).cast("double") for metric in KPI_METRICS]
    points = kpis.select("date", *metric_cols).unpivot(
        "date", KPI_METRICS, "metric", "metric_value"
    )
    return points.orderBy("date", "metric")


def compute_app_kpis(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute DAU, new users, views, likes and messages per day across the feed and messenger."""
    is_feed_event = F.col("log") == "feed"
    has_user = F.col("user_id").isNotNull()
    user_days = (
        union_with_label({"feed": feed, "messages": messages}, "log")
        .filter(F.col("event_date").isNotNull())
        .groupBy(*USER_DAY_KEY)
        .agg(
            F.bool_or(is_feed_event).alias("in_feed"),
            F.count_if(~is_feed_event).alias("messages"),
            *action_counts(),
        )
        .withColumn(
            "first_day", F.min("event_date").over(Window.partitionBy("user_id"))
        )
    )
    return (
        user_days.groupBy(F.col("event_date").alias("date"))
        .agg(
            F.count("user_id").alias("app_dau"),
            F.count_if(has_user & F.col("in_feed")).alias("feed_dau"),
            F.count_if(has_user & (F.col("messages") > 0)).alias("messenger_dau"),
            F.count_if(has_user & (F.col("event_date") == F.col("first_day"))).alias(
                "new_users"
            ),
            *sum_counters([*FEED_COUNTERS, "messages"]),
        )
        .withColumn("ctr", ctr())
    )


def compute_feed_kpis_by_messaging_status(
    feed: DataFrame, messages: DataFrame
) -> DataFrame:
    """Compute daily feed KPIs by messaging status: ``sent``, ``received_only`` or ``none``."""
    messages = drop_null_keys(messages, PAIR_DAY_KEY)
    message_roles = messages.selectExpr(
        "event_date",
        "stack(2, user_id, 'sender', receiver_id, 'recipient') AS (user_id, role)",
    )
    feed_roles = drop_null_keys(feed).select(
        *USER_DAY_KEY, "action", F.lit("reader").alias("role")
    )

    def has_role(role: str) -> Column:
        return F.bool_or(F.col("role") == role)

    messaging_status = F.when(has_role("sender"), "sent").when(
        has_role("recipient"), "received_only"
    )
    feed_user_days = (
        feed_roles.unionByName(message_roles, allowMissingColumns=True)
        .groupBy(*USER_DAY_KEY)
        .agg(
            has_role("reader").alias("in_feed"),
            messaging_status.otherwise("none").alias("messaging"),
            *action_counts(),
        )
        .filter("in_feed")
    )
    return (
        feed_user_days.groupBy(F.col("event_date").alias("date"), "messaging")
        .agg(F.count("*").alias("users"), *sum_counters(FEED_COUNTERS))
        .withColumn("ctr", ctr())
    )
