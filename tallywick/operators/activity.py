"""Per-user daily activity, and the daily report that aggregates it by dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.metrics import action_counts, sum_counters
from tallywick.operators.reshape import unpivot_dimensions
from tallywick.schemas import (
    MESSAGE_COUNTERS,
    PROFILE_COLUMNS,
    REPORT_COUNTERS,
    REPORT_KEYS,
)

USER_DAY_KEY = ("user_id", "event_date")
PAIR_DAY_KEY = ("user_id", "receiver_id", "event_date")


def drop_null_keys(df: DataFrame, columns: Sequence[str] = USER_DAY_KEY) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, this allows filter pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def feed_user_day(
    feed: DataFrame, dimensions: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Count ``views`` and ``likes`` per user, day and profile (combination of dimension values).

    Attributes are recorded on every log row, so a user who changes devices has two rows that day.
    """
    return (
        drop_null_keys(feed).groupBy(*USER_DAY_KEY, *dimensions).agg(*action_counts())
    )


def count_message_pairs(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per sender, recipient and day."""
    return (
        drop_null_keys(messages, PAIR_DAY_KEY)
        .groupBy(*PAIR_DAY_KEY)
        .agg(F.count("*").alias("messages"))
    )


def message_user_day(
    pair_counts: DataFrame, is_partner: Column | bool = True
) -> DataFrame:
    """Count messages and distinct partners per user and day, both sent and received.

    Each row of ``count_message_pairs`` adds one partner to its sender and one to its recipient.
    Aggregating both sides together avoids a distinct count and an outer join. A pair that fails
    ``is_partner``, for example because it was already counted, contributes only its messages.
    """

    def participant_struct(user_col: str, is_sender: bool) -> Column:
        return F.struct(
            F.col(user_col).alias("user_id"), F.lit(is_sender).alias("is_sender")
        )

    participants = F.inline(
        F.array(
            participant_struct("user_id", True),
            participant_struct("receiver_id", False),
        )
    )
    exploded = pair_counts.select(
        "event_date", "messages", F.lit(is_partner).alias("counts"), participants
    )
    is_sender = F.col("is_sender")
    messages = F.col("messages")
    counts_as_partner = F.col("counts")
    return exploded.groupBy(*USER_DAY_KEY).agg(
        F.sum(F.when(is_sender, messages).otherwise(0)).alias("messages_sent"),
        F.count_if(is_sender & counts_as_partner).alias("users_sent"),
        F.sum(F.when(~is_sender, messages).otherwise(0)).alias("messages_received"),
        F.count_if(~is_sender & counts_as_partner).alias("users_received"),
    )


def user_day_activity(
    feed_days: DataFrame,
    message_days: DataFrame,
    dimensions: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Combine ``feed_user_day`` and ``message_user_day`` rows, filling missing counters with 0.

    Messages have no attributes. To avoid double counting, they are attributed to the user's first
    profile of the day in sort order, or to an all-null profile on a day without feed rows.
    """
    unioned = feed_days.withColumn("in_feed", F.lit(True)).unionByName(
        message_days.withColumn("in_feed", F.lit(False)), allowMissingColumns=True
    )
    # A user-day's message row sorts just before its first profile row, which reads it with lag().
    window = Window.partitionBy(*USER_DAY_KEY).orderBy(
        "in_feed", *map(F.asc_nulls_last, dimensions)
    )
    message_counters = {
        name: F.coalesce(name, F.lag(name).over(window)) for name in MESSAGE_COUNTERS
    }
    keep_row = F.col("in_feed") | F.lead("in_feed").over(window).isNull()
    counters = [F.coalesce(name, F.lit(0)).alias(name) for name in REPORT_COUNTERS]
    return (
        unioned.withColumns({**message_counters, "stays": keep_row})
        .filter("stays")
        .select(*USER_DAY_KEY, *dimensions, *counters)
    )


def aggregate_by_dimension(
    activity: DataFrame, dimensions: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Sum ``user_day_activity`` per day and dimension value, using 64-bit counters.

    ``users_sent`` and ``users_received`` are sums of per-user counts, so they count
    sender-recipient pairs rather than distinct users.
    """
    profile_totals = activity.groupBy("event_date", *dimensions).agg(
        *sum_counters(REPORT_COUNTERS)
    )
    unpivoted = unpivot_dimensions(
        profile_totals, dimensions, keep=["event_date", *REPORT_COUNTERS]
    )
    return unpivoted.groupBy(*REPORT_KEYS).agg(*sum_counters(REPORT_COUNTERS))


def daily_report(
    feed: DataFrame, messages: DataFrame, dimensions: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Compute six feed and message counters per day and dimension value, scanning each log once."""
    feed_days = feed_user_day(feed, dimensions)
    message_days = message_user_day(count_message_pairs(messages))
    return aggregate_by_dimension(
        user_day_activity(feed_days, message_days, dimensions), dimensions
    )
