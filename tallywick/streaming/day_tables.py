"""Daily streaming tables whose distinct counts are incremented when a key is first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.metrics import action_flags, ctr, sum_counters
from tallywick.operators import activity, audience
from tallywick.operators.activity import PAIR_DAY_KEY, USER_DAY_KEY, drop_null_keys
from tallywick.operators.reshape import conform_to_schema, union_all, unpivot_dimensions
from tallywick.schemas import (
    FEED_SCHEMA,
    FEED_COUNTERS,
    MESSAGE_COUNTERS,
    MESSAGES_SCHEMA,
    PROFILE_COLUMNS,
    REPORT,
    REPORT_COUNTERS,
    REPORT_KEYS,
)
from tallywick.sources.tables import (
    IncrementalTable,
    VersionedTable,
    write_and_read_back,
)
from tallywick.streaming.changes import (
    StreamingDeltaJob,
    merge_counter_deltas,
    is_first_seen,
)
from tallywick.streaming.landing import project_schema

_MESSAGE_USER_DAY_SCHEMA = (
    "user_id long, event_date date, "
    "messages_sent long, users_sent long, messages_received long, users_received long"
)
_RANKED_PROFILE_TYPE = "struct<no_gender: boolean, gender: int, no_os: boolean, os: string, no_age: boolean, age: int>"
_HAS_RECEIVER = "receiver_id IS NOT NULL"
_NO_RECEIVER = "receiver_id IS NULL"


class LiveKpis(StreamingDeltaJob):
    """Daily DAU, views, likes and CTR of the feed."""

    inputs = (project_schema(FEED_SCHEMA, "user_id", "time", "action"),)
    keys = USER_DAY_KEY

    def _days(self) -> VersionedTable:
        return self._sums("table", "date date, dau long, views long, likes long")

    def rows(self, feed: DataFrame) -> DataFrame:
        valid_df = drop_null_keys(feed, ["event_date"])
        return valid_df.select(
            *USER_DAY_KEY, F.isnotnull("user_id").alias("visits"), *action_flags()
        )

    def absorb(self, changes: DataFrame, batch_id: int) -> None:
        dau = is_first_seen("visits").cast("long").alias("dau")
        deltas = changes.select(F.col("event_date").alias("date"), dau, *FEED_COUNTERS)
        merge_counter_deltas(self._days(), batch_id, deltas, ["date"])

    def table(self) -> DataFrame:
        return self._days().read().withColumn("ctr", ctr())


class LiveServiceOverlap(StreamingDeltaJob):
    """Daily counts of users who used only the feed, only the messenger, or both.

    Users can move between these segments, so they are derived from three counts that only
    increase: users of the feed, of the messenger and of either service.
    """

    inputs = (
        project_schema(FEED_SCHEMA, "user_id", "time"),
        project_schema(MESSAGES_SCHEMA, "user_id", "time"),
    )
    keys = USER_DAY_KEY

    def _days(self) -> VersionedTable:
        return self._sums("table", "date date, feed long, messenger long, either long")

    def rows(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        return audience.service_usage(feed, messages).selectExpr(
            *USER_DAY_KEY,
            "service = 'feed' AS feed",
            "service != 'feed' AS messenger",
            "1 AS either",
        )

    def absorb(self, changes: DataFrame, batch_id: int) -> None:
        first_seen_flags = [
            is_first_seen(name).cast("long").alias(name)
            for name in ("feed", "messenger", "either")
        ]
        deltas = changes.select(F.col("event_date").alias("date"), *first_seen_flags)
        merge_counter_deltas(self._days(), batch_id, deltas, ["date"])

    def table(self) -> DataFrame:
        user_counts = self._days().read()
        return user_counts.selectExpr(
            "date",
            "either - messenger AS feed_only",
            "either - feed AS messenger_only",
            "feed + messenger - either AS both_services",
            "either AS active_users",
        )


def _compute_message_deltas(pairs: DataFrame) -> DataFrame:
    return activity.message_user_day(pairs, is_partner=is_first_seen("messages"))


class LiveMessageDays(StreamingDeltaJob):
    """Daily counts per user of messages sent and received, and of distinct recipients and senders."""

    inputs = (project_schema(MESSAGES_SCHEMA, "user_id", "receiver_id", "time"),)
    keys = PAIR_DAY_KEY

    def _user_days(self) -> IncrementalTable:
        def sum_by_user_day(df: DataFrame) -> DataFrame:
            return df.groupBy(*USER_DAY_KEY).agg(
                *sum_counters(df.drop(*USER_DAY_KEY).columns)
            )

        return IncrementalTable(
            self.spark,
            f"{self.folder}/table",
            _MESSAGE_USER_DAY_SCHEMA,
            sum_by_user_day,
        )

    def rows(self, messages: DataFrame) -> DataFrame:
        return drop_null_keys(messages, PAIR_DAY_KEY).selectExpr(
            *PAIR_DAY_KEY, "1 AS messages"
        )

    def absorb(self, changes: DataFrame, batch_id: int) -> None:
        self._user_days().add(batch_id, _compute_message_deltas(changes))

    def table(self) -> DataFrame:
        return self._user_days().read()


class LiveReport(StreamingDeltaJob):
    """The daily report by gender, OS and age. Only message input rows have a ``receiver_id``.

    Views and likes are added directly to their slices. Messages are attributed to the user's
    minimum profile of the day, so when a user-day gains messages or a profile, its previous counts
    are retracted and the updated counts are added. ``support`` is a reference count: a slice is
    kept as long as at least one row or user-day contributes to it.

    User-days and sender-recipient pairs are stored in a history table, from which each batch reads
    only the affected dates. A state store would have to load every key on each restart.
    """

    inputs = (
        project_schema(FEED_SCHEMA, "user_id", "time", "action", *PROFILE_COLUMNS),
        project_schema(MESSAGES_SCHEMA, "user_id", "receiver_id", "time"),
    )
    keys = (*PAIR_DAY_KEY, *PROFILE_COLUMNS)
    keeps_totals = False

    def _slices(self) -> VersionedTable:
        counters_ddl = ", ".join(
            f"{name} long" for name in (*REPORT_COUNTERS, "support")
        )
        return self._sums(
            "table", f"{project_schema(REPORT, *REPORT_KEYS).toDDL()}, {counters_ddl}"
        )

    def _history(self) -> IncrementalTable:
        """Return the history table, with one row per user-day and per sender, recipient and day.

        Only the sender-recipient rows have a ``receiver_id``.
        """

        def merge_increments(df: DataFrame) -> DataFrame:
            min_profile = F.min("profile").alias("profile")
            return df.groupBy(*PAIR_DAY_KEY).agg(
                *sum_counters(MESSAGE_COUNTERS), min_profile
            )

        schema = f"{_MESSAGE_USER_DAY_SCHEMA}, receiver_id long, profile {_RANKED_PROFILE_TYPE}"
        sort_columns = ["event_date"]
        return IncrementalTable(
            self.spark, f"{self.folder}/history", schema, merge_increments, sort_columns
        )

    def rows(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        actions = drop_null_keys(feed).select(
            *USER_DAY_KEY, *PROFILE_COLUMNS, *action_flags()
        )
        pairs = drop_null_keys(messages, PAIR_DAY_KEY).selectExpr(
            *PAIR_DAY_KEY, "1 AS messages"
        )
        return union_all([actions.withColumn("support", F.lit(1)), pairs])

    def absorb(self, changes: DataFrame, batch_id: int) -> None:
        history = self._history()
        affected_dates = [
            day for (day,) in changes.select("event_date").distinct().collect()
        ]
        history_df = history.increments().filter(
            F.col("event_date").isin(affected_dates)
        )
        actions = changes.filter(_NO_RECEIVER)
        pairs = changes.filter(_HAS_RECEIVER)
        pairs = write_and_read_back(
            _flag_new_pairs(pairs, history_df), f"{self.folder}/last_pairs"
        )

        nulls_last = [
            field for name in PROFILE_COLUMNS for field in (F.isnull(name), F.col(name))
        ]
        profile = F.struct(*nulls_last).cast(_RANKED_PROFILE_TYPE).alias("profile")
        messages = activity.message_user_day(pairs, is_partner=F.col("is_new"))
        messages = write_and_read_back(messages, f"{self.folder}/last_messages")
        updates_df = union_all([messages, actions.select(*USER_DAY_KEY, profile)])

        previous_df = history_df.filter(_NO_RECEIVER).join(
            updates_df, list(USER_DAY_KEY), "left_semi"
        )
        counters = [*REPORT_COUNTERS, "support"]
        deltas = union_all([actions, _moves(previous_df, updates_df)])
        profile_deltas = deltas.groupBy("event_date", *PROFILE_COLUMNS).agg(
            *sum_counters(counters)
        )
        slice_deltas = unpivot_dimensions(
            profile_deltas, PROFILE_COLUMNS, keep=["event_date", *counters]
        )
        # Update the slices first, because their deltas depend on the history from before this batch.
        merge_counter_deltas(
            self._slices(), batch_id, slice_deltas, REPORT_KEYS, keep="support > 0"
        )
        history.add(
            batch_id,
            union_all([updates_df, pairs.filter("is_new").select(*PAIR_DAY_KEY)]),
        )

    def table(self) -> DataFrame:
        return conform_to_schema(self._slices().read(), REPORT)


def _flag_new_pairs(pairs: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each pair's ``messages``, with ``is_new`` set if it is not in that day's history."""
    pairs = pairs.select(*PAIR_DAY_KEY, "messages")
    # Unlike the outer join alone, the semi-join lets a small batch be broadcast to a large history.
    known_pairs = (
        history_df.filter(_HAS_RECEIVER)
        .select(*PAIR_DAY_KEY)
        .join(pairs, list(PAIR_DAY_KEY), "left_semi")
    )
    joined_df = pairs.join(
        known_pairs.withColumn("known", F.lit(True)), list(PAIR_DAY_KEY), "left"
    )
    return joined_df.select(*pairs.columns, F.isnull("known").alias("is_new"))


def _moves(previous_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return deltas that retract each user-day's previous counters and add its updated ones.

    Retractions are keyed by the previous profile, and additions by the updated profile.
    """

    def aggregate_state(condition: Column, sign: int) -> Column:
        sums = [
            (sign * F.sum(F.when(condition, F.col(n)))).alias(n)
            for n in MESSAGE_COUNTERS
        ]
        min_profile = F.min(F.when(condition, F.col("profile"))).alias("profile")
        return F.struct(
            min_profile, *sums, F.max(F.when(condition, sign)).alias("support")
        )

    combined_df = union_all(
        [previous_df.withColumn("is_stored", F.lit(True)), updates_df]
    )
    states = F.array(
        aggregate_state(F.col("is_stored"), -1), aggregate_state(F.lit(True), 1)
    ).alias("states")
    deltas = (
        combined_df.groupBy(*USER_DAY_KEY)
        .agg(states)
        .select("event_date", F.inline("states"))
    )
    return deltas.filter("support IS NOT NULL").select(
        "event_date", "profile.*", *MESSAGE_COUNTERS, "support"
    )
