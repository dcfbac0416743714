"""Streaming new-user counts, corrected when a user's earlier event arrives late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.labels import UNKNOWN
from tallywick.operators.activity import drop_null_keys
from tallywick.operators.cohorts import first_touch
from tallywick.schemas import FEED_SCHEMA
from tallywick.sources.tables import IncrementalTable, VersionedTable
from tallywick.streaming.changes import (
    StreamingDeltaJob,
    merge_counter_deltas,
    is_first_seen,
)
from tallywick.streaming.landing import project_schema

_FIRST_SEEN_TYPE = (
    "struct<first_time: timestamp_ntz, no_source: boolean, first_source: string>"
)


class LiveArrivals(StreamingDeltaJob):
    """Counts new users by first-seen date and traffic source.

    The state store holds each user's earliest event. A batch that contains that event records a
    cohort assignment in the ``moves`` table, which totals about one row per user. Recent
    assignments are read only when such a user was seen before, to retract them from their
    previous cohort.
    """

    inputs = (project_schema(FEED_SCHEMA, "user_id", "time", "source"),)
    keys = ("user_id",)

    def _cohorts(self) -> VersionedTable:
        return self._sums("cohorts", "cohort_day date, source string, new_users bigint")

    def _moves(self) -> IncrementalTable:
        def get_earliest_per_user(assignments_df: DataFrame) -> DataFrame:
            min_aggs = [F.min(name).alias(name) for name in ("cohort_day", "arrival")]
            return assignments_df.groupBy("user_id").agg(*min_aggs)

        schema = f"user_id bigint, cohort_day date, arrival {_FIRST_SEEN_TYPE}"
        path = f"{self.folder}/moves"
        return IncrementalTable(
            self.spark, path, schema, get_earliest_per_user, order=["cohort_day"]
        )

    def rows(self, feed_df: DataFrame) -> DataFrame:
        events_df = drop_null_keys(feed_df).withColumnsRenamed(
            {"time": "first_time", "source": "first_source"}
        )
        return events_df.select(
            "user_id", first_touch().alias("arrival"), F.lit(1).alias("actions")
        )

    def combine(self, measure: str, values: Column) -> Column:
        return (
            F.min(values) if measure == "arrival" else super().combine(measure, values)
        )

    def absorb(self, changes_df: DataFrame, batch_id: int) -> None:
        history = self._moves()
        cohort_day = F.col("arrival.first_time").cast("date")
        assignments_df = changes_df.filter("arrival = total_arrival").withColumn(
            "cohort_day", cohort_day
        )
        deltas_df = _to_cohort_deltas(assignments_df, 1)
        # A user's previous cohort is never earlier than their new one, so skip older history.
        if (
            min_cohort_day := assignments_df.filter(~is_first_seen("actions"))
            .agg(F.min("cohort_day"))
            .first()[0]
        ):
            recent_df = history.increments().filter(
                F.col("cohort_day") >= min_cohort_day
            )
            superseded_df = history.combine(
                recent_df.join(assignments_df, "user_id", "left_semi")
            )
            deltas_df = deltas_df.union(_to_cohort_deltas(superseded_df, -1))
        merge_counter_deltas(
            self._cohorts(),
            batch_id,
            deltas_df,
            ["cohort_day", "source"],
            "new_users > 0",
        )
        history.add(batch_id, assignments_df)

    def table(self) -> DataFrame:
        return self._cohorts().read()


def _to_cohort_deltas(assignments_df: DataFrame, sign: int) -> DataFrame:
    source = F.coalesce("arrival.first_source", F.lit(UNKNOWN)).alias("source")
    return assignments_df.select("cohort_day", source, F.lit(sign).alias("new_users"))
