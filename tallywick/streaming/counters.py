"""Streaming counters for experiment monitoring and for the daily series used in forecasting."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallywick.functions.metrics import action_flags, ctr, sum_counters
from tallywick.operators.activity import drop_null_keys
from tallywick.operators.experiments.significance import welch_test_from_counts
from tallywick.operators.experiments.units import UNIT_KEY, Arms, filter_exposures
from tallywick.periods import Period
from tallywick.schemas import FEED_SCHEMA
from tallywick.sources.tables import IncrementalTable, VersionedTable
from tallywick.streaming.changes import StreamingDeltaJob, merge_counter_deltas
from tallywick.streaming.landing import project_schema

UNITS_SCHEMA = "exp_group int, user_id bigint, likes bigint, views bigint"
SERIES_SCHEMA = "city string, day date, on_time_actions bigint, late_actions bigint"


@dataclass(frozen=True)
class ExperimentMonitor(StreamingDeltaJob):
    """Tracks the units of a running experiment and runs Welch's t-test on CTR after each batch.

    Each batch updates its units in a frequency table of users per arm and CTR, from which the test
    is computed. Rows outside the experiment are filtered out, so state stops growing when it ends.
    """

    period: Period
    arms: Arms = Arms()

    inputs = (project_schema(FEED_SCHEMA, "user_id", "time", "action", "exp_group"),)
    keys = UNIT_KEY

    def units(self) -> IncrementalTable:
        """Return the table of current likes, views and CTR per unit."""

        def aggregate_units(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*UNIT_KEY)
                .agg(*sum_counters(["likes", "views"]))
                .withColumn("ctr", ctr())
            )

        return IncrementalTable(
            self.spark, f"{self.folder}/units", UNITS_SCHEMA, aggregate_units
        )

    def _cells(self) -> VersionedTable:
        return self._sums("cells", "exp_group int, ctr double, users bigint")

    def _current_test(self) -> DataFrame:
        return welch_test_from_counts(self._cells().read(), "ctr", "users", self.arms)

    def _published(self, result_df: DataFrame) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/test", result_df.schema)

    def rows(self, feed_df: DataFrame) -> DataFrame:
        return filter_exposures(feed_df, self.period, self.arms).select(
            *UNIT_KEY, *action_flags()
        )

    def absorb(self, changes_df: DataFrame, batch_id: int) -> None:
        current_ctr = "try_divide(total_likes, total_views)"
        previous_ctr = "try_divide(total_likes - likes, total_views - views)"
        deltas_df = changes_df.selectExpr(
            "exp_group",
            f"stack(2, {current_ctr}, 1, {previous_ctr}, -1) AS (ctr, users)",
        )
        merge_counter_deltas(
            self._cells(),
            batch_id,
            deltas_df.dropna(),
            ["exp_group", "ctr"],
            keep="users > 0",
        )
        self.units().add(batch_id, changes_df)
        result_df = self._current_test()
        self._published(result_df).advance(batch_id, lambda _: result_df)

    def table(self) -> DataFrame:
        result_df = self._current_test()
        published_table = self._published(result_df)
        return (
            result_df if published_table.version() is None else published_table.read()
        )


@dataclass(frozen=True)
class LiveSeries(StreamingDeltaJob):
    """Counts daily actions per city, split into on-time and late by each day's load cutoff.

    Lateness comes from the row's ``loaded_at`` rather than a watermark, so it does not depend on
    batch boundaries. Late rows are also appended in full to a separate table.
    """

    # Cutoff measured from the start of the day. Defaults to the 01:00 load of the next day.
    closes_after: timedelta = timedelta(hours=25)

    inputs = (FEED_SCHEMA,)
    keys = ("city", "day")

    def _series(self) -> VersionedTable:
        return self._sums("series", SERIES_SCHEMA)

    def _counted(self, feed_df: DataFrame) -> DataFrame:
        cutoff = F.col("event_date").cast("timestamp_ntz") + F.lit(self.closes_after)
        valid_df = drop_null_keys(feed_df, ["event_date", "city", "action"])
        return valid_df.withColumn("late", F.col("loaded_at") > cutoff)

    def rows(self, feed_df: DataFrame) -> DataFrame:
        return self._counted(feed_df).selectExpr(
            "city",
            "event_date AS day",
            "NOT late AS on_time_actions",
            "late AS late_actions",
        )

    def absorb(self, changes_df: DataFrame, batch_id: int) -> None:
        merge_counter_deltas(self._series(), batch_id, changes_df, self.keys)

    def writers(self, feed_df: DataFrame) -> list[DataStreamWriter]:
        late_df = self._counted(feed_df).filter("late").drop("late")
        late_writer = late_df.writeStream.format("parquet").options(
            path=f"{self.folder}/late_rows",
            checkpointLocation=f"{self.folder}/late_rows_checkpoint",
        )
        return [*super().writers(feed_df), late_writer]

    def late_rows(self) -> DataFrame:
        """Return the feed rows that were loaded after their day's cutoff."""
        return self.spark.read.schema(FEED_SCHEMA).parquet(f"{self.folder}/late_rows")

    def table(self) -> DataFrame:
        return self._series().read()
