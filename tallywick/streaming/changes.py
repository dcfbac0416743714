"""Base for most streaming jobs: per-key totals in the state store, summed into output tables."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallywick.functions.metrics import sum_counters
from tallywick.operators.reshape import union_all
from tallywick.sources.tables import VersionedTable, write_and_read_back
from tallywick.streaming.landing import StreamingJob


class StreamingDeltaJob(StreamingJob):
    """A streaming job that calls ``absorb`` with one row per key in each micro-batch.

    For each measure ``m`` the row has the batch aggregate ``m`` and the running total ``total_m``.
    Both use partial aggregation, so a hot key is reduced before the shuffle. With ``keeps_totals``
    disabled, ``total_m`` is omitted and the stream is stateless.
    """

    keys: ClassVar[tuple[str, ...]]
    keeps_totals: ClassVar[bool] = True

    @abstractmethod
    def rows(self, *streams: DataFrame) -> DataFrame:
        """Return the valid rows of all inputs, with the ``keys`` and one column per measure."""

    @abstractmethod
    def absorb(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the job's tables."""

    def combine(self, measure: str, values: Column) -> Column:
        """Return the aggregate expression for a measure. Defaults to its sum."""
        return F.coalesce(F.sum(values.cast("long")), F.lit(0))

    def writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        input_df = self.rows(*streams)
        measures = input_df.drop(*self.keys).columns
        running_totals = [
            self.combine(name, F.col(name)).alias(f"total_{name}") for name in measures
        ]
        prefixes = ("", "total_") if self.keeps_totals else ("",)
        batch_aggs = [
            self.combine(m, F.col(p + m)).alias(p + m)
            for m in measures
            for p in prefixes
        ]

        # The state store only commits if the batch is evaluated, so materialize it even when its
        # table writes are skipped.
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes_df = batch_df.groupBy(*self.keys).agg(*batch_aggs)
            self.absorb(
                write_and_read_back(changes_df, f"{self.folder}/last_changes"), batch_id
            )

        stream_df = (
            union_all([input_df, input_df.groupBy(*self.keys).agg(*running_totals)])
            if self.keeps_totals
            else input_df
        )
        return [self._on_each_batch(stream_df, process_batch).outputMode("update")]

    def _sums(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema)


def is_first_seen(counter: str) -> Column:
    """Return whether this is the first batch in which ``counter`` is positive for the key."""
    return (F.col(counter) > 0) & (F.col(counter) == F.col(f"total_{counter}"))


def merge_counter_deltas(
    table: VersionedTable,
    batch_id: int,
    deltas_df: DataFrame,
    keys: Sequence[str],
    keep: str = "true",
) -> None:
    """Add ``deltas_df`` to a small table of per-key counters, dropping rows that fail ``keep``."""

    def apply_deltas(current_df: DataFrame) -> DataFrame:
        counters = current_df.drop(*keys).columns
        return (
            union_all([current_df, deltas_df])
            .groupBy(*keys)
            .agg(*sum_counters(counters))
            .filter(keep)
        )

    table.advance(batch_id, apply_deltas)
