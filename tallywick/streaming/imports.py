"""Streaming ingestion of tab-separated export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallywick.functions.metrics import sum_counters
from tallywick.operators.screening import LINE_STATUSES, count_export_lines_by_status
from tallywick.plans.ingest import write_export_lines
from tallywick.schemas import EXPORT_LINES_SCHEMA
from tallywick.sources.tables import VersionedTable
from tallywick.streaming.landing import StreamingJob

_COUNTERS = [f"{status}_lines" for status in LINE_STATUSES]
LINE_COUNTS_SCHEMA = ", ".join(
    ["file_name string", *[f"{name} bigint" for name in _COUNTERS]]
)


class LiveImport(StreamingJob):
    """Write typed rows and quarantined lines in the batch import's layout, and count lines per file."""

    inputs = (EXPORT_LINES_SCHEMA,)

    @property
    def target(self) -> str:
        """The output path that contains the accepted and quarantine tables."""
        return f"{self.folder}/lines"

    def _tally(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/tally", LINE_COUNTS_SCHEMA)

    def absorb(self, lines: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as a separate delivery and add the written lines to the counts."""

        def write_and_update_counts(line_counts: DataFrame) -> DataFrame:
            written_df = write_export_lines(
                lines, self.target, delivery=f"batch-{batch_id}"
            )
            combined_df = line_counts.unionByName(
                count_export_lines_by_status(written_df)
            )
            return combined_df.groupBy("file_name").agg(*sum_counters(_COUNTERS))

        self._tally().advance(batch_id, write_and_update_counts)

    def writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        return [self._on_each_batch(lines, self.absorb)]

    def table(self) -> DataFrame:
        return self._tally().read()
