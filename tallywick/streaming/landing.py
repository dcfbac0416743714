"""Read log files from landing folders and run streaming jobs over them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallywick.schemas import validate_schema
from tallywick.sources import files
from tallywick.sources.logs import with_event_date

BatchHandler = Callable[[DataFrame, int], None]


def project_schema(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``folder``, adding ``event_date`` if the schema has ``time``.

    A stream reads a missing column as nulls, so the schema of existing files is validated first.
    """
    if any(
        not name.startswith(("_", "."))
        for name in files.list_name_suffixes(spark, folder)
    ):
        validate_schema(
            spark.read.parquet(folder, recursiveFileLookup=True).schema, schema, folder
        )
    rate_limits = (
        {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    )
    reader = spark.readStream.schema(schema).options(
        **rate_limits, recursiveFileLookup=True
    )
    stream_df = reader.parquet(folder)
    return with_event_date(stream_df) if "time" in schema.names else stream_df


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that stores its checkpoints, state and tables under ``folder``."""

    spark: SparkSession
    folder: str

    # The schema of each input stream, in the order of the arguments to ``writers``.
    inputs: ClassVar[tuple[StructType, ...]]

    @abstractmethod
    def writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers. Once started, they resume from their checkpoints."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def _on_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> DataStreamWriter:
        writer = stream_df.writeStream.foreachBatch(handler)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    def run(
        self,
        landings: Sequence[str],
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> None:
        """Process all available files in ``landings`` (one folder per input), then stop.

        If ``every`` is set, e.g. to ``10 minutes``, keep running with that trigger interval instead.
        """
        streams = [
            read_landing_stream(self.spark, folder, schema, max_files_per_batch)
            for folder, schema in zip(landings, self.inputs, strict=True)
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        _await_all(writer.trigger(**trigger) for writer in self.writers(*streams))


def _await_all(writers: Iterable[DataStreamWriter]) -> None:
    """Run queries concurrently until all terminate. If one fails, stop the others and raise."""
    queries = []
    try:
        queries.extend(writer.start() for writer in writers)
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
