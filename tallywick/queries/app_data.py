"""Locate the app's tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.sources.logs import read_feed, read_messages


class AppData:
    """Paths to the app's tables (Parquet files or directories) and readers for the logs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.feed_path = f"{folder}/feed_actions.parquet"
        self.messages_path = f"{folder}/message_actions.parquet"
        self.export_lines_path = f"{folder}/feed_export_lines.parquet"
        self.experiments_path = f"{folder}/experiments.parquet"
        self.unusual_periods_path = f"{folder}/unusual_periods.parquet"
        self.load_runs_path = f"{folder}/load_runs.parquet"
        self.log_paths = (self.feed_path, self.messages_path)

    def feed(self) -> DataFrame:
        """Read the feed log and validate its schema."""
        return read_feed(self._spark, self.feed_path)

    def messages(self) -> DataFrame:
        """Read the message log and validate its schema."""
        return read_messages(self._spark, self.messages_path)

    def logs(self) -> tuple[DataFrame, DataFrame]:
        """Read the feed log and the message log."""
        return self.feed(), self.messages()
