"""Read a subset of an ingested log: specific days, or the deliveries a job has not processed.

An ingest target is partitioned as ``zone=*/event_date=*/delivery=*``. Every completed write of a
delivery also adds a commit marker there, so a corrected delivery is treated as new again.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywick.sources import files
from tallywick.sources.logs import CATALOG_PREFIX
from tallywick.sources.tables import read_partitions

_COMMIT_MARKERS_DIR = "_receipts"


def write_commit_marker(spark: SparkSession, target: str, delivery: str) -> None:
    """Record that a delivery has been fully written."""
    files.write_marker(
        spark, f"{target}/{_COMMIT_MARKERS_DIR}/{delivery}@{uuid.uuid4().hex}"
    )


def list_committed_deliveries(spark: SparkSession, target: str) -> set[str]:
    """Return the names of committed deliveries, or an empty set if the log was not ingested."""
    return _parse_delivery_names(_list_commit_markers(spark, target))


def list_delivery_days(spark: SparkSession, target: str, delivery: str) -> set[date]:
    """Return the dates on which a delivery has rows, or had rows before it was corrected."""
    partition_dirs = _folders(spark, target, "[0-9]*", delivery)
    return {
        date.fromisoformat(path.split("/")[-2].partition("=")[2])
        for path in partition_dirs
    }


def read_days(
    spark: SparkSession, target: str, schema: StructType, days: Collection[date]
) -> DataFrame:
    """Read all rows for ``days`` from both zones, without listing the files of other days."""
    return _read(
        spark, target, schema, _folders(spark, target, files.glob_any_of(days), "*")
    )


class DeliveryBookmark:
    """Tracks which deliveries of the log at ``source`` a job has processed, in ``folder``."""

    def __init__(self, spark: SparkSession, source: str, folder: str) -> None:
        self._spark = spark
        self._source = source
        self._folder = folder
        markers = _list_commit_markers(spark, source)
        self._unseen = markers - set(files.list_name_suffixes(spark, folder))
        self.is_ingested = bool(markers)

    def unseen_rows(self, schema: StructType) -> DataFrame:
        """Read the deliveries committed since the bookmark was last advanced."""
        partition_dirs = _folders(
            self._spark,
            self._source,
            "*",
            files.glob_any_of(_parse_delivery_names(self._unseen)),
        )
        return _read(self._spark, self._source, schema, partition_dirs)

    def move(self) -> None:
        """Advance the bookmark by marking the pending deliveries as processed."""
        for marker in self._unseen:
            files.write_marker(self._spark, f"{self._folder}/{marker}")


def _list_commit_markers(spark: SparkSession, source: str) -> set[str]:
    if source.startswith(CATALOG_PREFIX):
        return set()
    return {
        path.rpartition("/")[2]
        for path in files.find(spark, f"{source}/{_COMMIT_MARKERS_DIR}/*")
    }


def _parse_delivery_names(markers: set[str]) -> set[str]:
    return {marker.partition("@")[0] for marker in markers}


def _folders(
    spark: SparkSession, target: str, date_glob: str, delivery_glob: str
) -> list[str]:
    return files.find(
        spark, f"{target}/zone=*/event_date={date_glob}/delivery={delivery_glob}"
    )


def _read(
    spark: SparkSession, target: str, schema: StructType, partition_dirs: list[str]
) -> DataFrame:
    read_schema = StructType([*schema]).add("event_date", "date")
    return read_partitions(spark, target, read_schema, partition_dirs).select(
        *read_schema.names
    )
