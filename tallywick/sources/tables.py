"""Idempotent Parquet table writes: a retried job produces the same rows as a single run.

Each table expects one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywick.session import run_concurrently, repartition_across_cores
from tallywick.sources import files

_OUTDATED_MARKER = "_outdated"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def _overwrite(
    rows: DataFrame, path: str, partition_columns: Sequence[str], overwrite_mode: str
) -> None:
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_columns).parquet(path)


def rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by ``event_date``, so a small day writes one file and a large day is split."""
    return rows.hint("rebalance", "event_date")


def replace_table(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite the entire table at ``path`` with ``rows``."""
    files.check_safe_to_overwrite(rows.sparkSession, path)
    _overwrite(rows, path, partition_columns, "static")


def overwrite_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(rows, path, partition_columns, "dynamic")


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back for use in downstream steps."""
    replace_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_read_back_all(
    tables: Mapping[str, DataFrame], base_dir: str
) -> dict[str, DataFrame]:
    """Run ``write_and_read_back`` concurrently for independent tables, at ``base_dir/<name>``."""
    return run_concurrently(
        lambda name, rows: write_and_read_back(rows, f"{base_dir}/{name}"), tables
    )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, partition_dirs: Sequence[str]
) -> DataFrame:
    """Read the given partitions of the table at ``path`` without listing files in the others."""
    if not partition_dirs:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_dirs)


def list_partition_dates(spark: SparkSession, path: str) -> list[date]:
    """Return the dates that have an ``event_date`` partition directory under ``path``."""
    return [
        date.fromisoformat(day)
        for day in files.list_name_suffixes(spark, path, "event_date=")
    ]


def overwrite_matching_partitions(
    rows: DataFrame, path: str, partition_globs: Mapping[str, str]
) -> list[str]:
    """Overwrite all matching partitions with ``rows`` and return their directories.

    ``partition_globs`` maps each partition column to a glob pattern. Dynamic overwrite skips
    partitions with no new rows, so existing directories are marked as outdated first, and any that
    still have the marker afterwards are overwritten with empty data. Data files are never listed.
    """
    spark = rows.sparkSession
    pattern = "/".join(
        [
            path,
            *[
                f"{column}={value_glob}"
                for column, value_glob in partition_globs.items()
            ],
        ]
    )
    for partition_dir in files.find(spark, pattern):
        files.write_marker(spark, f"{partition_dir}/{_OUTDATED_MARKER}")
    overwrite_partitions(rows, path, *partition_globs)
    for marker in files.find(spark, f"{pattern}/{_OUTDATED_MARKER}"):
        replace_table(
            create_empty_df(spark, rows.schema).drop(*partition_globs),
            marker.rpartition("/")[0],
        )
    return files.find(spark, pattern)


def replace_days(rows: DataFrame, path: str, days: Iterable[date]) -> None:
    """Overwrite the ``days`` partitions of a summary table with ``rows``, one file per day."""
    overwrite_matching_partitions(
        repartition_across_cores(rows, "event_date"),
        path,
        {"event_date": files.glob_any_of(days)},
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table that is updated from its current contents, exactly once per version.

    Storage is double-buffered across two directories. An update reads one, overwrites the other
    and commits by writing a version marker, so a job that fails midway leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def _current(self) -> tuple[int | None, str | None]:
        committed_versions = [
            (int(version), side)
            for side in ("a", "b")
            for version in files.list_name_suffixes(
                self.spark, f"{self.path}/{side}", "_version_"
            )
        ]
        return max(committed_versions, default=(None, None))

    def _read_side(self, side: str | None) -> DataFrame:
        if side is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{side}")

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if the table does not exist yet."""
        return self._current()[0]

    def read(self) -> DataFrame:
        """Return the current snapshot. It stays readable until the update after next starts."""
        return self._read_side(self._current()[1])

    def advance(self, version: int, update: Callable[[DataFrame], DataFrame]) -> bool:
        """Commit ``update(current rows)`` as ``version``; return ``False`` if already reached."""
        current_version, side = self._current()
        if current_version is not None and version <= current_version:
            return False
        target_dir = f"{self.path}/{'b' if side == 'a' else 'a'}"
        replace_table(update(self._read_side(side)), target_dir)
        files.write_marker(self.spark, f"{target_dir}/_version_{version}")
        return True

    def replace(self, rows: DataFrame) -> None:
        """Commit ``rows``, which may be derived from the current snapshot, as the next version."""
        self.advance((self.version() or 0) + 1, lambda _: rows)


@dataclass(frozen=True)
class IncrementalTable:
    """A large table built from consecutively numbered increments, each applied exactly once.

    ``combine`` merges all rows of a key into one. Increments are written separately, with tiered
    compaction: every eighth is merged with the previous seven, every 64th also with the previous
    seven compacted directories, and so on. Each row is therefore rewritten only a few times, and
    a read scans at most seven directories per tier. Files are sorted by ``order``, so filters on
    those columns skip most row groups.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()

    def _folders(self, count: int) -> list[str]:
        """Return the directories that hold the first ``count`` increments.

        Each octal digit of ``count`` gives the number of directories in one tier.
        """
        digits = enumerate(map(int, reversed(f"{count:o}")))
        return [
            f"{self.path}/{tier}-{slot}"
            for tier, digit in digits
            for slot in range(digit)
        ]

    def _read(self, dirs: Iterable[str]) -> DataFrame:
        # A table may start at any increment, so the directories of earlier ones may be missing.
        existing_dirs = {
            f"{self.path}/{name}"
            for name in files.list_name_suffixes(self.spark, self.path)
        }
        if dirs_to_read := sorted(existing_dirs.intersection(dirs)):
            return self.spark.read.schema(self.schema).parquet(*dirs_to_read)
        return create_empty_df(self.spark, self.schema)

    def _count(self) -> int:
        markers = files.find(self.spark, f"{self.path}/*/_through_*")
        return max(
            (int(marker.rpartition("_")[2]) + 1 for marker in markers), default=0
        )

    def increments(self) -> DataFrame:
        """Return the stored rows without applying ``combine``. A key may have several rows."""
        return self._read(self._folders(self._count()))

    def read(self) -> DataFrame:
        """Return the current rows, merged to one per key."""
        return self.combine(self.increments())

    def add(self, increment_id: int, rows: DataFrame) -> bool:
        """Add an increment unless already applied. Raise if it leaves a gap in the sequence."""
        next_id = self._count()
        if increment_id < next_id:
            return False
        if 0 < next_id < increment_id:
            raise ValueError(
                f"delivery {next_id} has to be merged before delivery {increment_id}"
            )
        old_dirs = set(self._folders(increment_id))
        new_dirs = set(self._folders(increment_id + 1))
        (target_dir,), to_compact_df = new_dirs - old_dirs, self._read(
            old_dirs - new_dirs
        )
        rows = rows.select(*to_compact_df.columns)
        if old_dirs - new_dirs:
            rows = self.combine(to_compact_df.union(rows))
        rows = rows.hint("rebalance")
        replace_table(
            rows.sortWithinPartitions(*self.order) if self.order else rows, target_dir
        )
        files.write_marker(self.spark, f"{target_dir}/_through_{increment_id}")
        return True
