"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Matches data files, hidden metadata files and partition directories.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|[._]|\w+=")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_name_suffixes(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names in ``folder`` that start with ``prefix``, minus the prefix.

    The list is empty if the directory does not exist.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_any_of(values: Iterable[object]) -> str:
    """Build a glob pattern that matches any of ``values``. The values are not escaped."""
    return "{" + ",".join(map(str, values)) + "}"


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is missing or contains only Spark's output for a single table.

    An overwrite deletes the entire directory, so this guards against a mistyped target path.
    """
    for name in list_name_suffixes(spark, folder):
        if not _TABLE_ENTRY_PATTERN.match(name):
            raise FileExistsError(
                f"{folder} holds {name}, so it is not a table to be replaced"
            )


def ensure_dir(spark: SparkSession, folder: str) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file whose name records that a step is complete."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")
