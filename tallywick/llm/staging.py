"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallywick.session import materialize, new_run_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that it is computed only once, and release its shuffle files."""
    with _shuffle_cleanup_scope(frame) as scoped_df:
        return materialize(scoped_df)


def materialize_as_parquet(
    frame: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as a new Parquet table and read it back.

    Unlike a checkpoint, a table supports partial reads and gives the optimizer an accurate size.
    """
    spark = frame.sparkSession
    output_dir = new_run_dir(spark, name)
    with _shuffle_cleanup_scope(frame) as scoped_df:
        scoped_df.write.partitionBy(*partition_by).parquet(output_dir)
    return spark.read.schema(frame.schema).parquet(output_dir)


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on a join key that may be skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. An aggregation in between would prevent that, so the aggregate is materialized first.
    """
    return df.join(materialize_as_parquet(aggregate_df, "summary"), key, how)


@contextmanager
def _shuffle_cleanup_scope(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy of ``frame`` whose shuffle files Spark releases as soon as it is computed.

    Otherwise the files remain until the next garbage collection, and a multi-step job needs disk
    space for all of its steps at once.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield frame.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
