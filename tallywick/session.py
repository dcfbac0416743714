"""Spark session setup and the shared directory for intermediate job results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_TASKS_PER_CORE = 4

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketch aggregates have a few thousand groups per task, so the default of 128 would trigger
    # the fallback to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming jobs keep state per user and day, which would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Multi-step jobs repeat their query plans. These settings let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallywick", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. The tuning does not affect results."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallywick-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory for the output of one run."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` into a reliable checkpoint that survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def repartition_across_cores(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Hash-partition small, compute-heavy data across all cores (``spark.default.parallelism``).

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce the data into
    one task. Each core gets several tasks where ``spark.sql.shuffle.partitions`` allows, which
    limits the impact of a failed task or a straggler.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_partitions = max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(min(max_partitions, MAX_TASKS_PER_CORE * num_cores), *columns)


def run_concurrently(
    job: Callable[[str, DataFrame], Result], tables: Mapping[str, DataFrame]
) -> dict[str, Result]:
    """Run ``job(name, df)`` for each independent table as concurrent Spark jobs."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(df.sparkSession)(job), name, df)
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}
