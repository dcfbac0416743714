"""Launch streaming jobs by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywick.periods import Period
from tallywick.streaming.arrivals import LiveArrivals
from tallywick.streaming.counters import ExperimentMonitor, LiveSeries
from tallywick.streaming.day_tables import (
    LiveKpis,
    LiveMessageDays,
    LiveReport,
    LiveServiceOverlap,
)
from tallywick.streaming.imports import LiveImport

STREAMING_JOBS = {
    "kpis": LiveKpis,
    "report": LiveReport,
    "messages": LiveMessageDays,
    "overlap": LiveServiceOverlap,
    "arrivals": LiveArrivals,
    "series": LiveSeries,
    "import": LiveImport,
    "experiment": ExperimentMonitor,
}


def run_live_job(
    spark: SparkSession,
    job: str,
    folder: str,
    landings: Sequence[str],
    every: str | None = None,
    max_files_per_batch: int | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Run a streaming job over the landing folders and return its result table.

    The jobs are kpis, report, messages, overlap, arrivals, series, import and experiment. Report
    and overlap take the feed folder followed by the messages folder; experiment requires ``period``.
    Without ``every``, the job stops after processing all available files.
    """
    if job not in STREAMING_JOBS:
        raise ValueError(
            f"there is no live job {job}; choose from {', '.join(STREAMING_JOBS)}"
        )
    job_kwargs = {"period": period} if period else {}
    streaming_job = STREAMING_JOBS[job](spark, folder, **job_kwargs)
    streaming_job.run(landings, every, max_files_per_batch)
    return streaming_job.table()
