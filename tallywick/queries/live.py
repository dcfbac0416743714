"""Queries that replay stored logs through streaming jobs, with restarts, and return the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.queries.app_data import AppData
from tallywick.queries.calendar import EXPERIMENT_WEEK
from tallywick.schemas import EXPORT_LINES_SCHEMA
from tallywick.session import new_run_dir
from tallywick.sources.logs import read_with_schema_check
from tallywick.streaming.arrivals import LiveArrivals
from tallywick.streaming.counters import ExperimentMonitor, LiveSeries
from tallywick.streaming.day_tables import (
    LiveKpis,
    LiveMessageDays,
    LiveReport,
    LiveServiceOverlap,
)
from tallywick.streaming.imports import LiveImport
from tallywick.streaming.replay import replay


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily feed KPIs as actions arrive."""
    job = LiveKpis(spark, new_run_dir(spark, "live-kpis"))
    return replay(job, [AppData(spark, data_dir).feed()])


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the report by gender, OS and age from the feed and message logs."""
    job = LiveReport(spark, new_run_dir(spark, "live-report"))
    return replay(job, AppData(spark, data_dir).logs())


def stream_message_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's daily message and distinct contact counts."""
    job = LiveMessageDays(spark, new_run_dir(spark, "live-messages"))
    return replay(job, [AppData(spark, data_dir).messages()])


def stream_experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and publish the experiment's t-test on per-user CTR after each micro-batch."""
    job = ExperimentMonitor(
        spark, new_run_dir(spark, "live-experiment"), EXPERIMENT_WEEK
    )
    return replay(job, [AppData(spark, data_dir).feed()])


def stream_service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily counts of users of the feed, the messenger and both."""
    job = LiveServiceOverlap(spark, new_run_dir(spark, "live-overlap"))
    return replay(job, AppData(spark, data_dir).logs())


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per day and traffic source, correcting for late-arriving earlier actions."""
    job = LiveArrivals(spark, new_run_dir(spark, "live-arrivals"))
    return replay(job, [AppData(spark, data_dir).feed()])


def stream_tsv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import export lines as they arrive and count them by file and status."""
    lines = read_with_schema_check(
        spark, AppData(spark, data_dir).export_lines_path, EXPORT_LINES_SCHEMA
    )
    job = LiveImport(spark, new_run_dir(spark, "live-import"))
    return replay(job, [lines], arrival="line_id")


def stream_series_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late actions per city and day, relative to the 01:00 load cutoff."""
    job = LiveSeries(spark, new_run_dir(spark, "live-series"))
    return replay(job, [AppData(spark, data_dir).feed()])
