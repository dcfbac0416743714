"""Daily KPIs and the morning report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators import kpis
from tallywick.periods import Period
from tallywick.plans.morning_report import read_morning_report, write_morning_report
from tallywick.queries.app_data import AppData
from tallywick.queries.calendar import LAST_WEEK, RUN_DATE
from tallywick.session import new_run_dir


def kpi_morning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the morning report: yesterday's digest and seven days of chart data."""
    output_dir = new_run_dir(spark, "morning-report")
    write_morning_report(
        spark, AppData(spark, data_dir).feed_path, output_dir, RUN_DATE
    )
    return read_morning_report(spark, output_dir, RUN_DATE)


def kpi_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's DAU, views, likes and CTR as one row, even if the day has no data."""
    yesterday = Period.days_before(RUN_DATE)
    feed = AppData(spark, data_dir).feed().filter(yesterday.covers())
    return kpis.get_kpis_for_day(kpis.compute_daily_kpis(feed), yesterday.end)


def kpi_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DAU, views, likes and CTR for the last seven days, ordered by date."""
    feed = AppData(spark, data_dir).feed().filter(LAST_WEEK.covers())
    return kpis.compute_daily_kpis(feed).orderBy("date")


def kpi_digest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed KPIs and digest text for every day."""
    return kpis.with_digest(kpis.compute_daily_kpis(AppData(spark, data_dir).feed()))


def kpi_last_week_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the last seven days' KPIs by gender, OS and age to trace changes to a segment."""
    return kpis.compute_kpis_by_segment(
        AppData(spark, data_dir).feed().filter(LAST_WEEK.covers())
    )


def app_kpis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute app-wide daily active users, new users, views, likes and messages."""
    return kpis.compute_app_kpis(*AppData(spark, data_dir).logs())


def feed_use_by_messaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed KPIs for users who send messages, only receive them, or do neither."""
    return kpis.compute_feed_kpis_by_messaging_status(*AppData(spark, data_dir).logs())
