"""The morning report: yesterday's feed KPIs as text, and the last seven days as chart series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators import kpis
from tallywick.periods import Period
from tallywick.session import materialize
from tallywick.sources.logs import read_feed
from tallywick.sources.tables import replace_table

CHART_SCHEMA = "date date, metric string, metric_value double"


def write_morning_report(
    spark: SparkSession,
    feed: str,
    output: str,
    run_date: date,
    days: int = 7,
    template: str = kpis.DIGEST_TEMPLATE,
) -> None:
    """Write the ``digest`` text file and the ``chart`` table to ``<output>/<run date>``.

    A chat bot or mailer can send both as they are. A retry overwrites the run date's report.
    """
    period = Period.days_before(run_date, days)
    daily_kpis_df = materialize(
        kpis.compute_daily_kpis(read_feed(spark, feed).filter(period.covers()))
    )
    digest_df = kpis.with_digest(
        kpis.get_kpis_for_day(daily_kpis_df, period.end), template
    )
    digest_df.select("message").write.mode("overwrite").text(
        f"{output}/{run_date}/digest"
    )
    replace_table(kpis.build_chart_series(daily_kpis_df), f"{output}/{run_date}/chart")


def read_morning_report(spark: SparkSession, output: str, run_date: date) -> DataFrame:
    """Read a report's chart rows, plus a row with metric ``digest`` that holds its ``message``."""
    digest_df = spark.read.text(f"{output}/{run_date}/digest", wholetext=True).select(
        F.lit(Period.days_before(run_date).end).alias("date"),
        F.lit("digest").alias("metric"),
        F.rtrim("value", F.lit("\n")).alias("message"),
    )
    chart_df = spark.read.schema(CHART_SCHEMA).parquet(f"{output}/{run_date}/chart")
    return chart_df.unionByName(digest_df, allowMissingColumns=True)
