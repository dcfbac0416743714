"""Queries for log ingestion, TSV import and export, and templated SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators import screening
from tallywick.plans import ingest
from tallywick.queries.app_data import AppData
from tallywick.queries.calendar import EXPERIMENT_WEEK
from tallywick.schemas import EXPORT_LINES_SCHEMA, EXPORTED_ACTION_SCHEMA
from tallywick.session import new_run_dir
from tallywick.sources.catalog import run_sql, temporary_database
from tallywick.sources.logs import read_with_schema_check

GROUP_TOTALS_TEMPLATE = """
SELECT exp_group, count(*) AS users, sum(likes) AS likes, sum(views) AS views,
       avg(try_divide(likes, views)) AS mean_ctr
FROM (SELECT exp_group, user_id,
             count_if(action = 'like') AS likes, count_if(action = 'view') AS views
      FROM {db}.feed_actions
      WHERE event_date BETWEEN :first_day AND :last_day
        AND exp_group IS NOT NULL AND user_id IS NOT NULL
      GROUP BY exp_group, user_id)
GROUP BY exp_group
"""


def feed_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed log, partition it by date, and count accepted and quarantined rows."""
    return ingest.ingest_feed(
        spark, AppData(spark, data_dir).feed_path, new_run_dir(spark, "feed")
    )


def message_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the message log, partition it by date, and count accepted and quarantined rows."""
    output_dir = new_run_dir(spark, "messages")
    return ingest.ingest_messages(
        spark, AppData(spark, data_dir).messages_path, output_dir
    )


def feed_tsv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import TSV exports and return each non-header line's status and, if valid, typed fields."""
    lines_path = AppData(spark, data_dir).export_lines_path
    output_dir = new_run_dir(spark, "exports")
    imported_lines = ingest.import_exports(spark, lines_path, output_dir).filter(
        F.col("status") != screening.HEADER
    )
    return imported_lines.select("line_id", "status", *EXPORTED_ACTION_SCHEMA.names)


def feed_tsv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each export file to detect schema drift."""
    lines = read_with_schema_check(
        spark, AppData(spark, data_dir).export_lines_path, EXPORT_LINES_SCHEMA
    )
    return screening.infer_export_types(lines)


def feed_user_day_tsv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export likes and views per user, day and profile to TSV and read them back."""
    output_dir = new_run_dir(spark, "user-days")
    return ingest.extract_user_days(
        spark, AppData(spark, data_dir).feed_path, output_dir
    )


def templated_sql_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-group totals for the experiment week using a parameterized SQL template."""
    sql_params = {"first_day": EXPERIMENT_WEEK.start, "last_day": EXPERIMENT_WEEK.end}
    with temporary_database(
        spark, {"feed_actions": AppData(spark, data_dir).feed()}
    ) as database:
        return run_sql(spark, GROUP_TOTALS_TEMPLATE, database, sql_params)
