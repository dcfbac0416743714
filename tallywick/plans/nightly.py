"""The nightly pipeline: ingest newly arrived rows, then refresh the affected daily partitions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.metrics import ctr, sum_counters
from tallywick.operators.activity import daily_report
from tallywick.operators.audience import service_overlap, service_usage
from tallywick.operators.kpis import compute_daily_kpis
from tallywick.operators.reshape import conform_to_schema, union_all
from tallywick.operators.screening import validate_feed, validate_messages
from tallywick.plans.ingest import write_log_delivery
from tallywick.schemas import FEED_SCHEMA, MESSAGES_SCHEMA, REPORT
from tallywick.session import run_concurrently
from tallywick.sources.deliveries import (
    list_delivery_days,
    read_days,
    list_committed_deliveries,
)
from tallywick.sources.logs import read_feed, read_messages
from tallywick.sources.tables import replace_days

_LOG_SCHEMAS = {"feed": FEED_SCHEMA, "messages": MESSAGES_SCHEMA}


def refresh_nightly(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    loaded_after: datetime = datetime.min,
    loaded_through: datetime = datetime.max,
) -> list[date]:
    """Ingest the rows loaded within a time window, then refresh and return the affected days.

    Under ``target``, ``feed`` and ``messages`` are ingested logs. ``report``, ``kpis``, ``overlap``
    and ``actions`` are partitioned by day and always match a full recompute of the ingested rows.
    Only affected days are read and overwritten. Rerunning a window, e.g. after a failure, is safe,
    but a window that overlaps a different one is rejected because its rows would be double-counted.
    """
    delivery = _build_delivery_name(spark, target, loaded_after, loaded_through)
    after, through = (
        F.lit(str(t)).cast("timestamp_ntz") for t in (loaded_after, loaded_through)
    )
    in_load_window = (F.col("loaded_at") > after) & (F.col("loaded_at") <= through)
    validated_logs = {
        "feed": validate_feed(read_feed(spark, feed).filter(in_load_window)),
        "messages": validate_messages(
            read_messages(spark, messages).filter(in_load_window)
        ),
    }
    run_concurrently(
        lambda name, df: write_log_delivery(df, f"{target}/{name}", delivery),
        validated_logs,
    )

    days = sorted(
        {
            d
            for log in _LOG_SCHEMAS
            for d in list_delivery_days(spark, f"{target}/{log}", delivery)
        }
    )
    refreshed_tables = _build_nightly_tables(spark, target, days)
    run_concurrently(
        lambda name, df: replace_days(df, f"{target}/{name}", days), refreshed_tables
    )
    return days


def read_nightly_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the four nightly tables, keyed by name. Each is partitioned by ``event_date``."""
    return {
        name: spark.read.schema(empty_df.schema)
        .parquet(f"{target}/{name}")
        .select(*empty_df.columns)
        for name, empty_df in _build_nightly_tables(spark, target, []).items()
    }


def build_nightly_overview(spark: SparkSession, target: str) -> DataFrame:
    """Return the main metrics of all four tables per ``date``, each as its table defines it."""
    tables = read_nightly_tables(spark, target)
    is_os_dimension = F.col("dimension") == "os"
    report_counters = {"report_views": "views", "report_likes": "likes"}
    report_counters |= {name: name for name in ("messages_sent", "users_sent")}
    tables["report"] = tables["report"].select(
        "event_date",
        F.lit(1).alias("report_rows"),
        *[
            F.when(is_os_dimension, F.col(counter)).alias(name)
            for name, counter in report_counters.items()
        ],
    )
    kpi_columns = ["dau", "views", "likes"]
    other_columns = [
        "feed_only",
        "messenger_only",
        "both_services",
        "actions",
        "report_rows",
        *report_counters,
    ]
    return (
        union_all(tables.values())
        .groupBy(F.col("event_date").alias("date"))
        .agg(*sum_counters(kpi_columns + other_columns))
        .select("date", *kpi_columns, ctr().alias("ctr"), *other_columns)
    )


def _build_nightly_tables(
    spark: SparkSession, target: str, days: list[date]
) -> dict[str, DataFrame]:
    feed, messages = (
        read_days(spark, f"{target}/{log}", _LOG_SCHEMAS[log], days)
        for log in _LOG_SCHEMAS
    )
    overlap_df = service_overlap(service_usage(feed, messages))
    return {
        "report": conform_to_schema(daily_report(feed, messages), REPORT),
        "kpis": compute_daily_kpis(feed).withColumnRenamed("date", "event_date"),
        "overlap": overlap_df.withColumnRenamed("date", "event_date"),
        "actions": feed.groupBy("event_date").agg(F.count("action").alias("actions")),
    }


def _build_delivery_name(
    spark: SparkSession, target: str, after: datetime, through: datetime
) -> str:
    name = "_".join(bound.isoformat().replace(":", "") for bound in (after, through))
    committed = {
        other
        for log in _LOG_SCHEMAS
        for other in list_committed_deliveries(spark, f"{target}/{log}")
    }
    for other in committed - {name}:
        other_after, other_through = map(datetime.fromisoformat, other.split("_"))
        if max(after, other_after) < min(through, other_through):
            raise ValueError(
                f"delivery {name} overlaps delivery {other}, which is stored already"
            )
    return name
