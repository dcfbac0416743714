"""Nightly incremental load and backfill of the daily report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.activity import daily_report
from tallywick.operators.reshape import conform_to_schema
from tallywick.periods import Period
from tallywick.schemas import PROFILE_COLUMNS, REPORT, validate_schema
from tallywick.sources import files
from tallywick.sources.catalog import register_partitioned_table
from tallywick.sources.logs import read_feed, read_messages
from tallywick.sources.tables import replace_days, list_partition_dates

# One marker file per completed load, named after its period. Spark readers skip "_" directories.
_LOADED_PERIODS_DIR = "_progress/loaded"
# One marker file listing the dimensions. Their order determines how messages are attributed.
_DIMENSIONS_DIR = "_progress/dimensions"


def resolve_report_dimensions(
    spark: SparkSession, target: str, wanted: Sequence[str] = ()
) -> tuple[str, ...]:
    """Return the report's dimensions; a new report uses ``wanted``, or else gender, OS and age.

    Jobs overwrite entire date partitions, so this raises an error if ``target`` contains a report
    with different dimensions or an unrelated table, such as a log.
    """
    recorded_dims = [
        tuple(n.split(","))
        for n in files.list_name_suffixes(spark, f"{target}/{_DIMENSIONS_DIR}")
    ]
    dimensions = tuple(wanted) or next(iter(recorded_dims), PROFILE_COLUMNS)
    if partition_dates := list_partition_dates(spark, target):
        latest_df = spark.read.option("basePath", target).parquet(
            f"{target}/event_date={partition_dates[-1]}"
        )
        validate_schema(latest_df.schema, REPORT, target)
        if not recorded_dims:
            table_dims = (
                read_report(spark, target).agg(F.collect_set("dimension")).first()[0]
            )
            recorded_dims = (
                []
                if set(table_dims) <= set(dimensions)
                else [tuple(sorted(table_dims))]
            )
    if recorded_dims and recorded_dims != [dimensions]:
        raise ValueError(
            f"{target} is a report by {recorded_dims[0]}, not by {dimensions}"
        )
    return dimensions


def ensure_report_table(
    spark: SparkSession,
    target: str,
    dimensions: Sequence[str],
    catalog_name: str | None = None,
) -> None:
    """Create the report table (Parquet, partitioned by ``event_date``) if it does not exist.

    The table is also registered in the catalog if ``catalog_name`` is given.
    """
    files.write_marker(spark, f"{target}/{_DIMENSIONS_DIR}/{','.join(dimensions)}")
    if catalog_name:
        register_partitioned_table(spark, catalog_name, target, REPORT)


def read_report(spark: SparkSession, target: str) -> DataFrame:
    """Read the report table with the columns of ``REPORT``."""
    return spark.read.schema(REPORT).parquet(target).select(*REPORT.names)


def load_days(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    period: Period,
    dimensions: Sequence[str] = (),
    catalog_name: str | None = None,
) -> None:
    """Compute the report for a period and overwrite its partitions, even if they are now empty.

    ``dimensions`` is only needed for a new table, where it defaults to gender, OS and age.
    """
    dimensions = resolve_report_dimensions(spark, target, dimensions)
    report = daily_report(
        read_feed(spark, feed).filter(period.covers()),
        read_messages(spark, messages).filter(period.covers()),
        dimensions,
    )
    ensure_report_table(spark, target, dimensions, catalog_name)
    replace_days(conform_to_schema(report, REPORT), target, period.days())
    if catalog_name:
        spark.catalog.recoverPartitions(catalog_name)
    files.write_marker(spark, f"{target}/{_LOADED_PERIODS_DIR}/{period}")


def load_yesterday(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    run_date: date,
    dimensions: Sequence[str] = (),
    catalog_name: str | None = None,
) -> None:
    """Run the nightly load, writing the day before ``run_date`` to the report table."""
    load_days(
        spark,
        feed,
        messages,
        target,
        Period.days_before(run_date),
        dimensions,
        catalog_name,
    )


def find_missing_periods(
    spark: SparkSession, target: str, period: Period, max_days: int
) -> list[Period]:
    """Return the days of ``period`` not yet loaded, as contiguous ranges of at most ``max_days``."""
    markers = files.list_name_suffixes(spark, f"{target}/{_LOADED_PERIODS_DIR}")
    loaded_days = {day for marker in markers for day in Period.parse(marker).days()}
    ranges: list[Period] = []
    for day in sorted(set(period.days()) - loaded_days):
        if (
            ranges
            and day - ranges[-1].end == timedelta(1)
            and (day - ranges[-1].start).days < max_days
        ):
            ranges[-1] = Period(ranges[-1].start, day)
        else:
            ranges.append(Period(day, day))
    return ranges


def catch_up(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    period: Period,
    days_per_step: int = 45,
    max_steps: int | None = None,
    dimensions: Sequence[str] = (),
) -> list[Period]:
    """Backfill the missing days of a period and return the periods loaded by this run.

    Each batch is one Spark job and is checkpointed on completion, so an interruption loses at most
    one batch and a restart skips completed ones. ``max_steps`` limits the batches per run. To
    reload days, use ``load_days``.
    """
    batches = find_missing_periods(spark, target, period, days_per_step)[:max_steps]
    for batch in batches:
        load_days(spark, feed, messages, target, batch, dimensions)
    return batches
