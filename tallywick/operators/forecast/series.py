"""Daily time series construction and calendar regressors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.activity import drop_null_keys
from tallywick.operators.reshape import fill_gaps, union_all
from tallywick.periods import Period

UNUSUAL_DAY = "unusual_day"


def daily_series(feed: DataFrame, keys: Sequence[str], cutoff: date) -> DataFrame:
    """Count non-null ``actions`` per series and ``day`` before ``cutoff``.

    Gaps between a series' first and last day are filled with 0. Rows with a null key are dropped.
    """
    counts = (
        drop_null_keys(feed, [*keys, "event_date"])
        .filter(F.col("event_date") < cutoff)
        .groupBy(*keys, F.col("event_date").alias("day"))
        .agg(F.count("action").alias("actions"))
    )
    return fill_gaps(counts, keys, "day", "actions")


def with_period_flag(df: DataFrame, period: Period) -> DataFrame:
    """Add the ``unusual_day`` regressor: 1 during the given campaign period, else 0."""
    return df.withColumn(UNUSUAL_DAY, period.flag())


def with_calendar_flag(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the ``unusual_day`` regressor: 1 during any period of a manual calendar, else 0.

    Periods may overlap. Periods that have a null date or end before they start are ignored.
    """
    period_days = (
        periods.filter("start_day <= end_day")
        .select(F.explode(F.sequence("start_day", "end_day")).alias("day"))
        .distinct()
        .withColumn(UNUSUAL_DAY, F.lit(1).cast("bigint"))
    )
    flagged_df = df.join(period_days, "day", "left").fillna(0, UNUSUAL_DAY)
    return flagged_df.select(*df.columns, UNUSUAL_DAY)


def get_latest_days(
    series: DataFrame, keys: Sequence[str], n_days: int = 10
) -> DataFrame:
    """Return the last ``n_days`` of each series, ranked by ``recency`` (1 is the latest)."""
    recency = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("day")))
    return series.withColumn("recency", recency).filter(F.col("recency") <= n_days)


def split_at_cutoff(series: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (before ``cutoff``) and a test set (on or after it)."""
    return series.filter(F.col("day") < cutoff), series.filter(F.col("day") >= cutoff)


def explode_horizon(df: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into steps ``h`` = 1 to ``horizon``, with ``day`` = ``last_day`` + ``h``."""
    steps = F.sequence(F.lit(1), F.lit(horizon), F.lit(1))
    return df.withColumn("h", F.explode(steps)).withColumn(
        "day", F.date_add("last_day", "h")
    )


def make_future_frame(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int = 30,
    regressors: Sequence[str] = (),
) -> DataFrame:
    """Build future ``day`` and ``h`` rows for each series, with the given regressors set to 0."""
    last_days = (
        series.groupBy(*keys)
        .agg(F.max("day").alias("last_day"))
        .filter("last_day IS NOT NULL")
    )
    zero_regressors = [F.lit(0).cast("bigint").alias(name) for name in regressors]
    return explode_horizon(last_days, horizon).select(
        *keys, "day", "h", *zero_regressors
    )


def extend(series: DataFrame, keys: Sequence[str], horizon: int = 30) -> DataFrame:
    """Append ``horizon`` future days to each series, with null ``actions`` and no regressors."""
    return union_all([series, make_future_frame(series, keys, horizon).drop("h")])
