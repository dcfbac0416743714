"""Aggregate feed events into experiment units (one row per arm and user)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.functions.metrics import action_counts, ctr, pooled_ctr, sum_counters
from tallywick.operators.activity import drop_null_keys
from tallywick.operators.joins import join_group_summary, join_lookup
from tallywick.operators.reshape import (
    SLICE_COLUMNS,
    create_literal_df,
    union_all,
    unpivot_dimensions,
)
from tallywick.periods import Period
from tallywick.schemas import PROFILE_COLUMNS

UNIT_KEY = ("exp_group", "user_id")


@dataclass(frozen=True)
class Arms:
    """The ``exp_group`` values of the control and treatment arms."""

    control: int = 1
    treatment: int = 2

    def roles(self) -> dict[str, Column]:
        """Map ``control`` and ``treatment`` to a predicate matching that arm's rows."""
        exp_group = F.col("exp_group")
        return {
            "control": exp_group == self.control,
            "treatment": exp_group == self.treatment,
        }

    def either(self) -> Column:
        """Return a predicate matching rows in either arm."""
        return F.col("exp_group").isin(self.control, self.treatment)


def filter_exposures(feed_df: DataFrame, period: Period, arms: Arms) -> DataFrame:
    """Filter the feed to events in the given period and arms, dropping null unit keys."""
    return drop_null_keys(feed_df, UNIT_KEY).filter(period.covers() & arms.either())


def _aggregate_units(events_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    # Aggregate likes before views, as in the CTR expression, so that query plans using both the
    # counts and the ratio share one scan.
    views, likes = action_counts()
    return (
        events_df.groupBy(*keys, *UNIT_KEY).agg(likes, views).withColumn("ctr", ctr())
    )


def user_ctr(feed_df: DataFrame, period: Period, arms: Arms = Arms()) -> DataFrame:
    """Compute likes, views and CTR per unit. A user seen in both arms gets one row in each."""
    return _aggregate_units(filter_exposures(feed_df, period, arms))


def arm_summary(units_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarise each arm's user count, overlap with the other arm, and pooled and mean CTR."""
    return (
        units_df.withColumn(
            "in_both", F.count("*").over(Window.partitionBy(*keys, "user_id")) > 1
        )
        .groupBy(*keys, "exp_group")
        .agg(
            F.count("*").alias("users"),
            F.count("ctr").alias("users_with_ctr"),
            F.count_if("in_both").alias("users_in_both_arms"),
            *sum_counters(["likes", "views"]),
            pooled_ctr().alias("global_ctr"),
            F.avg("ctr").alias("mean_ctr"),
        )
    )


def smoothed_ctr(
    units_df: DataFrame, arms: Arms = Arms(), alpha: float = 5, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``smoothed_ctr``: CTR shrunk toward the arm's ``global_ctr`` by ``alpha`` pseudo-views."""
    units_df = units_df.filter(arms.either())
    arm_ctr_df = units_df.groupBy(*keys, "exp_group").agg(
        pooled_ctr().alias("global_ctr")
    )
    smoothed_ctr = F.try_divide(
        F.col("likes") + alpha * F.col("global_ctr"), F.col("views") + alpha
    )
    # Without keys there are only two rows, so broadcast them. With keys, let adaptive query
    # execution choose the join strategy from the runtime size.
    joined_df = join_group_summary(
        units_df, arm_ctr_df if keys else F.broadcast(arm_ctr_df), [*keys, "exp_group"]
    )
    return joined_df.withColumn("smoothed_ctr", smoothed_ctr)


def units_by_segment(
    feed_df: DataFrame,
    period: Period,
    arms: Arms = Arms(),
    dimensions: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Aggregate units per ``dimension`` and ``dimension_value``, using only that segment's events."""
    events_df = unpivot_dimensions(
        filter_exposures(feed_df, period, arms), dimensions, keep=[*UNIT_KEY, "action"]
    )
    return _aggregate_units(events_df, SLICE_COLUMNS)


def units_by_tenure(
    feed_df: DataFrame, period: Period, arms: Arms = Arms()
) -> DataFrame:
    """Return units with ``tenure``: ``old`` if the user was seen before the period, else ``new``."""
    existing_users_df = (
        feed_df.filter(F.col("event_date") < period.start)
        .select("user_id", F.lit("old").alias("tenure"))
        .distinct()
    )
    return (
        user_ctr(feed_df, period, arms)
        .join(existing_users_df, "user_id", "left")
        .fillna({"tenure": "new"})
    )


def cumulative_units_by_day(
    feed_df: DataFrame, period: Period, arms: Arms = Arms()
) -> DataFrame:
    """Compute cumulative unit metrics as of the end of each ``through_day`` in the period.

    Each day also gets a placeholder row with a null unit key, so that significance tests still
    report days with no data.
    """
    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("event_date")
    valid_to = F.coalesce(F.lead("event_date").over(unit_window) - 1, F.lit(period.end))
    cumulative_df = _aggregate_units(
        filter_exposures(feed_df, period, arms), ["event_date"]
    ).select(
        *UNIT_KEY,
        F.sum("likes").over(unit_window).alias("likes"),
        F.sum("views").over(unit_window).alias("views"),
        F.sequence("event_date", valid_to).alias("days"),
    )
    all_days = F.sequence(F.lit(period.start), F.lit(period.end)).alias("days")
    return union_all(
        [cumulative_df, create_literal_df(feed_df.sparkSession, all_days)]
    ).select(
        F.explode("days").alias("through_day"),
        *UNIT_KEY,
        "likes",
        "views",
        ctr().alias("ctr"),
    )


def units_by_experiment(feed_df: DataFrame, experiments_df: DataFrame) -> DataFrame:
    """Aggregate units for every registered experiment, remapping groups to the default ``Arms``.

    An event counts toward every experiment that matches its group and date. Each experiment also
    gets a placeholder row with a null unit key, so that significance tests still report experiments
    with no data.
    """
    arms = Arms()
    registry_df = experiments_df.selectExpr(
        "experiment_id",
        "start_day",
        "coalesce(end_day, DATE '9999-01-01') AS end_day",
        f"stack(2, control_group, {arms.control}, treatment_group, {arms.treatment})"
        " AS (exp_group, arm)",
    )
    # Collect the overall date range and filter on literals to enable partition pruning.
    first_day, last_day = registry_df.agg(F.min("start_day"), F.max("end_day")).first()
    in_range_df = drop_null_keys(feed_df, UNIT_KEY).filter(
        F.col("event_date").between(first_day, last_day)
    )
    events_df = (
        join_lookup(
            in_range_df, registry_df, on=["exp_group"], salt_by=["user_id", "time"]
        )
        .filter("event_date BETWEEN start_day AND end_day")
        .withColumn("exp_group", F.col("arm"))
    )
    return union_all(
        [
            _aggregate_units(events_df, ["experiment_id"]),
            experiments_df.select("experiment_id"),
        ]
    )
