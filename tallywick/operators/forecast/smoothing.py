"""Damped trend smoothing with known parameters, computed as a fold over each series in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.forecast.windows import build_full_series_windows
from tallywick.operators.reshape import fill_gaps, union_all

# Schema of a daily state table, excluding the leading series key columns.
STATE_COLUMNS = {
    "day": "date",
    "actions": "long",
    "trend_level": "double",
    "local_slope": "double",
}


def _state_struct(fitted: Column, level: Column, slope: Column) -> Column:
    fields = F.struct(fitted, level, slope)
    return fields.cast(
        "struct<fitted: double, trend_level: double, local_slope: double>"
    )


def _initial_state() -> Column:
    return _state_struct(F.lit(None), F.lit(None), F.lit(0))


@dataclass(frozen=True)
class SmoothingParams:
    """The damping factor and the level and slope smoothing rates, as constants or columns."""

    phi: float | Column = 0.8
    rho_l: float | Column = 0.5
    rho_b: float | Column = 0.5

    def advance(self, state: Column, value: Column) -> Column:
        """Advance the state by one day. A null value extrapolates the trend with zero error."""
        damped_slope = self.phi * state["local_slope"]
        fitted = state["trend_level"] + damped_slope
        error = F.coalesce(value - fitted, F.lit(0.0))
        level = F.coalesce(fitted + self.rho_l * error, value)
        return _state_struct(
            fitted, level, damped_slope + self.rho_b * self.rho_l * error
        )

    def final_state(self, values: Column | str) -> Column:
        """Fold an array of daily values into the final state."""
        return F.aggregate(values, _initial_state(), self.advance)

    def extrapolate(self, level: Column, slope: Column, h: Column) -> Column:
        """Return the level ``h`` days ahead: ``level + (phi + ... + phi^h) * slope``."""
        phi = F.lit(self.phi)
        return (
            level
            + F.coalesce(F.try_divide(phi * (1 - F.pow(phi, h)), 1 - phi), h) * slope
        )


def apply_smoothing(
    series: DataFrame,
    keys: Sequence[str],
    smoothing: SmoothingParams = SmoothingParams(),
    value_col: str = "actions",
    known: str | None = None,
) -> DataFrame:
    """Add each day's one-step ``fitted`` value, ``trend_level`` and ``local_slope``.

    ``fitted`` is null on the first day. Columns referenced by ``smoothing`` must be in ``keys``.
    ``known`` optionally names a column of precomputed states, which are reused where non-null.
    """
    daily_cols = [
        "day",
        *[name for name in series.columns if name not in (*keys, "day")],
    ]

    def append_state(states: Column, day: Column) -> Column:
        next_state = smoothing.advance(F.element_at(states, -1), day[value_col])
        return F.concat(
            states, F.array(F.coalesce(day[known], next_state) if known else next_state)
        )

    states = F.aggregate("days", F.array(_initial_state()), append_state)
    return (
        series.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*daily_cols))).alias("days"))
        .withColumn("states", F.slice(states, 2, F.size("days")))
        .select(*keys, F.inline(F.arrays_zip("days", "states")))
        .select(*keys, "days.*", "states.*")
    )


def compute_final_states(
    series: DataFrame,
    keys: Sequence[str],
    smoothing: SmoothingParams = SmoothingParams(),
) -> DataFrame:
    """Return one row per series with ``last_day``, ``n_days`` and the final level and slope."""
    windows = build_full_series_windows(series, keys).withColumn(
        "n_days", F.size("train_values")
    )
    return windows.withColumn("state", smoothing.final_state("train_values")).select(
        *keys, "last_day", "n_days", "state.trend_level", "state.local_slope"
    )


def get_latest_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' latest stored daily state, in the schema of ``compute_final_states``."""
    latest_cols = [
        F.max_by(name, "day").alias(name) for name in ("trend_level", "local_slope")
    ]
    n_days = F.count("*").cast("int").alias("n_days")
    return (
        states.groupBy(*keys)
        .agg(F.max("day").alias("last_day"), n_days, *latest_cols)
        .dropna()
    )


def upsert_states(
    states: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    smoothing: SmoothingParams = SmoothingParams(),
) -> DataFrame:
    """Upsert new or corrected daily ``actions`` into a daily state table.

    Each series is recomputed from its earliest upserted day, starting from the previous day's
    stored state. Gaps between days are filled with 0. The operation is idempotent.
    """
    combined_df = union_all(
        [states, counts.select(*keys, "day", F.col("actions").alias("recounted"))]
    )
    merged_df = combined_df.groupBy(*keys, "day").agg(
        F.coalesce(F.max("recounted"), F.max("actions")).alias("actions"),
        *[
            F.max(name).alias(name)
            for name in ("recounted", "trend_level", "local_slope")
        ],
    )
    # A gap-filled day inherits its other columns from the recounted day that follows it.
    is_unchanged = (
        F.count("recounted").over(Window.partitionBy(*keys).orderBy("day")) == 0
    )
    stored_state = F.when(
        is_unchanged,
        _state_struct(F.lit(None), F.col("trend_level"), F.col("local_slope")),
    )
    filled_df = fill_gaps(merged_df, keys, "day", "actions")
    series = filled_df.select(*keys, "day", "actions", stored_state.alias("stored"))
    return apply_smoothing(series, keys, smoothing, known="stored").select(
        *keys, *STATE_COLUMNS
    )
