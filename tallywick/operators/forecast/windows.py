"""Training windows and backtest splits for model fitting.

A *window* is a single row holding ``last_day``, ``train_values`` in date order and one array per
regressor in ``train_regressors``. This lets Spark distribute individual windows across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# A split's last training value, and the count and sum of squares of its day-to-day changes.
BENCHMARK_COLUMNS = ("last_value", "train_changes", "train_squared_change")


@dataclass(frozen=True)
class SplitPlan:
    """Train/test split settings for a backtest.

    The first training window has ``min_train`` days and each subsequent one ends ``step`` days
    later. Each is followed by ``horizon`` test days. Windows expand from the start of the series,
    or have a fixed length if ``rolling`` is set.
    """

    min_train: int = 14
    step: int = 1
    horizon: int = 30
    rolling: bool = False

    def __post_init__(self) -> None:
        if self.min_train < 2 or self.step < 1 or self.horizon < 1:
            raise ValueError(
                f"{self} needs two training days and a positive step and horizon"
            )

    @classmethod
    def parse(cls, text: str) -> SplitPlan:
        """Read ``14,1,30`` or ``7,7,30,rolling``."""
        min_train, step, horizon = map(int, text.removesuffix(",rolling").split(","))
        return cls(min_train, step, horizon, rolling=text.endswith(",rolling"))


def _to_matrix(rows: Sequence[Column]) -> Column:
    return F.array(*rows).cast("array<array<double>>")


def build_full_series_windows(
    series: DataFrame,
    keys: Sequence[str],
    regressors: Sequence[str] = (),
    min_days: int = 1,
) -> DataFrame:
    """Collect each series with at least ``min_days`` days into a single window."""
    sorted_days = F.sort_array(F.collect_list(F.struct("day", "actions", *regressors)))
    windows = series.groupBy(*keys).agg(
        F.max("day").alias("last_day"),
        sorted_days["actions"].alias("train_values"),
        _to_matrix([sorted_days[name] for name in regressors]).alias(
            "train_regressors"
        ),
    )
    return windows.filter(F.size("train_values") >= min_days)


def build_split_windows(
    series: DataFrame,
    keys: Sequence[str],
    plan: SplitPlan,
    regressors: Sequence[str] = (),
) -> DataFrame:
    """Build one window per series and ``split_no``, with ``test_values`` and ``test_regressors``.

    Only splits with a complete test period are returned, so a short series has none. Each split
    also has its train and test action totals, and the ``BENCHMARK_COLUMNS`` used for scoring.
    """
    series_window = Window.partitionBy(*keys).orderBy("day")

    def build_trailing_frame(n_days: int) -> WindowSpec:
        return series_window.rowsBetween(
            1 - n_days if plan.rolling else Window.unboundedPreceding, 0
        )

    train_frame = build_trailing_frame(plan.min_train)
    test_frame = series_window.rowsBetween(1, plan.horizon)
    change_frame = build_trailing_frame(plan.min_train - 1)
    split_cols = []
    for prefix, frame in {"train": train_frame, "test": test_frame}.items():
        values, *regressor_arrays = [
            F.collect_list(name).over(frame) for name in ("actions", *regressors)
        ]
        split_cols += [
            values.alias(f"{prefix}_values"),
            _to_matrix(regressor_arrays).alias(f"{prefix}_regressors"),
            F.sum("actions").over(frame).alias(f"{prefix}_actions"),
        ]
    daily_df = series.withColumns(
        {
            "surplus_days": F.row_number().over(series_window) - plan.min_train,
            "change": F.col("actions") - F.lag("actions").over(series_window),
        }
    )
    return (
        daily_df.select(
            *keys,
            "surplus_days",
            F.count("day").over(test_frame).alias("test_days"),
            F.col("day").alias("last_day"),
            F.col("actions").alias("last_value"),
            F.count("change").over(change_frame).alias("train_changes"),
            F.sum(F.pow("change", 2)).over(change_frame).alias("train_squared_change"),
            *split_cols,
        )
        .filter(f"surplus_days >= 0 AND surplus_days % {plan.step} = 0")
        .filter(f"test_days = {plan.horizon}")
        .withColumn("split_no", F.expr(f"int(surplus_days div {plan.step})"))
        .drop("surplus_days", "test_days")
    )


def summarize_splits(
    series: DataFrame, keys: Sequence[str], plan: SplitPlan
) -> DataFrame:
    """Return the date range and total actions of each split's train and test periods."""
    return build_split_windows(series, keys, plan).select(
        *keys,
        "split_no",
        F.date_sub("last_day", F.col("train_changes").cast("int")).alias("train_start"),
        F.col("last_day").alias("train_end"),
        F.date_add("last_day", 1).alias("test_start"),
        F.date_add("last_day", plan.horizon).alias("test_end"),
        "train_actions",
        "test_actions",
    )
