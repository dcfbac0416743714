"""Backtesting and out-of-sample evaluation of forecast models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.forecast.fitting import TrendModel, fit, refit_and_predict
from tallywick.operators.forecast.prediction import (
    fitted_with_bands,
    forecast_with_bands,
)
from tallywick.operators.forecast.series import split_at_cutoff
from tallywick.operators.forecast.smoothing import SmoothingParams
from tallywick.operators.forecast.windows import (
    BENCHMARK_COLUMNS,
    SplitPlan,
    build_split_windows,
)
from tallywick.operators.reshape import union_all
from tallywick.session import repartition_across_cores

DAMPING_TENTHS = tuple(range(1, 10))

# Scores equal to this many decimals are ties; smaller differences are floating-point noise.
SCORE_DECIMALS = 9


def _cross_join_damping_grid(splits: DataFrame, tenths: Sequence[int]) -> DataFrame:
    grid = splits.withColumn("damping_tenths", F.explode(F.lit(list(tenths))))
    return grid.withColumn("phi", F.col("damping_tenths") / 10)


def _explode_test_days(
    splits: DataFrame, group_cols: Sequence[str], prediction: Column
) -> DataFrame:
    """Return one row per split and test day. ``prediction`` may use split columns and ``h``."""
    test_days = splits.select(
        "*", F.posexplode("test_values").alias("offset", "actual")
    )
    return test_days.withColumn("h", F.col("offset") + 1).select(
        *group_cols,
        "split_no",
        *BENCHMARK_COLUMNS,
        F.date_add("last_day", "h").alias("day"),
        "h",
        "actual",
        prediction.alias("prediction"),
    )


def _explode_refit_predictions(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return _explode_test_days(
        predictions, group_cols, F.element_at("predictions", F.col("h"))
    )


def backtest(
    series: DataFrame,
    keys: Sequence[str],
    model: TrendModel,
    plan: SplitPlan,
    seed: int = 0,
) -> DataFrame:
    """Refit on every split and return the ``actual`` and ``prediction`` for each test day."""
    splits = build_split_windows(series, keys, plan, model.regressors)
    predictions = refit_and_predict(splits, keys, model, plan.horizon, seed)
    return _explode_refit_predictions(predictions, [*keys, "model"])


def compute_forecast_scores(
    test_days: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute seven error metrics, pooled over each group's ``backtest`` rows.

    Terms with a zero denominator are skipped. RMSSE scales the squared error by the mean squared
    day-to-day change in the training windows.
    """
    mean_squared_change = "sum(train_squared_change) / sum(train_changes)"
    metrics = {
        "n_splits": "int(count_if(h = 1))",
        "n_points": "count(*)",
        "smape": "avg(try_divide(2 * miss, abs(actual) + abs(prediction)))",
        "mape": "avg(try_divide(miss, abs(actual)))",
        "wmape": "try_divide(sum(miss), sum(abs(actual)))",
        "mae": "avg(miss)",
        "mse": "avg(miss * miss)",
        "rmse": "sqrt(avg(miss * miss))",
        "rmsse": f"sqrt(try_divide(avg(miss * miss), {mean_squared_change}))",
    }
    return (
        test_days.withColumn("miss", F.abs(F.col("actual") - F.col("prediction")))
        .groupBy(*group_cols)
        .agg(*[F.expr(sql_expr).alias(name) for name, sql_expr in metrics.items()])
    )


def compute_errors_by_horizon(
    test_days: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute backtest MAE per horizon step ``h``, for the model and a naive last-value baseline.

    A ``relative_mae`` of 1 or more means the model does not beat the baseline.
    """
    return (
        test_days.groupBy(*group_cols, "h")
        .agg(
            F.count("*").alias("n_splits"),
            F.expr("avg(abs(actual - prediction))").alias("mae"),
            F.expr("avg(abs(actual - last_value))").alias("naive_mae"),
        )
        .withColumn("relative_mae", F.try_divide("mae", "naive_mae"))
    )


def flag_best_candidate(
    scores: DataFrame, group_cols: Sequence[str], score: Column, candidate_col: str
) -> DataFrame:
    """Add ``is_best`` for each group's lowest score, nulls last, ties to the smaller candidate."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        score.asc_nulls_last(), candidate_col
    )
    return scores.withColumn("is_best", F.row_number().over(rank_window) == 1)


def grid_search_damping(
    series: DataFrame,
    keys: Sequence[str],
    models: Sequence[TrendModel],
    plan: SplitPlan = SplitPlan(),
    tenths: Sequence[int] = DAMPING_TENTHS,
    seed: int = 0,
) -> DataFrame:
    """Compute backtest sMAPE per series, model and damping, refitting for every value and split."""
    dampings = [tenth / 10 for tenth in dict.fromkeys(tenths)]

    def predict(model: TrendModel) -> DataFrame:
        splits = build_split_windows(series, keys, plan, model.regressors)
        predictions = refit_and_predict(
            splits, keys, model, plan.horizon, seed, dampings
        )
        return predictions.withColumn(
            "damping_tenths", F.round(10 * F.col("phi")).cast("int")
        )

    group_cols = [*keys, "model", "damping_tenths"]
    scores = compute_forecast_scores(
        _explode_refit_predictions(union_all(map(predict, models)), group_cols),
        group_cols,
    ).select(*group_cols, "n_splits", F.round("smape", SCORE_DECIMALS).alias("smape"))
    return flag_best_candidate(
        scores, [*keys, "model"], F.col("smape"), "damping_tenths"
    )


def select_best_dampings(search_results: DataFrame) -> DataFrame:
    """Return the best ``grid_search_damping`` rows with a non-null score, with ``phi`` for ``fit``."""
    best_df = search_results.filter("is_best AND smape IS NOT NULL").drop("is_best")
    return best_df.withColumn("phi", F.col("damping_tenths") / 10)


def score_dampings(
    series: DataFrame,
    keys: Sequence[str],
    rho_l: float = 0.5,
    rho_b: float = 0.5,
    plan: SplitPlan = SplitPlan(),
    tenths: Sequence[int] = DAMPING_TENTHS,
) -> DataFrame:
    """Compute backtest scores per series and damping at fixed smoothing rates, without fitting."""
    smoothing = SmoothingParams(F.col("phi"), rho_l, rho_b)
    level = F.col("state.trend_level")
    slope = F.col("state.local_slope")
    splits = _cross_join_damping_grid(
        repartition_across_cores(
            build_split_windows(series, keys, plan), *keys, "split_no"
        ),
        tenths,
    )
    smoothed_df = splits.withColumn("state", smoothing.final_state("train_values"))
    group_cols = [*keys, "damping_tenths"]
    test_days = _explode_test_days(
        smoothed_df, group_cols, smoothing.extrapolate(level, slope, F.col("h"))
    )
    scores = compute_forecast_scores(test_days, group_cols)
    return flag_best_candidate(
        scores, keys, F.round("smape", SCORE_DECIMALS), "damping_tenths"
    )


def compare_models(
    series: DataFrame,
    keys: Sequence[str],
    models: Sequence[TrendModel],
    plan: SplitPlan = SplitPlan(min_train=7),
    seed: int = 0,
) -> DataFrame:
    """Compute backtest scores per series and model. ``is_best`` marks each series' lowest MAPE."""
    test_days = union_all(backtest(series, keys, model, plan, seed) for model in models)
    return flag_best_candidate(
        compute_forecast_scores(test_days, [*keys, "model"]),
        keys,
        F.col("mape"),
        "model",
    )


def holdout(
    series: DataFrame,
    keys: Sequence[str],
    model: TrendModel,
    cutoff: date,
    seed: int = 0,
) -> DataFrame:
    """Refit on the days before ``cutoff`` and forecast the rest, keeping ``actual`` values."""
    train_df, test_df = split_at_cutoff(series, cutoff)
    future_df = test_df.withColumnRenamed("actions", "actual")
    return forecast_with_bands(
        fit(train_df, keys, model, seed), future_df, keys, model, seed
    )


def predict_in_sample(
    series: DataFrame,
    keys: Sequence[str],
    model: TrendModel,
    cutoff: date,
    seed: int = 0,
) -> DataFrame:
    """Return in-sample one-step fits and prediction intervals for days on or after ``cutoff``.

    This shows whether the model can track the series at all. The model is fitted on these days too,
    so the results are optimistic; use ``holdout`` for an out-of-sample evaluation.
    """
    fitted_df = fitted_with_bands(fit(series, keys, model, seed), series, keys, model)
    band_cols = ("band_low", "band_high")
    return split_at_cutoff(fitted_df, cutoff)[1].select(
        *keys,
        "model",
        "day",
        F.col("actions").alias("actual"),
        "prediction",
        *band_cols,
    )
