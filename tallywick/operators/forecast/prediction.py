"""Forecasts, prediction intervals and components, from parameter tables without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallywick.functions.distributions import student_quantile
from tallywick.functions.hashing import row_seed
from tallywick.operators.forecast.fitting import (
    NOISE_PARAMETERS,
    TREND_PARAMETERS,
    TrendModel,
)
from tallywick.operators.forecast.series import explode_horizon, split_at_cutoff
from tallywick.operators.forecast.smoothing import (
    SmoothingParams,
    compute_final_states,
    apply_smoothing,
)
from tallywick.operators.joins import join_group_summary
from tallywick.session import repartition_across_cores

BAND_PERCENTILES = (5, 95)

_FORECAST_COLUMNS = ("prediction", "band_low", "band_high", "regression")


def regression_term(regressors: Sequence[str]) -> Column:
    """Return the sum of the regressor columns weighted by their coefficients in ``beta``."""
    terms = [
        F.col("beta")[index] * F.col(name) for index, name in enumerate(regressors)
    ]
    return sum(terms, F.lit(0.0))


def trend_forecast(map_estimates: DataFrame, horizon: int = 30) -> DataFrame:
    """Explode a parameter table over the forecast horizon and add the ``trend`` for each ``day``.

    Add ``regression_term`` to the trend for days with a non-zero regressor.
    """
    h = F.col("h")
    local_trend = SmoothingParams(F.col("phi")).extrapolate(
        F.col("last_level"), F.col("last_slope"), h
    )
    trend = F.col("trend_slope") * (F.col("n_days") + h) + local_trend
    return explode_horizon(map_estimates, horizon).withColumn("trend", trend)


def _simulate_paths(draws: dict[str, np.ndarray], errors: np.ndarray) -> np.ndarray:
    """Simulate trend paths from the final state, using one row of ``errors`` per forecast day."""
    level = draws["last_level"]
    slope = draws["last_slope"]
    paths = []
    for h, error in enumerate(errors, start=1):
        slope = draws["phi"] * slope
        paths.append(
            draws["trend_slope"] * (draws["n_days"] + h) + level + slope + error
        )
        level = level + slope + draws["rho_l"] * error
        slope = slope + draws["rho_b"] * draws["rho_l"] * error
    return np.array(paths)


def _forecast_series(
    parameters: pa.Table,
    days: pa.Table,
    regressors: Sequence[str],
    n_map_paths: int | None,
) -> list[np.ndarray]:
    """Compute the forecast columns for one series from its MAP estimate or posterior draws."""
    parameters = parameters.sort_by([("chain", "ascending"), ("draw", "ascending")])
    draws = {name: parameters[name].to_numpy() for name in parameters.column_names}
    h = (days["day"].to_numpy() - draws["last_day"][0]).astype(int)
    if h.min() < 1:
        raise ValueError(
            "forecasts are for days after the series; see fitted_with_bands"
        )
    x_future = np.reshape(
        [days[name].to_numpy() for name in regressors], (len(regressors), len(h))
    )
    regression = x_future.T @ np.stack(draws["beta"]).T

    shape = (h.max(), n_map_paths or parameters.num_rows)
    noise = np.random.default_rng(draws["seed"][0]).standard_t(draws["nu"], shape)
    point_paths = noisy_paths = (
        _simulate_paths(draws, noise * draws["obs_sigma"])[h - 1] + regression
    )
    if n_map_paths:
        point_paths = _simulate_paths(draws, np.zeros((h.max(), 1)))[h - 1] + regression
    low, high = np.percentile(noisy_paths, BAND_PERCENTILES, axis=1)
    return [np.median(point_paths, axis=1), low, high, np.median(regression, axis=1)]


def forecast_with_bands(
    parameters: DataFrame,
    future_df: DataFrame,
    keys: Sequence[str],
    model: TrendModel,
    seed: int = 0,
    n_paths: int = 1000,
) -> DataFrame:
    """Forecast the days in ``future_df`` with a 90% prediction interval, for each fitted series.

    ``future_df`` holds the keys, ``day`` and the model's regressors for days after the series ends.
    The interval comes from simulating the model forward with random errors. A MAP model simulates
    ``n_paths`` paths and its point forecast is exact. An MCMC model simulates one path per draw and
    predicts their median.
    """
    regressors = model.regressors
    is_sampled = model.sampler is not None
    future_df = future_df.withColumn("model", F.lit(model.name))
    forecast_fields = [StructField(name, DoubleType()) for name in _FORECAST_COLUMNS]

    def forecast_group(group_params: pa.Table, days: pa.Table) -> pa.Table:
        if not (group_params.num_rows and days.num_rows):
            return pa.table({})
        results = _forecast_series(
            group_params, days, regressors, None if is_sampled else n_paths
        )
        return pa.table(
            [*days.columns, *results], [*days.column_names, *_FORECAST_COLUMNS]
        )

    group_cols = [*keys, "model"]
    seeded_params = parameters.filter(F.col("model") == model.name).withColumn(
        "seed", row_seed(seed, *group_cols, F.lit("bands"))
    )
    forecasts = (
        repartition_across_cores(seeded_params, *group_cols)
        .groupBy(*group_cols)
        .cogroup(repartition_across_cores(future_df, *group_cols).groupBy(*group_cols))
        .applyInArrow(forecast_group, StructType([*future_df.schema, *forecast_fields]))
    )
    return forecasts.withColumns(
        {"trend": F.col("prediction") - F.col("regression"), "seasonality": F.lit(0.0)}
    )


def point_estimates(
    parameters: DataFrame, keys: Sequence[str], model: TrendModel
) -> DataFrame:
    """Return one parameter set per series: the MAP estimate or the posterior medians."""
    betas = [F.median(F.col("beta")[index]) for index in range(len(model.regressors))]
    model_params = parameters.filter(F.col("model") == model.name)
    return model_params.groupBy(*keys, "model", "phi").agg(
        *[
            F.median(name).alias(name)
            for name in (*TREND_PARAMETERS, *NOISE_PARAMETERS)
        ],
        F.array(*betas).cast("array<double>").alias("beta"),
    )


def decompose(
    parameters: DataFrame, series: DataFrame, keys: Sequence[str], model: TrendModel
) -> DataFrame:
    """Decompose each day's ``prediction`` into components, omitting the first day of each series.

    The components are ``trend``, ``regression`` and ``seasonality`` (always 0, as the model is
    non-seasonal). Observed days get their one-step fit. Days added by ``extend`` get a forecast.
    """
    estimates = point_estimates(parameters, keys, model)
    t = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    timeline = (
        join_group_summary(series, estimates, keys)
        .filter(F.col("model").isNotNull())
        .withColumn("drift", F.col("trend_slope") * t)
        .withColumn("regression", regression_term(model.regressors))
        .withColumn("remainder", F.expr("actions - drift - regression"))
    )
    smoothing = SmoothingParams(F.col("phi"), F.col("rho_l"), F.col("rho_b"))
    return (
        apply_smoothing(timeline, estimates.columns, smoothing, "remainder")
        .filter(F.col("fitted").isNotNull())
        .withColumns(
            {"trend": F.col("drift") + F.col("fitted"), "seasonality": F.lit(0.0)}
        )
        .withColumn("prediction", F.col("trend") + F.col("regression"))
        .drop("drift", "remainder", "fitted", "trend_level", "local_slope")
    )


def fitted_with_bands(
    parameters: DataFrame, series: DataFrame, keys: Sequence[str], model: TrendModel
) -> DataFrame:
    """Run ``decompose`` on observed days and add a 90% prediction interval to each one-step fit."""
    margin = F.col("obs_sigma") * student_quantile(
        BAND_PERCENTILES[1] / 100, F.col("nu")
    )
    band_cols = {
        "band_low": F.col("prediction") - margin,
        "band_high": F.col("prediction") + margin,
    }
    return decompose(parameters, series, keys, model).withColumns(band_cols)


def actual_vs_forecast(
    series: DataFrame, forecast: DataFrame, keys: Sequence[str], cutoff: date
) -> DataFrame:
    """Join actuals and predictions by day, with a ``phase`` of train, test or future."""
    timeline = series.select(*keys, "day", F.col("actions").alias("actual")).join(
        forecast.select(*keys, "day", "prediction"), [*keys, "day"], "full"
    )
    phase = (
        F.when(F.col("actual").isNull(), "future")
        .when(F.col("day") < cutoff, "train")
        .otherwise("test")
    )
    return timeline.select(*keys, "day", phase.alias("phase"), "actual", "prediction")


def smoothed_forecast(
    series: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    smoothing: SmoothingParams = SmoothingParams(),
    horizon: int = 30,
) -> DataFrame:
    """Forecast each series from its last day before ``cutoff`` with fixed smoothing parameters."""
    states = compute_final_states(split_at_cutoff(series, cutoff)[0], keys, smoothing)
    prediction = smoothing.extrapolate(
        F.col("trend_level"), F.col("local_slope"), F.col("h")
    )
    return explode_horizon(states, horizon).select(
        *keys, "day", "h", prediction.alias("prediction")
    )
