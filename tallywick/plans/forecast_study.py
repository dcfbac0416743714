"""Forecast study that predicts next month's feed activity and selects the best model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.forecast import validation
from tallywick.operators.forecast.diagnostics import trace_diagnostics
from tallywick.operators.forecast.fitting import STANDARD_MODELS, fit
from tallywick.operators.forecast.prediction import forecast_with_bands
from tallywick.operators.forecast.series import (
    daily_series,
    with_period_flag,
    make_future_frame,
)
from tallywick.operators.forecast.windows import SplitPlan
from tallywick.operators.reshape import union_all
from tallywick.periods import Period
from tallywick.sources.logs import read_feed
from tallywick.sources.tables import write_and_read_back, write_and_read_back_all


def _build_model_recommendations(
    parameters: DataFrame, scores: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each fitted model's ``backtest_mape`` (null without splits) and ``recommended`` flag."""
    join_keys = [*keys, "model"]
    fitted_models = parameters.select(*join_keys).distinct()
    mapes = fitted_models.join(
        scores.select(*join_keys, F.col("mape").alias("backtest_mape")),
        join_keys,
        "left",
    )
    ranked = validation.flag_best_candidate(
        mapes, keys, F.col("backtest_mape"), "model"
    )
    return ranked.withColumnRenamed("is_best", "recommended")


def run_forecast_study(
    spark: SparkSession,
    feed: str,
    output: str,
    before: date,
    campaign: Period,
    holdout_from: date,
    horizon: int = 30,
    seed: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Forecast daily feed actions with the four standard models, validate them and recommend one.

    Writes the following tables under ``output`` and returns ``forecasts``:

    * ``series``: daily action counts prior to ``before``, with the campaign as a regressor.
    * ``models``: posterior modes (MAP estimates) and posterior draws.
    * ``damping_scores``: damping grid search results for both MAP models.
    * ``model_scores``: backtest scores for all four models.
    * ``holdout``: predictions from ``holdout_from`` onwards for the models with regressors.
    * ``noise_traces``: the sampled noise scale per chain, with convergence diagnostics.
    * ``forecasts``: each model's forecast, prediction interval, components and recommendation.
    """
    history = with_period_flag(
        daily_series(read_feed(spark, feed), keys, before), campaign
    )
    series = write_and_read_back(history, f"{output}/series")
    map_models = [model for model in STANDARD_MODELS if not model.sampler]
    fit_results = {
        "model_scores": validation.compare_models(
            series, keys, STANDARD_MODELS, SplitPlan(min_train=7, horizon=horizon), seed
        ),
        "models": union_all(
            fit(series, keys, model, seed) for model in STANDARD_MODELS
        ),
        "holdout": union_all(
            validation.holdout(series, keys, model, holdout_from, seed)
            for model in STANDARD_MODELS
            if model.regressors
        ),
        "damping_scores": validation.grid_search_damping(
            series, keys, map_models, SplitPlan(horizon=horizon)
        ),
    }
    saved_tables = write_and_read_back_all(fit_results, output)

    parameters = saved_tables["models"]
    future_df = with_period_flag(make_future_frame(series, keys, horizon), campaign)
    forecasts = union_all(
        forecast_with_bands(parameters, future_df, keys, model, seed)
        for model in STANDARD_MODELS
    )
    draws = parameters.filter(
        ~F.col("model").isin([model.name for model in map_models])
    )
    recommendations = _build_model_recommendations(
        parameters, saved_tables["model_scores"], keys
    )
    final_results = {
        "forecasts": forecasts.join(recommendations, [*keys, "model"]),
        "noise_traces": trace_diagnostics(draws, keys),
    }
    return write_and_read_back_all(final_results, output)["forecasts"]
