"""Forecasts of daily feed actions, per city and for the app as a whole."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.forecast import diagnostics, prediction, validation
from tallywick.operators.forecast.fitting import (
    MAP,
    MAP_REG,
    MCMC,
    MCMC_REG,
    NOISE_PARAMETERS,
    STANDARD_MODELS,
    TREND_PARAMETERS,
    TrendModel,
    fit,
)
from tallywick.operators.forecast.series import (
    UNUSUAL_DAY,
    daily_series,
    extend,
    with_calendar_flag,
    with_period_flag,
    get_latest_days,
)
from tallywick.operators.forecast.smoothing import apply_smoothing
from tallywick.operators.forecast.windows import SplitPlan, summarize_splits
from tallywick.operators.reshape import union_all, union_with_label
from tallywick.plans import forecasts
from tallywick.plans.forecast_study import run_forecast_study
from tallywick.plans.forecasts import CITY_KEYS
from tallywick.queries.app_data import AppData
from tallywick.queries.calendar import CAMPAIGN, FORECAST_START, HOLDOUT_START
from tallywick.schemas import UNUSUAL_PERIODS_SCHEMA
from tallywick.session import materialize, new_run_dir
from tallywick.sources.logs import read_with_schema_check

EXPANDING_PLAN = SplitPlan(min_train=14, step=1)
ROLLING_PLAN = SplitPlan(min_train=7, step=7, rolling=True)

_MEAN_PARAMETERS = (*TREND_PARAMETERS, "beta")
_ALL_PARAMETERS = (*_MEAN_PARAMETERS, *NOISE_PARAMETERS)
_PREDICTION_BAND_COLUMNS = ("prediction", "band_low", "band_high")


def _load_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(AppData(spark, data_dir).feed(), CITY_KEYS, FORECAST_START)


def _load_campaign_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the city series for reuse across models and add the campaign regressor."""
    return with_period_flag(materialize(_load_city_series(spark, data_dir)), CAMPAIGN)


def _with_campaign_beta(parameters: DataFrame) -> DataFrame:
    """Replace the ``beta`` array with the campaign coefficient, or 0 if the model has none."""
    return parameters.withColumn("beta", F.coalesce(F.get("beta", 0), F.lit(0.0)))


def activity_forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total feed actions for 30 days with four models and flag the recommended one."""
    feed_path = AppData(spark, data_dir).feed_path
    output_dir = new_run_dir(spark, "forecast-study")
    study = run_forecast_study(
        spark, feed_path, output_dir, FORECAST_START, CAMPAIGN, HOLDOUT_START
    )
    return study.select(
        "model", "day", *_PREDICTION_BAND_COLUMNS, "backtest_mape", "recommended"
    )


def daily_action_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily action counts per city, flagging campaign and event days."""
    app_data = AppData(spark, data_dir)
    output_dir = new_run_dir(spark, "series")
    return forecasts.build_series(
        spark,
        app_data.feed_path,
        app_data.unusual_periods_path,
        output_dir,
        FORECAST_START,
    )


def total_action_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app-wide daily feed action counts in date order, flagging campaign days."""
    series = daily_series(AppData(spark, data_dir).feed(), [], FORECAST_START)
    return with_period_flag(series, CAMPAIGN).orderBy("day")


def series_latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten days of each city's series, for inspection before fitting."""
    return get_latest_days(_load_city_series(spark, data_dir), CITY_KEYS)


def expanding_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize backtest splits per city, using an expanding training window of 14+ days."""
    return summarize_splits(
        _load_city_series(spark, data_dir), CITY_KEYS, EXPANDING_PLAN
    )


def rolling_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize backtest splits per city, using a rolling 7-day training window and weekly step."""
    return summarize_splits(_load_city_series(spark, data_dir), CITY_KEYS, ROLLING_PLAN)


def trend_states_given_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily level, slope and one-step fit per city (damping 0.8, smoothing rates 0.5)."""
    return apply_smoothing(_load_city_series(spark, data_dir), CITY_KEYS)


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city's actuals to a fixed-parameter 30-day forecast from the holdout date."""
    series = _load_city_series(spark, data_dir)
    forecast = prediction.smoothed_forecast(series, CITY_KEYS, HOLDOUT_START)
    return prediction.actual_vs_forecast(series, forecast, CITY_KEYS, HOLDOUT_START)


def backtest_scores_given_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven error metrics per city and damping (0.1 to 0.9) at fixed smoothing rates."""
    return validation.score_dampings(
        _load_city_series(spark, data_dir), CITY_KEYS
    ).drop("n_splits")


def forecast_state_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's trend state up to the holdout date, then update it in weekly increments."""
    feed_path = AppData(spark, data_dir).feed_path
    output_dir = new_run_dir(spark, "trend-states")
    for offset_days in range(0, (FORECAST_START - HOLDOUT_START).days, 7):
        forecasts.refresh_states(
            spark, feed_path, output_dir, HOLDOUT_START + timedelta(offset_days)
        )
    return forecasts.refresh_states(spark, feed_path, output_dir, FORECAST_START)


def _fit_and_store_modes(
    spark: SparkSession, data_dir: str, model: TrendModel
) -> DataFrame:
    series = with_period_flag(_load_city_series(spark, data_dir), CAMPAIGN)
    map_estimates = forecasts.fit_models(
        series, new_run_dir(spark, "trend-fit"), [model]
    )
    return _with_campaign_beta(map_estimates).select(
        "city",
        "n_days",
        "last_day",
        "phi",
        *_ALL_PARAMETERS,
        "last_level",
        "last_slope",
        "mae",
    )


def trend_fit_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a damped local trend per city by maximum a posteriori (MAP) estimation."""
    return _fit_and_store_modes(spark, data_dir, MAP).drop("beta")


def trend_fit_map_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the MAP regressor model; ``beta`` is the extra actions per campaign day."""
    return _fit_and_store_modes(spark, data_dir, MAP_REG)


def posterior_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample four MCMC chains per city, with and without the campaign regressor."""
    output_dir = new_run_dir(spark, "posterior")
    draws = forecasts.fit_models(
        _load_campaign_series(spark, data_dir), output_dir, [MCMC, MCMC_REG]
    )
    return _with_campaign_beta(draws).select(
        "city", "model", "chain", "draw", *_ALL_PARAMETERS
    )


def posterior_trace_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trace and convergence diagnostics for the noise scale in each city's MCMC chains."""
    draws = fit(_load_city_series(spark, data_dir), CITY_KEYS, MCMC)
    return diagnostics.trace_diagnostics(draws, CITY_KEYS).drop("model")


def posterior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's trend, campaign and noise parameters with 90% credible intervals."""
    draws = fit(
        with_period_flag(_load_city_series(spark, data_dir), CAMPAIGN),
        CITY_KEYS,
        MCMC_REG,
    )
    return diagnostics.posterior_summary(
        _with_campaign_beta(draws), CITY_KEYS, _ALL_PARAMETERS
    )


def _fit_and_forecast(
    spark: SparkSession, data_dir: str, models: Sequence[TrendModel]
) -> tuple[DataFrame, DataFrame]:
    output_dir = new_run_dir(spark, "forecast")
    parameters = forecasts.fit_models(
        _load_campaign_series(spark, data_dir), output_dir, models
    )
    return parameters, forecasts.forecast_from_models(parameters, output_dir, models)


def forecast_map_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days per city from the stored MAP model, with 90% prediction intervals."""
    map_estimates, forecast = _fit_and_forecast(spark, data_dir, [MAP])
    return forecast.join(map_estimates, "city").select(
        "city",
        "day",
        "h",
        *_PREDICTION_BAND_COLUMNS,
        *TREND_PARAMETERS,
        *NOISE_PARAMETERS,
    )


def forecast_posterior_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days per city from posterior draws; intervals include parameter uncertainty."""
    _, forecast = _fit_and_forecast(spark, data_dir, [MCMC, MCMC_REG])
    return forecast.select("city", "model", "day", "h", *_PREDICTION_BAND_COLUMNS)


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each city's fit and forecast into trend, seasonality and campaign effect."""
    series = _load_campaign_series(spark, data_dir)
    extended_series = with_period_flag(extend(series, CITY_KEYS), CAMPAIGN)
    decomposition = union_all(
        prediction.decompose(
            fit(series, CITY_KEYS, model), extended_series, CITY_KEYS, model
        )
        for model in (MAP, MCMC_REG)
    )
    component_columns = ("prediction", "trend", "seasonality", "regression")
    return _with_campaign_beta(decomposition).select(
        "city", "model", "day", UNUSUAL_DAY, *component_columns, *_MEAN_PARAMETERS
    )


def planned_period_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days per city, with and without (``baseline``) the planned campaigns."""
    periods = read_with_schema_check(
        spark, AppData(spark, data_dir).unusual_periods_path, UNUSUAL_PERIODS_SCHEMA
    )
    map_estimates = fit(
        with_calendar_flag(_load_city_series(spark, data_dir), periods),
        CITY_KEYS,
        MAP_REG,
    )
    forecast = with_calendar_flag(
        prediction.trend_forecast(map_estimates), periods
    ).withColumn(
        "prediction", F.col("trend") + prediction.regression_term(MAP_REG.regressors)
    )
    scenarios = _with_campaign_beta(forecast).withColumnRenamed("trend", "baseline")
    return scenarios.select(
        "city", "day", UNUSUAL_DAY, "baseline", "prediction", *_MEAN_PARAMETERS
    )


def _run_backtest(spark: SparkSession, data_dir: str, plan: SplitPlan) -> DataFrame:
    output_dir = new_run_dir(spark, "backtest")
    predictions = forecasts.run_backtest(
        _load_city_series(spark, data_dir), output_dir, MCMC, plan
    )
    return predictions.select("city", "split_no", "day", "h", "actual", "prediction")


def backtest_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MCMC backtest predictions per city and split, using an expanding training window."""
    return _run_backtest(spark, data_dir, EXPANDING_PLAN)


def backtest_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MCMC backtest predictions per city and split, using a rolling 7-day window."""
    return _run_backtest(spark, data_dir, ROLLING_PLAN)


def backtest_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's MAP backtest error with a naive last-value forecast, by horizon."""
    predictions = validation.backtest(
        _load_city_series(spark, data_dir), CITY_KEYS, MAP, EXPANDING_PLAN
    )
    return validation.compute_errors_by_horizon(predictions, CITY_KEYS)


def damping_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest sMAPE per city and damping, with and without the campaign regressor."""
    output_dir = new_run_dir(spark, "damping-search")
    return forecasts.tune_damping(
        _load_campaign_series(spark, data_dir), output_dir, [MAP, MAP_REG]
    )


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four models' backtest scores per city and flag the best model."""
    output_dir = new_run_dir(spark, "model-comparison")
    return forecasts.compare_models(
        _load_campaign_series(spark, data_dir), output_dir, STANDARD_MODELS
    )


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit both regressor models on pre-holdout data and compare their forecasts with actuals."""
    series = _load_campaign_series(spark, data_dir)
    holdout_dfs = [
        validation.holdout(series, CITY_KEYS, model, HOLDOUT_START)
        for model in (MAP_REG, MCMC_REG)
    ]
    return union_all(holdout_dfs).select(
        "city", "model", "day", "actual", *_PREDICTION_BAND_COLUMNS
    )


def forecast_in_sample_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both regressor models' in-sample one-step fits and intervals for the holdout days."""
    series = _load_campaign_series(spark, data_dir)
    return union_all(
        validation.predict_in_sample(series, CITY_KEYS, model, HOLDOUT_START)
        for model in (MAP_REG, MCMC_REG)
    )


def tuned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days per city, using the damping selected by that city's backtest."""
    output_dir = new_run_dir(spark, "tuned-forecast")
    forecast = forecasts.tune_and_forecast(
        materialize(_load_city_series(spark, data_dir)), output_dir
    )
    return forecast.drop("n_splits", "grid_smape", "beta")


def forecast_tuning_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and forecast each city twice: 30 days with the campaign regressor, 7 days without."""
    series = _load_campaign_series(spark, data_dir)
    output_dir = new_run_dir(spark, "tuning-plans")
    tuning_configs = {
        "month": {"model": MAP_REG, "horizon": 30, "plan": EXPANDING_PLAN},
        "week": {"model": MAP, "horizon": 7, "plan": ROLLING_PLAN, "tenths": (1, 6, 8)},
    }
    tuned_forecasts = {
        name: forecasts.tune_and_forecast(series, f"{output_dir}/{name}", **config)
        for name, config in tuning_configs.items()
    }
    return _with_campaign_beta(union_with_label(tuned_forecasts, "plan")).select(
        "plan", *tuned_forecasts["week"].columns
    )
