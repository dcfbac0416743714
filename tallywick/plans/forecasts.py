"""Forecasting jobs for multiple time series, such as one per city.

``build_series`` aggregates the log into a small table. Downstream jobs take that table as input,
write their results under ``output`` and return the main result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.activity import drop_null_keys
from tallywick.operators.forecast import validation
from tallywick.operators.forecast.fitting import MAP, TREND_PARAMETERS, TrendModel, fit
from tallywick.operators.forecast.prediction import forecast_with_bands, trend_forecast
from tallywick.operators.forecast.series import (
    daily_series,
    with_calendar_flag,
    make_future_frame,
)
from tallywick.operators.forecast.smoothing import (
    STATE_COLUMNS,
    SmoothingParams,
    upsert_states,
    get_latest_states,
)
from tallywick.operators.forecast.windows import SplitPlan
from tallywick.operators.joins import join_group_summary
from tallywick.operators.reshape import union_all
from tallywick.schemas import FEED_SCHEMA, UNUSUAL_PERIODS_SCHEMA
from tallywick.session import materialize
from tallywick.sources.deliveries import DeliveryBookmark
from tallywick.sources.logs import read_with_schema_check, read_feed
from tallywick.sources.tables import VersionedTable, replace_table, write_and_read_back

CITY_KEYS = ("city",)


def build_series(
    spark: SparkSession,
    feed: str,
    calendar: str,
    target: str,
    before: date,
    keys: Sequence[str] = CITY_KEYS,
) -> DataFrame:
    """Write the gap-filled daily series in date order, flagging the calendar's unusual days."""
    series = with_calendar_flag(
        daily_series(read_feed(spark, feed), keys, before),
        read_with_schema_check(spark, calendar, UNUSUAL_PERIODS_SCHEMA),
    )
    partitioned = (
        series.repartition(*keys) if keys else series.repartitionByRange("day")
    )
    return write_and_read_back(partitioned.sortWithinPartitions(*keys, "day"), target)


def fit_models(
    series: DataFrame,
    output: str,
    models: Sequence[TrendModel],
    keys: Sequence[str] = CITY_KEYS,
    seed: int = 0,
) -> DataFrame:
    """Fit each series and write its posterior mode or per-chain draws to ``models``."""
    return write_and_read_back(
        union_all(fit(series, keys, model, seed) for model in models),
        f"{output}/models",
    )


def forecast_from_models(
    parameters: DataFrame,
    output: str,
    models: Sequence[TrendModel],
    keys: Sequence[str] = CITY_KEYS,
    horizon: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Write ``forecasts`` with 90% prediction intervals from saved models, assuming no campaign."""
    last_days = parameters.withColumnRenamed("last_day", "day")
    forecasts = [
        forecast_with_bands(
            parameters,
            make_future_frame(last_days, keys, horizon, model.regressors),
            keys,
            model,
            seed,
        ).drop(*model.regressors)
        for model in models
    ]
    return write_and_read_back(union_all(forecasts), f"{output}/forecasts")


def run_backtest(
    series: DataFrame,
    output: str,
    model: TrendModel,
    plan: SplitPlan = SplitPlan(),
    keys: Sequence[str] = CITY_KEYS,
    seed: int = 0,
) -> DataFrame:
    """Write a model's ``backtest_predictions`` and each series' pooled ``backtest_scores``."""
    predictions = write_and_read_back(
        validation.backtest(series, keys, model, plan, seed),
        f"{output}/backtest_predictions",
    )
    scores = validation.compute_forecast_scores(predictions, [*keys, "model"])
    replace_table(scores, f"{output}/backtest_scores")
    return predictions


def compare_models(
    series: DataFrame,
    output: str,
    models: Sequence[TrendModel],
    keys: Sequence[str] = CITY_KEYS,
    seed: int = 0,
    plan: SplitPlan = SplitPlan(min_train=7),
) -> DataFrame:
    """Write ``model_scores``: backtest scores per series and model, with the best model flagged."""
    scores = validation.compare_models(series, keys, models, plan, seed)
    return write_and_read_back(scores, f"{output}/model_scores")


def tune_damping(
    series: DataFrame,
    output: str,
    models: Sequence[TrendModel],
    keys: Sequence[str] = CITY_KEYS,
    tenths: Sequence[int] = validation.DAMPING_TENTHS,
    plan: SplitPlan = SplitPlan(),
) -> DataFrame:
    """Grid-search damping (in tenths); write ``damping_scores`` and each series' ``best_damping``."""
    search_results = validation.grid_search_damping(series, keys, models, plan, tenths)
    scores = write_and_read_back(search_results, f"{output}/damping_scores")
    replace_table(validation.select_best_dampings(scores), f"{output}/best_damping")
    return scores


def tune_and_forecast(
    series: DataFrame,
    output: str,
    keys: Sequence[str] = CITY_KEYS,
    horizon: int | None = None,
    model: TrendModel = MAP,
    tenths: Sequence[int] = validation.DAMPING_TENTHS,
    plan: SplitPlan = SplitPlan(),
) -> DataFrame:
    """Tune damping per series, refit with the best value and write ``models`` and ``forecasts``.

    The backtest and the forecast both use ``horizon``, which defaults to ``plan.horizon``. The
    forecast assumes no campaign, and includes the series' ``n_splits`` and the sMAPE of each
    damping value in ``grid_smape``. A series without scores keeps the model's default damping.
    """
    if model.sampler:
        raise ValueError(
            f"{model.name} is sampled; tuning refits by the posterior mode"
        )
    plan = replace(plan, horizon=horizon or plan.horizon)
    scores = tune_damping(series, output, [model], keys, tenths, plan)
    map_estimates = fit(
        series, keys, model, dampings=validation.select_best_dampings(scores)
    )
    smape_by_damping = [
        F.max(F.when(F.col("damping_tenths") == t, F.col("smape"))) for t in tenths
    ]
    grid_scores = scores.groupBy(*keys).agg(
        F.max("n_splits").alias("n_splits"),
        F.array(*smape_by_damping).alias("grid_smape"),
    )
    null_scores = F.array_repeat(F.lit(None), len(tenths))
    scored_models = join_group_summary(
        write_and_read_back(map_estimates, f"{output}/models"), grid_scores, keys
    ).fillna({"n_splits": 0})
    forecasts = trend_forecast(scored_models, plan.horizon).select(
        *keys,
        "day",
        "h",
        F.col("trend").alias("prediction"),
        "n_splits",
        F.coalesce("grid_smape", null_scores).alias("grid_smape"),
        "phi",
        *TREND_PARAMETERS,
        "beta",
    )
    return write_and_read_back(forecasts, f"{output}/forecasts")


def refresh_states(
    spark: SparkSession,
    feed: str,
    target: str,
    before: date,
    keys: Sequence[str] = CITY_KEYS,
) -> DataFrame:
    """Incrementally update daily trend states up to ``before``, correcting for late-arriving rows.

    Only new days and days with late rows are aggregated. Late rows come from unprocessed
    deliveries for an ingested log, and from the ``loaded_at`` watermark for any other log. The
    states therefore always match a full recompute, and reruns are idempotent. Returns each
    series' latest state with its ``next_day_prediction``.
    """
    bookmark = DeliveryBookmark(spark, feed, f"{target}/_deliveries")
    smoothing = SmoothingParams()
    events = drop_null_keys(read_feed(spark, feed), [*keys, "event_date"])
    column_types = {
        key: FEED_SCHEMA[key].dataType.simpleString() for key in keys
    } | STATE_COLUMNS
    schema = ", ".join(
        [*map(" ".join, column_types.items()), "loaded_through timestamp_ntz"]
    )
    table = VersionedTable(spark, target, schema)
    states = table.read()
    last_day, watermark = states.agg(
        F.max("day"), F.max("loaded_through").cast("string")
    ).first()
    event_date = F.col("event_date")
    watermark = F.lit(watermark).cast("timestamp_ntz")

    date_filter = event_date < before
    if last_day:
        rows_after_watermark = events.filter(F.col("loaded_at") > watermark)
        unprocessed = (
            bookmark.unseen_rows(FEED_SCHEMA)
            if bookmark.is_ingested
            else rows_after_watermark
        )
        late_days = (
            unprocessed.filter(event_date <= last_day)
            .agg(F.collect_set(event_date))
            .first()[0]
        )
        date_filter = (date_filter & (event_date > last_day)) | event_date.isin(
            late_days
        )
    counts = materialize(
        events.filter(date_filter)
        .groupBy(*keys, event_date.alias("day"))
        .agg(F.count("action").alias("actions"), F.max("loaded_at").alias("loaded_at"))
    )
    if not counts.isEmpty():
        new_watermark = F.greatest(watermark, counts.agg(F.max("loaded_at")).scalar())
        updated_states = upsert_states(states, counts, keys, smoothing)
        table.replace(updated_states.withColumn("loaded_through", new_watermark))
    bookmark.move()
    next_day_prediction = F.col("trend_level") + smoothing.phi * F.col("local_slope")
    return get_latest_states(table.read(), keys).withColumn(
        "next_day_prediction", next_day_prediction
    )
