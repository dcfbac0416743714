"""Test the forecast operators on small synthetic time series."""

from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywick import schemas
from tallywick.operators.forecast import prediction, validation
from tallywick.operators.forecast.fitting import (
    MAP,
    MAP_REG,
    MCMC,
    MCMC_REG,
    TrendModel,
    fit,
)
from tallywick.operators.forecast.series import (
    daily_series,
    with_period_flag,
    make_future_frame,
    split_at_cutoff,
)
from tallywick.operators.forecast.smoothing import (
    SmoothingParams,
    upsert_states,
    compute_final_states,
    get_latest_states,
    apply_smoothing,
)
from tallywick.operators.forecast.windows import SplitPlan, summarize_splits
from tallywick.periods import Period
from tallywick.plans.forecasts import refresh_states, tune_and_forecast
from tallywick.plans.ingest import ingest_feed
from tallywick.sources.logs import read_feed
from tests.helpers import (
    ReferenceDampedTrend,
    action,
    assert_rows_equal,
    list_parquet_files,
    create_time_series_df,
    write_parquet,
)

CITY_KEYS = ["city"]
FIRST_DAY = date(2026, 1, 1)
SPIKE_PERIOD = Period.parse("2026-01-15..2026-01-22")
NOISY_SERIES = np.random.default_rng(0).poisson(200 + 2 * np.arange(60))


def day(number):
    return FIRST_DAY + timedelta(number - 1)


def test_smoothing_forecast_and_scores_match_worked_example(spark):
    series_df = create_time_series_df(spark, {"A": [10, 12, 14, 13, 14, 15, 13]})
    states_df = apply_smoothing(
        split_at_cutoff(series_df, day(5))[0], CITY_KEYS
    ).select("fitted", "trend_level", "local_slope")
    assert_rows_equal(
        states_df,
        [
            (None, 10.0, 0.0),
            (10.0, 11.0, 0.5),
            (11.4, 12.7, 1.05),
            (13.54, 13.27, 0.705),
        ],
    )
    forecast_df = prediction.smoothed_forecast(series_df, CITY_KEYS, day(5), horizon=3)
    assert_rows_equal(
        forecast_df.select("h", "prediction"),
        [(1, 13.834), (2, 14.2852), (3, 14.64616)],
    )
    scores = validation.score_dampings(
        series_df, CITY_KEYS, plan=SplitPlan(4, 1, 3), tenths=[8]
    ).first()
    expected = {"smape": 0.059944, "wmape": 0.060166, "mape": 0.062046, "mse": 1.082779}
    expected |= {"rmse": 1.040567, "mae": 0.84232, "rmsse": 0.600772}
    assert {name: scores[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_undamped_trend_extrapolates_linearly(spark):
    values = [10, 12, 14]
    series_df = create_time_series_df(spark, {"A": values})
    reference = ReferenceDampedTrend(values, 1.0, 0.5, 0.5)
    forecast_df = prediction.smoothed_forecast(
        series_df, CITY_KEYS, day(9), SmoothingParams(phi=1.0), horizon=4
    )
    assert_rows_equal(
        forecast_df.select("h", "prediction"),
        [(h, float(reference.ahead(h))) for h in range(1, 5)],
    )


@pytest.mark.parametrize(
    ("plan", "splits"), [("14,1,30", 47), ("7,7,30,rolling", 8), ("7,1,30", 54)]
)
def test_split_counts(spark, plan, splits):
    series_df = create_time_series_df(
        spark, {"long": range(90), "too short": range(36)}
    )
    splits_df = summarize_splits(series_df, CITY_KEYS, SplitPlan.parse(plan))
    assert_rows_equal(
        splits_df.select("city", "split_no"),
        [("long", split_no) for split_no in range(splits)],
    )


def test_upsert_is_idempotent_for_already_processed_days(spark):
    series_df = create_time_series_df(
        spark, {"A": NOISY_SERIES, "B": NOISY_SERIES[:10]}
    )
    initial_df = apply_smoothing(
        split_at_cutoff(series_df, day(20))[0], CITY_KEYS
    ).drop("fitted")
    updated_df = upsert_states(
        initial_df, split_at_cutoff(series_df, day(8))[1], CITY_KEYS
    )
    assert_rows_equal(
        get_latest_states(updated_df, CITY_KEYS),
        compute_final_states(series_df, CITY_KEYS).collect(),
    )
    assert_rows_equal(
        upsert_states(initial_df, split_at_cutoff(series_df, day(5))[0], CITY_KEYS),
        initial_df.collect(),
    )


def test_upsert_resumes_from_stored_state_before_first_changed_day(spark):
    state_columns = {"trend_level": F.lit(100.0), "local_slope": F.lit(0.0)}
    states_df = create_time_series_df(spark, {"A": [1, 1, 1]}).withColumns(
        state_columns
    )
    updated_df = upsert_states(
        states_df, create_time_series_df(spark, {"A": [0]}, day(3)), CITY_KEYS
    )
    assert [row.trend_level for row in updated_df.orderBy("day").collect()] == [
        100,
        100,
        50,
    ]


@pytest.mark.parametrize("ingested", [False, True], ids=["raw log", "ingested log"])
def test_incremental_refresh_with_late_data_matches_full_recompute(
    spark, tmp_path, ingested
):
    rng = np.random.default_rng(0)
    samples = zip(
        rng.integers(1, 20, 90),
        rng.choice([0, 0, 3, 9], 90),
        rng.choice(list("AAB"), 90),
    )
    rows = [(day(int(n)), day(int(n + delay)), str(city)) for n, delay, city in samples]
    rows += [
        (day(2), day(25), "late town"),
        (day(9), day(9), "C"),
        (day(4), day(13), "C"),
    ]
    feed_path = str(tmp_path / "feed")
    states_path = str(tmp_path / "states")
    for start, end in pairwise(map(day, (1, 6, 12, 18, 30))):
        batch = [row for row in rows if start <= row[1] < end]
        actions = [
            action(1, str(event_day), loaded_at=str(load_day), city=city)
            for event_day, load_day, city in batch
        ]
        if ingested:
            ingest_feed(
                spark,
                write_parquet(tmp_path / "in", actions, schemas.FEED_SCHEMA),
                feed_path,
                str(end),
            )
        else:
            write_parquet(f"{feed_path}/{end}.parquet", actions, schemas.FEED_SCHEMA)
        expected_df = compute_final_states(
            daily_series(read_feed(spark, feed_path), CITY_KEYS, end), CITY_KEYS
        )
        refreshed_df = refresh_states(spark, feed_path, states_path, end).drop(
            "next_day_prediction"
        )
        assert_rows_equal(refreshed_df, expected_df.collect())


def test_in_sample_intervals_have_90_percent_coverage_on_simulated_data(spark):
    errors = 20 * np.random.default_rng(0).standard_t(8, (12, 200))
    random_walks = 5000 + errors + 0.4 * (errors.cumsum(axis=1) - errors)
    series_df = create_time_series_df(spark, dict(zip("ABCDEFGHIJKL", random_walks)))
    rows = validation.predict_in_sample(series_df, CITY_KEYS, MAP, day(1)).collect()
    assert np.mean([row.actual < row.band_low for row in rows]) == pytest.approx(
        0.05, abs=0.012
    )
    assert np.mean([row.actual > row.band_high for row in rows]) == pytest.approx(
        0.05, abs=0.012
    )


def test_refresh_supports_arbitrary_cutoffs_and_is_idempotent(spark, tmp_path):
    rows = [
        action(1, f"2026-01-{number:02}", city="A") for number in (1, 1, 2, 9, 9, 9)
    ]
    feed_path = write_parquet(tmp_path / "feed", rows, schemas.FEED_SCHEMA)
    states_path = str(tmp_path / "states")
    for cutoff in (2, 5, 7, 12):
        refresh_states(spark, feed_path, states_path, day(cutoff))
    files = list_parquet_files(states_path)
    reference = ReferenceDampedTrend([2, 1, 0, 0, 0, 0, 0, 0, 3], 0.8, 0.5, 0.5)
    expected = (
        "A",
        day(9),
        9,
        float(reference.level),
        float(reference.slope),
        float(reference.ahead(1)),
    )
    assert_rows_equal(
        refresh_states(spark, feed_path, states_path, day(12)), [expected]
    )
    assert list_parquet_files(states_path) == files


def test_regressor_coefficient_recovers_injected_spike(spark):
    spiked = NOISY_SERIES + 500 * np.isin(np.arange(1, 61), range(15, 23))
    series_df = with_period_flag(
        create_time_series_df(spark, {"A": spiked, "B": spiked[:10], "C": [1] * 6}),
        SPIKE_PERIOD,
    )
    betas = {row.city: row.beta for row in fit(series_df, CITY_KEYS, MAP_REG).collect()}
    assert betas == {"A": [pytest.approx(500, abs=20)], "B": [0.0]}


def test_forecasts_and_backtests_apply_multiple_regressors(spark):
    model = TrendModel("weekly", 0.5, ("monday", "sunday"))
    flags = {
        "monday": F.expr("int(weekday(day) = 0)"),
        "sunday": F.expr("int(weekday(day) = 6)"),
    }
    series_df = (
        create_time_series_df(spark, {"A": NOISY_SERIES})
        .drop("city")
        .withColumns(flags)
    )
    series_df = series_df.withColumn(
        "actions", F.expr("actions + 1000 * monday - 150 * sunday")
    )
    params_df = fit(series_df, [], model)
    assert params_df.first().beta == pytest.approx([1000, -150], abs=20)
    future_df = make_future_frame(series_df, [], 7).withColumns(flags)
    for row in prediction.forecast_with_bands(
        params_df, future_df, [], model
    ).collect():
        assert row.regression == pytest.approx(
            1000 * row.monday - 150 * row.sunday, abs=20
        )
        assert row.trend == pytest.approx(200 + 2 * (59 + row.h), abs=20)
    scores_df = validation.compute_forecast_scores(
        validation.backtest(series_df, [], model, SplitPlan(30, 5, 7)), []
    )
    assert scores_df.first().mae < 25


@pytest.mark.parametrize("model", [MAP, MCMC], ids=lambda model: model.name)
def test_fit_depends_only_on_own_series_and_seed(spark, model):
    def fit_city_a(values_by_city, seed):
        return sorted(
            fit(create_time_series_df(spark, values_by_city), CITY_KEYS, model, seed)
            .filter("city = 'A'")
            .collect()
        )

    all_cities = {"A": NOISY_SERIES[:30]} | {
        f"other {offset}": NOISY_SERIES[offset:] for offset in range(20)
    }
    assert fit_city_a({"A": NOISY_SERIES[:30]}, 1) == fit_city_a(all_cities, 1)
    assert (fit_city_a(all_cities, 1) != fit_city_a(all_cities, 2)) == (
        model.sampler is not None
    )


def test_backtest_split_uses_only_its_training_window(spark):
    def predict_second_split(values):
        backtest_df = validation.backtest(
            create_time_series_df(spark, {"A": values}),
            CITY_KEYS,
            MCMC,
            SplitPlan(7, 7, 30, True),
        )
        return sorted(
            backtest_df.filter("split_no = 1").select("h", "prediction").collect()
        )

    perturbed = np.where(
        (7 <= np.arange(60)) & (np.arange(60) < 14), NOISY_SERIES, NOISY_SERIES * 50
    )
    assert len(predict_second_split(NOISY_SERIES)) == 30
    assert predict_second_split(NOISY_SERIES) == predict_second_split(perturbed)


@pytest.mark.parametrize("model", [MAP_REG, MCMC_REG], ids=lambda model: model.name)
def test_holdout_trains_only_on_days_before_cutoff(spark, model):
    def predict_holdout(values):
        series_df = with_period_flag(
            create_time_series_df(spark, {"A": values}), SPIKE_PERIOD
        )
        return sorted(
            validation.holdout(series_df, CITY_KEYS, model, day(41))
            .drop("actual")
            .collect()
        )

    assert len(predict_holdout(NOISY_SERIES)) == 20
    assert predict_holdout(NOISY_SERIES) == predict_holdout(
        np.where(np.arange(60) < 40, NOISY_SERIES, 0)
    )


def test_backtest_matches_direct_fit_on_same_training_window(spark):
    series_df = with_period_flag(
        create_time_series_df(spark, {"A": NOISY_SERIES[:28]}), SPIKE_PERIOD
    )
    backtest_df = validation.backtest(
        series_df, CITY_KEYS, MAP_REG, SplitPlan(18, 1, 10)
    )
    params_df = fit(split_at_cutoff(series_df, day(19))[0], CITY_KEYS, MAP_REG)
    expected_df = with_period_flag(
        prediction.trend_forecast(params_df, 10), SPIKE_PERIOD
    ).select("day", F.col("trend") + prediction.regression_term(MAP_REG.regressors))
    assert_rows_equal(backtest_df.select("day", "prediction"), expected_df.collect())


def test_tuning_writes_scores_models_and_forecasts(spark, tmp_path):
    series_df = create_time_series_df(
        spark, {"long": NOISY_SERIES[:46], "short": NOISY_SERIES[:10]}
    )
    tune_and_forecast(series_df, str(tmp_path))
    row_counts = {
        table.name: spark.read.parquet(str(table)).count()
        for table in tmp_path.iterdir()
    }
    assert row_counts == {
        "damping_scores": 9,
        "best_damping": 1,
        "models": 2,
        "forecasts": 60,
    }
