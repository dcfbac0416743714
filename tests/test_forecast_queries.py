"""Test fitted forecasts against the model equations and naive baselines (no reference SQL)."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pytest

from tallywick.operators.forecast.estimation import find_modes
from tallywick.plans.forecast_study import run_forecast_study
from tallywick.queries import forecasts, forecasts_sql
from tallywick.queries.app_data import AppData
from tallywick.queries.calendar import CAMPAIGN, FORECAST_START, HOLDOUT_START
from tests.helpers import (
    ReferenceDampedTrend,
    action,
    assert_matches_sql,
    assert_rows_equal,
    group_rows,
    run_queries_concurrently,
    run_duckdb_query,
    write_tables,
)

FITTED_QUERIES = [
    forecasts.activity_forecast_study,
    forecasts.trend_fit_map,
    forecasts.trend_fit_map_regressor,
    forecasts.forecast_map_intervals,
    forecasts.forecast_components,
    forecasts.planned_period_forecast,
    forecasts.posterior_draws,
    forecasts.posterior_trace_check,
    forecasts.posterior_summary,
    forecasts.forecast_posterior_intervals,
    forecasts.backtest_expanding,
    forecasts.backtest_rolling,
    forecasts.backtest_error_by_horizon,
    forecasts.damping_grid_search,
    forecasts.forecast_model_comparison,
    forecasts.forecast_holdout,
    forecasts.forecast_in_sample_check,
    forecasts.tuned_forecast,
    forecasts.forecast_tuning_plans,
]
HORIZON_STEPS = list(range(1, 31))


@dataclass
class CitySeries:
    days: list[date]
    values: np.ndarray
    calendar_flags: np.ndarray

    @property
    def campaign_flags(self):
        return np.array([CAMPAIGN.start <= day <= CAMPAIGN.end for day in self.days])

    @property
    def change(self):
        """Mean absolute daily change, which is the one-step MAE of the naive forecast."""
        return np.abs(np.diff(self.values)).mean()

    def trend(self, phi, params, flags=0.0):
        beta = params["beta"] if "beta" in params else 0.0
        return ReferenceDampedTrend(
            self.values,
            phi,
            params["rho_l"],
            params["rho_b"],
            params["trend_slope"],
            beta,
            flags,
        )

    def is_followed_by(self, trend, factor=1.2):
        return len(self.days) < 30 or trend.mae <= factor * self.change

    def splits(self, min_train):
        """Return the test values and the last training value of each expanding-window split."""
        train_ends = range(min_train, len(self.days) - 29)
        windows = np.array([self.values[end - 1 : end + 30] for end in train_ends])
        return windows[:, 1:], windows[:, :1]

    def backtest(self, phi, min_train=14, step=1, horizon=30, rolling=False):
        """Return actuals and predictions per split for the no-regressor model, without Spark."""
        train_ends = range(min_train, len(self.days) - horizon + 1, step)
        windows = [
            self.values[None, end - min_train if rolling else 0 : end]
            for end in train_ends
        ]
        modes = find_modes(windows, np.full(len(windows), phi))
        fitted = zip(
            windows, *(modes[name][:, 0] for name in ("rho_l", "rho_b", "trend_slope"))
        )
        trends = [
            ReferenceDampedTrend(window[0], phi, *parameters)
            for window, *parameters in fitted
        ]
        predicted = [[trend.ahead(h + 1) for h in range(horizon)] for trend in trends]
        return np.array(
            [self.values[end : end + horizon] for end in train_ends]
        ), np.array(predicted)


def smape(actual, predicted):
    return np.mean(
        2 * np.abs(actual - predicted) / (np.abs(actual) + np.abs(predicted))
    )


def split_r_hat(chains):
    halves = np.reshape(chains, (8, 125))
    return np.sqrt(
        124 / 125 + halves.mean(axis=1).var(ddof=1) / halves.var(axis=1, ddof=1).mean()
    )


@pytest.fixture(scope="module")
def cities(sample_dir):
    rows = run_duckdb_query(sample_dir, forecasts_sql.DAILY_SERIES)[1]
    columns = {
        city: list(zip(*city_rows))
        for city, city_rows in group_rows(rows, 0, order=1).items()
    }
    return {
        city: CitySeries(list(days), *map(np.array, rest))
        for city, (_, days, *rest) in columns.items()
    }


@pytest.fixture(scope="module")
def draws(spark, sample_dir):
    draws_pdf = (
        forecasts.posterior_draws(spark, sample_dir)
        .toPandas()
        .sort_values(["chain", "draw"])
    )
    return dict(list(draws_pdf.groupby(["city", "model"])))


@pytest.fixture(scope="module")
def grid(spark, sample_dir):
    rows = forecasts.damping_grid_search(spark, sample_dir).collect()
    return group_rows(rows, "city", "model", order="damping_tenths")


def check_horizon_and_group_by_city(df, cities, *keys):
    """Yield each city's series and sorted forecast rows, asserting they cover the next 30 days."""
    groups = group_rows(df.collect(), "city", *keys, order="day")
    assert {rows[0].city for rows in groups.values()} == set(cities)
    for rows in groups.values():
        city = cities[rows[0].city]
        assert [row.day for row in rows] == [
            city.days[-1] + timedelta(h) for h in HORIZON_STEPS
        ]
        yield city, rows


@pytest.fixture(scope="module")
def hard_cases(request, spark, awkward_dir, empty_dir):
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    yield from run_queries_concurrently(
        request, lambda query, tables: query(spark, data_dirs[tables]).collect()
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("query", FITTED_QUERIES, ids=lambda query: query.__name__)
def test_edge_cases_return_finite_values_and_empty_input_returns_no_rows(
    hard_cases, query, tables
):
    rows = hard_cases[query, tables].result()
    assert bool(rows) == (tables == "awkward")
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize(
    ("query", "phi"),
    [(forecasts.trend_fit_map, 0.6), (forecasts.trend_fit_map_regressor, 0.1)],
)
def test_map_fits_match_reference_model(spark, sample_dir, cities, query, phi):
    rows = query(spark, sample_dir).collect()
    assert sorted(row.city for row in rows) == sorted(cities)
    for row in rows:
        city = cities[row.city]
        trend = city.trend(phi, row, city.campaign_flags)
        assert (row.n_days, row.last_day, row.phi) == (
            len(city.days),
            city.days[-1],
            phi,
        )
        assert (row.last_level, row.last_slope, row.mae) == pytest.approx(
            (trend.level, trend.slope, trend.mae), rel=1e-9, abs=1e-9
        )
        assert city.is_followed_by(trend) and 0.3 <= row.obs_sigma / row.mae <= 2


def test_map_intervals_cover_90_percent_of_simulated_paths(spark, sample_dir, cities):
    rng = np.random.default_rng(0)
    for city, rows in check_horizon_and_group_by_city(
        forecasts.forecast_map_intervals(spark, sample_dir), cities
    ):
        params = rows[0]
        trend = city.trend(0.6, params)
        assert [row.prediction for row in rows] == pytest.approx(
            list(map(trend.ahead, HORIZON_STEPS))
        )
        level = slope = 0.0
        for row, errors in zip(
            rows, params.obs_sigma * rng.standard_t(params.nu, (30, 20_000))
        ):
            simulated = row.prediction + level + 0.6 * slope + errors
            fractions_below = [
                (simulated < bound).mean() for bound in (row.band_low, row.band_high)
            ]
            assert fractions_below == pytest.approx([0.05, 0.95], abs=0.03)
            level = level + 0.6 * slope + params.rho_l * errors
            slope = 0.6 * slope + params.rho_b * params.rho_l * errors


def test_planned_periods_add_regressor_effect_to_baseline(spark, sample_dir, cities):
    periods = run_duckdb_query(
        sample_dir,
        "SELECT start_day, end_day FROM unusual_periods WHERE start_day <= end_day",
    )[1]
    for city, rows in check_horizon_and_group_by_city(
        forecasts.planned_period_forecast(spark, sample_dir), cities
    ):
        trend = city.trend(0.1, rows[0], city.calendar_flags)
        assert city.is_followed_by(trend)
        assert (rows[0].beta != 0) == city.calendar_flags.any()
        for h, row in zip(HORIZON_STEPS, rows):
            assert row.unusual_day == any(
                start <= row.day <= end for start, end in periods
            )
            assert row.baseline == pytest.approx(trend.ahead(h))
            assert row.prediction == pytest.approx(
                row.baseline + row.beta * row.unusual_day
            )


def test_posterior_draws(cities, draws):
    assert set(draws) == {
        (city, model) for city in cities for model in ("mcmc", "mcmc_reg")
    }
    for (name, model), sample in draws.items():
        city, medians = cities[name], sample.median(numeric_only=True)
        assert list(zip(sample.chain, sample.draw)) == [
            (c, d) for c in range(1, 5) for d in range(1, 251)
        ]
        assert sample.rho_l.between(0, 1).all() and sample.rho_b.between(0, 1).all()
        assert (sample.groupby("chain").obs_sigma.nunique() > 30).all()
        assert sample.groupby("chain").obs_sigma.mean().nunique() == 4
        assert sample.beta.any() == (model == "mcmc_reg" and city.campaign_flags.any())
        assert 0.3 <= medians.obs_sigma / city.change <= 1.6
        assert city.is_followed_by(city.trend(0.8, medians, city.campaign_flags), 1.3)


def test_trace_diagnostics(spark, sample_dir, cities, draws):
    diagnostics = group_rows(
        forecasts.posterior_trace_check(spark, sample_dir).collect(),
        "city",
        order="chain",
    )
    assert set(diagnostics) == set(cities)
    for name, chains in diagnostics.items():
        traces = np.array([row.trace for row in chains])
        assert traces.ravel().tolist() == draws[name, "mcmc"].obs_sigma.tolist()
        r_hat = split_r_hat(traces)
        for row, trace in zip(chains, traces):
            actual = (row.n_draws, row.trace_mean, row.trace_var, row.r_hat)
            assert actual == pytest.approx(
                (250, trace.mean(), trace.var(ddof=1), r_hat)
            )
            assert row.converged == (r_hat < 1.1)
    assert np.median([chains[0].r_hat for chains in diagnostics.values()]) < 1.1


def test_posterior_summary(spark, sample_dir, cities, draws):
    rows = forecasts.posterior_summary(spark, sample_dir).collect()
    assert len(rows) == 6 * len(cities)
    for row in rows:
        values = draws[row.city, row.model][row.parameter].to_numpy()
        expected = np.percentile(values, [5, 50, 95])
        assert [row.interval_low, row.median, row.interval_high] == pytest.approx(
            expected
        )
        if values.any():
            assert row.r_hat == pytest.approx(split_r_hat(values))
            assert row.converged == (row.r_hat < 1.1)
        else:
            assert (row.parameter, row.r_hat, row.converged) == ("beta", None, None)
    assert np.mean([row.converged is not False for row in rows]) > 0.9


def test_forecast_components(spark, sample_dir, cities, draws):
    components = group_rows(
        forecasts.forecast_components(spark, sample_dir).collect(),
        "city",
        "model",
        order="day",
    )
    assert set(components) == {
        (city, model) for city in cities for model in ("map", "mcmc_reg")
    }
    for (name, model), rows in components.items():
        city = cities[name]
        trend = city.trend(
            {"map": 0.6, "mcmc_reg": 0.8}[model], rows[0], city.campaign_flags
        )
        expected = [*(city.values[1:] - trend.errors), *map(trend.ahead, HORIZON_STEPS)]
        assert rows[0].day == city.days[1] and city.is_followed_by(trend, 1.3)
        assert [row.prediction for row in rows] == pytest.approx(expected)
        assert [row.unusual_day for row in rows] == [
            *city.campaign_flags[1:],
            *[0] * 30,
        ]
        for row in rows:
            assert (row.seasonality, row.regression) == (0, row.beta * row.unusual_day)
            assert row.trend + row.regression == pytest.approx(row.prediction)
        if model == "mcmc_reg":
            medians = draws[name, model][
                ["rho_l", "rho_b", "trend_slope", "beta"]
            ].median()
            assert [rows[0][key] for key in medians.index] == pytest.approx(
                list(medians)
            )


def test_forecast_includes_remaining_campaign_days_when_series_ends_mid_campaign(
    spark, tmp_path
):
    rows = [
        action(user, f"2026-01-{day:02}", city="A")
        for day in range(1, 19)
        for user in range(10 + day % 3 + 50 * (day >= CAMPAIGN.start.day))
    ]
    data_dir = write_tables(tmp_path, feed_actions=rows)
    for row in (
        forecasts.forecast_components(spark, data_dir)
        .where("model = 'mcmc_reg'")
        .collect()
    ):
        assert row.unusual_day == (CAMPAIGN.start <= row.day <= CAMPAIGN.end)
        assert row.regression == pytest.approx(50 * row.unusual_day, abs=3)
    study_rows = forecasts.activity_forecast_study(spark, data_dir).collect()
    assert len(study_rows) == 120 and {row.backtest_mape for row in study_rows} == {
        None
    }
    assert {row.model for row in study_rows if row.recommended} == {"map"}


def test_posterior_predictive_intervals(spark, sample_dir, cities):
    df = forecasts.forecast_posterior_intervals(spark, sample_dir)
    assert df.count() == 2 * 30 * len(cities)
    for city, rows in check_horizon_and_group_by_city(df, cities, "model"):
        assert all(row.band_low < row.prediction < row.band_high for row in rows)
        assert 1 <= (rows[0].band_high - rows[0].band_low) / city.change <= 7
        recent = city.values[-14:]
        margin = 2 * city.change
        assert recent.min() - margin <= rows[0].prediction <= recent.max() + margin


@pytest.mark.parametrize(
    ("query", "min_train", "step"),
    [(forecasts.backtest_expanding, 14, 1), (forecasts.backtest_rolling, 7, 7)],
)
def test_backtest_mae_is_within_tolerance_of_naive_baseline(
    spark, sample_dir, cities, query, min_train, step
):
    rows = query(spark, sample_dir).collect()
    n_splits = sum(
        len(range(min_train, len(city.days) - 29, step)) for city in cities.values()
    )
    assert (
        len(rows)
        == len({(row.city, row.split_no, row.h) for row in rows})
        == 30 * n_splits
    )
    abs_errors = []
    for row in rows:
        city, last_train_idx = cities[row.city], min_train + step * row.split_no - 1
        assert (row.day, row.actual) == (
            city.days[last_train_idx + row.h],
            city.values[last_train_idx + row.h],
        )
        abs_errors.append(
            (
                row.h,
                abs(row.actual - row.prediction),
                abs(row.actual - city.values[last_train_idx]),
            )
        )
    h, model_errors, naive_errors = np.transpose(abs_errors)
    assert model_errors.mean() <= 1.3 * naive_errors.mean()
    assert model_errors[h == 1].mean() <= 1.3 * naive_errors[h == 1].mean()


def test_errors_by_horizon(spark, sample_dir, cities):
    errors = group_rows(
        forecasts.backtest_error_by_horizon(spark, sample_dir).collect(),
        "city",
        order="h",
    )
    assert set(errors) == {
        name for name, city in cities.items() if len(city.days) >= 44
    }
    for name, rows in errors.items():
        actual, naive = cities[name].splits(14)
        assert [row.naive_mae for row in rows] == pytest.approx(
            np.abs(actual - naive).mean(axis=0)
        )
        assert all(row.n_splits == len(actual) and row.relative_mae < 2 for row in rows)
        expected_mae = np.abs(np.subtract(*cities[name].backtest(0.6))).mean(axis=0)
        assert [row.mae for row in rows] == pytest.approx(expected_mae)
        assert [row.relative_mae * row.naive_mae for row in rows] == pytest.approx(
            expected_mae
        )


def test_damping_grid_search(cities, grid):
    eligible_cities = [name for name, city in cities.items() if len(city.days) >= 44]
    assert set(grid) == {
        (name, model) for name in eligible_cities for model in ("map", "map_reg")
    }
    for (name, _), rows in grid.items():
        actual, naive = cities[name].splits(14)
        assert [row.damping_tenths for row in rows] == list(range(1, 10))
        assert {row.n_splits for row in rows} == {len(actual)}
        best = min(rows, key=lambda row: row.smape)
        assert [row for row in rows if row.is_best] == [best]
        assert best.smape <= 1.3 * np.mean(
            2 * np.abs(actual - naive) / (actual + naive)
        )


def test_each_damping_factor_is_backtested_separately(cities, grid):
    # Damping has no effect on a fit with no local slope, so scores may tie for some cities.
    models_with_distinct_scores = {
        model
        for (_, model), rows in grid.items()
        if len({row.smape for row in rows}) == 9
    }
    assert models_with_distinct_scores == {"map", "map_reg"}
    for (name, model), rows in grid.items():
        if model == "map":
            expected = [smape(*cities[name].backtest(phi)) for phi in (0.2, 0.9)]
            assert [rows[1].smape, rows[8].smape] == pytest.approx(expected)


def test_tuning_plans(spark, sample_dir, cities, grid):
    df = forecasts.forecast_tuning_plans(spark, sample_dir)
    plans = group_rows(df.collect(), "plan", "city", order="h")
    assert set(plans) == {(plan, name) for plan in ("month", "week") for name in cities}
    for (plan, name), rows in plans.items():
        city, first_row = cities[name], rows[0]
        if plan == "month":
            horizon = 30
            default_phi = 0.1
            n_splits = max(len(city.days) - 43, 0)
            scores = {
                row.damping_tenths / 10: row.smape
                for row in grid.get((name, "map_reg"), [])
            }
        else:
            horizon = 7
            default_phi = 0.6
            n_splits = len(city.days) // 7 - 1
            scores = {
                phi: smape(*city.backtest(phi, 7, 7, 7, True))
                for phi in (0.1, 0.6, 0.8)
            }
            assert first_row.beta == 0
        assert first_row.grid_smape == pytest.approx(
            list(scores.values()) or [None] * 9
        )
        best_phi = min(
            scores, key=lambda phi: round(scores[phi], 9), default=default_phi
        )
        assert (first_row.n_splits, first_row.phi) == (n_splits, best_phi)
        trend = city.trend(first_row.phi, first_row, city.campaign_flags)
        assert city.is_followed_by(trend) and rows[-1].day == city.days[-1] + timedelta(
            horizon
        )
        expected = list(map(trend.ahead, HORIZON_STEPS[:horizon]))
        assert [row.prediction for row in rows] == pytest.approx(expected)


@pytest.fixture(scope="module")
def sparse(tmp_path_factory):
    """Return hundreds of sparse city series (about 0.2 actions a day) and their data directory."""
    rng = np.random.default_rng(0)
    series = [[1, *rng.poisson(0.2, days), 1] for days in rng.integers(28, 42, 300)]
    series.append(list(map(int, "1001000011000011110000010000001")))
    series_by_city, rows = {}, []
    for name, values in enumerate(series):
        days = [date(2026, 1, 1) + timedelta(n) for n in range(len(values))]
        series_by_city[str(name)] = CitySeries(
            days, np.array(values), np.zeros(len(values))
        )
        rows += [action(1, str(day), city=str(name)) for day in np.repeat(days, values)]
    return series_by_city, write_tables(
        tmp_path_factory.mktemp("sparse"), feed_actions=rows
    )


@pytest.mark.parametrize(
    ("query", "condition", "phi", "factor"),
    [
        (forecasts.forecast_map_intervals, "true", 0.6, 1.2),
        (forecasts.planned_period_forecast, "true", 0.1, 1.2),
        (forecasts.tuned_forecast, "true", 0.6, 1.2),
        (forecasts.trend_fit_map_regressor, "true", 0.1, 1.2),
        (forecasts.forecast_components, "model = 'map'", 0.6, 1.3),
        (forecasts.forecast_components, "model = 'mcmc_reg'", 0.8, 1.3),
    ],
)
def test_sparse_series_stay_within_error_bound(
    spark, sparse, query, condition, phi, factor
):
    series_by_city, data_dir = sparse
    rows = query(spark, data_dir).where(condition).dropDuplicates(["city"]).collect()
    assert len(rows) == len(series_by_city)
    for row in rows:
        city = series_by_city[row.city]
        assert city.is_followed_by(city.trend(phi, row, city.campaign_flags), factor)


def test_in_sample_predictions_match_one_step_fitted_values(
    spark, sample_dir, cities, draws
):
    map_fits = group_rows(
        forecasts.trend_fit_map_regressor(spark, sample_dir).collect(), "city"
    )
    predictions = forecasts.forecast_in_sample_check(spark, sample_dir).collect()
    for (name, model), rows in group_rows(
        predictions, "city", "model", order="day"
    ).items():
        city, is_map = cities[name], model == "map_reg"
        params = (
            map_fits[name][0]
            if is_map
            else draws[name, model].median(numeric_only=True)
        )
        errors = city.trend(0.1 if is_map else 0.8, params, city.campaign_flags).errors
        assert [row.actual - row.prediction for row in rows] == pytest.approx(
            errors[-len(rows) :]
        )
        noise = params["obs_sigma"] * np.random.default_rng(0).standard_t(
            params["nu"], 100_000
        )
        in_interval = np.abs(noise) < rows[0].band_high - rows[0].prediction
        assert in_interval.mean() == pytest.approx(0.9, abs=0.005)


def test_tuned_forecast_uses_best_damping_factor(spark, sample_dir, cities, grid):
    best_phi_by_city = {
        row.city: row.damping_tenths / 10
        for rows in grid.values()
        for row in rows
        if row.is_best and row.model == "map"
    }
    for city, rows in check_horizon_and_group_by_city(
        forecasts.tuned_forecast(spark, sample_dir), cities
    ):
        trend = city.trend(best_phi_by_city.get(rows[0].city, 0.6), rows[0])
        assert rows[0].phi == trend.phi and city.is_followed_by(trend)
        assert [row.prediction for row in rows] == pytest.approx(
            list(map(trend.ahead, HORIZON_STEPS))
        )


def test_model_comparison(spark, sample_dir, cities):
    scores = group_rows(
        forecasts.forecast_model_comparison(spark, sample_dir).collect(),
        "city",
        order="model",
    )
    assert set(scores) == {
        name for name, city in cities.items() if len(city.days) >= 37
    }
    for name, rows in scores.items():
        values, (actual, naive) = cities[name].values, cities[name].splits(7)
        train_diffs = np.concatenate(
            [np.diff(values[: 7 + split]) for split in range(len(actual))]
        )
        assert [row.model for row in rows] == ["map", "map_reg", "mcmc", "mcmc_reg"]
        assert [row for row in rows if row.is_best] == [
            min(rows, key=lambda row: row.mape)
        ]
        for row in rows:
            assert (row.n_splits, row.n_points) == (len(actual), actual.size)
            assert row.wmape == pytest.approx(row.mae / actual.mean())
            assert row.rmsse == pytest.approx(
                np.sqrt(row.mse / np.square(train_diffs).mean())
            )
            assert row.mae <= 1.5 * np.abs(actual - naive).mean()


@pytest.mark.parametrize(
    ("query", "trained_by"),
    [
        (forecasts.forecast_holdout, HOLDOUT_START),
        (forecasts.forecast_in_sample_check, FORECAST_START),
    ],
)
def test_holdout_and_in_sample_predictions(
    spark, sample_dir, cities, query, trained_by
):
    predictions = group_rows(
        query(spark, sample_dir).collect(), "city", "model", order="day"
    )
    eligible_cities = [
        name for name, city in cities.items() if city.days[6] < trained_by
    ]
    assert set(predictions) == {
        (name, model) for name in eligible_cities for model in ("map_reg", "mcmc_reg")
    }
    model_error = naive_error = 0
    for (name, _), rows in predictions.items():
        city = cities[name]
        assert rows[0].day == max(HOLDOUT_START, city.days[1])
        assert [row.actual for row in rows] == list(city.values[-len(rows) :])
        assert all(
            row.band_low < row.prediction < row.band_high
            for row in rows
            if "band_low" in row
        )
        model_error += sum(abs(row.actual - row.prediction) for row in rows)
        naive_error += sum(
            abs(row.actual - city.values[-len(rows) - 1]) for row in rows
        )
    assert model_error <= 1.5 * naive_error


def test_forecast_study_writes_all_tables_and_is_deterministic(
    spark, sample_dir, tmp_path
):
    def read_table(name):
        return spark.read.parquet(str(tmp_path / name))

    feed_path = AppData(spark, sample_dir).feed_path
    study_df = run_forecast_study(
        spark, feed_path, str(tmp_path), FORECAST_START, CAMPAIGN, HOLDOUT_START
    )
    rerun_df = forecasts.activity_forecast_study(spark, sample_dir)
    assert_rows_equal(rerun_df, study_df.select(*rerun_df.columns).collect())

    assert_matches_sql(read_table("series"), sample_dir, forecasts_sql.TOTAL_SERIES)
    expected_counts = {
        "models": 2002,
        "damping_scores": 18,
        "holdout": 42,
        "noise_traces": 8,
        "forecasts": 120,
    }
    assert {
        name: read_table(name).count() for name in expected_counts
    } == expected_counts
    mapes = {row.model: row.mape for row in read_table("model_scores").collect()}
    recent = [row.actions for row in read_table("series").orderBy("day").tail(14)]
    for model, rows in group_rows(study_df.collect(), "model", order="day").items():
        assert rows[0].day == FORECAST_START
        assert min(recent) / 2 <= rows[0].prediction <= 1.5 * max(recent)
        for row in rows:
            assert row.band_low < row.prediction < row.band_high
            assert row.prediction == pytest.approx(
                row.trend + row.seasonality + row.regression
            )
            assert (row.backtest_mape, row.recommended) == (
                mapes[model],
                model == min(mapes, key=mapes.get),
            )
