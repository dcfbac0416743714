"""Test the trend estimators against the model equations, known parameters and importance sampling."""

import math

import numpy as np
import pytest

from tallywick.operators.forecast import estimation
from tallywick.operators.forecast.estimation import find_modes, sample_posteriors
from tests.helpers import ReferenceDampedTrend

PARAMETER_NAMES = ("rho_l", "rho_b", "trend_slope", "beta", "obs_sigma", "nu")


def simulate_window(days, phi, rho_l, rho_b, trend_slope, beta, obs_sigma, seed=0):
    """Simulate a window from the model, with a binary regressor active for 8 of every 40 days."""
    flags = (np.arange(days) % 40 >= 32) * 1.0
    level, slope, values = 1000.0, 0.0, []
    for day, error in enumerate(
        obs_sigma * np.random.default_rng(seed).standard_t(10, days)
    ):
        values.append(
            trend_slope * (day + 1) + beta * flags[day] + level + phi * slope + error
        )
        level += phi * slope + rho_l * error
        slope = phi * slope + rho_b * rho_l * error
    return np.array([values, flags])


def modes(windows, phi=0.6):
    return find_modes(windows, np.full(len(windows), phi))


def draws(windows, seeds=None, phi=0.6, kept=250):
    seeds = seeds or range(len(windows))
    return sample_posteriors(windows, np.full(len(windows), phi), seeds, 4, 500, kept)


def reference_log_posterior(
    window, phi, rho_l, rho_b, trend_slope, beta, obs_sigma, nu
):
    """Compute the reference log posterior, with the noise scale parameterized as log(scale - floor)."""
    values, flags = window
    mean_abs_diff = np.abs(np.diff(values)).mean()
    errors = np.array(
        ReferenceDampedTrend(values, phi, rho_l, rho_b, trend_slope, beta, flags).errors
    )
    log_norm = (
        math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - math.log(obs_sigma * nu**0.5)
    )
    log_likelihood = np.sum(
        log_norm - (nu + 1) / 2 * np.log1p((errors / obs_sigma) ** 2 / nu)
    )
    return (
        log_likelihood
        - (trend_slope / (estimation.TREND_PRIOR_SCALE * values.mean())) ** 2 / 2
        - (beta / (estimation.REGRESSOR_PRIOR_SCALE * values.mean())) ** 2 / 2
        + math.log(obs_sigma / mean_abs_diff - estimation.MIN_SIGMA)
        - math.log1p((obs_sigma / mean_abs_diff) ** 2)
    )


@pytest.mark.parametrize("estimator", [modes, draws])
def test_recovers_true_parameters(estimator):
    estimates = estimator([simulate_window(600, 0.6, 0.4, 0.3, 5.0, 300.0, 20.0)])
    medians = {name: np.median(values) for name, values in estimates.items()}
    assert medians["rho_l"] == pytest.approx(0.4, abs=0.15)
    assert medians["trend_slope"] == pytest.approx(5.0, abs=1.5)
    assert medians["beta"] == pytest.approx(300.0, abs=12)
    assert medians["obs_sigma"] == pytest.approx(20.0, rel=0.12)


@pytest.mark.parametrize(("estimator", "precision"), [(modes, 1e-9), (draws, 1e-4)])
def test_final_states_match_reference_model(estimator, precision):
    windows = [
        simulate_window(days, 0.6, 0.5, 0.5, 2.0, 100.0, 20.0, days)
        for days in (7, 35, 90)
    ]
    estimates = estimator(windows)
    for index, (values, flags) in enumerate(windows):
        last_draw = {name: array[index, -1].item() for name, array in estimates.items()}
        reference = ReferenceDampedTrend(
            values, 0.6, *[last_draw[name] for name in PARAMETER_NAMES[:4]], flags
        )
        state = (last_draw["last_level"], last_draw["last_slope"], last_draw["mae"])
        assert state == pytest.approx(
            (reference.level, reference.slope, reference.mae), precision, precision
        )


@pytest.mark.parametrize("seed", range(6))
def test_mode_is_local_maximum(seed):
    window = simulate_window(60, 0.6, seed / 6, 0.3, 3.0, 150.0, 25.0, seed)
    estimates = modes([window])
    rng = np.random.default_rng(seed)
    mode = np.array([estimates[name].item() for name in PARAMETER_NAMES])
    low = [0, 0, -np.inf, -np.inf, 1, estimation.MIN_NU]
    high = [1, 1, np.inf, np.inf, np.inf, estimation.MAX_NU]
    offsets = (
        rng.normal(size=(400, 6)) * [0.1, 0.3, 0.5, 5, 2, 5] * rng.random((400, 1))
    )
    best = max(
        reference_log_posterior(window, 0.6, *point)
        for point in np.clip(mode + offsets, low, high)
    )
    assert best <= reference_log_posterior(window, 0.6, *mode) + 1e-3


def test_sampler_matches_importance_sampling():
    window = simulate_window(45, 0.6, 0.4, 0.3, 3.0, 150.0, 25.0)
    rng = np.random.default_rng(0)
    posterior = draws([window], kept=4000)
    chains = np.array([posterior[name].ravel() for name in PARAMETER_NAMES]).T
    points = rng.uniform(
        [0, 0, 0, 0, 0, estimation.MIN_NU],
        [1, 1, 0, 0, 0, estimation.MAX_NU],
        (30_000, 6),
    )
    offsets = rng.normal(size=(len(points), 3))
    points[:, 2:5] = (
        chains[:, 2:5].mean(axis=0) + 1.6 * chains[:, 2:5].std(axis=0) * offsets
    )
    points, offsets = points[points[:, 4] > 1], offsets[points[:, 4] > 1]
    log_weights = np.array(
        [reference_log_posterior(window, 0.6, *point) for point in points]
    )
    log_weights += np.square(offsets).sum(axis=1) / 2 - np.log(points[:, 4])
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(points, axis=0, weights=weights)
    std = np.sqrt(np.average((points - mean) ** 2, axis=0, weights=weights))
    assert (np.abs(chains.mean(axis=0) - mean) < 0.15 * std).all()
    assert chains.std(axis=0) == pytest.approx(std, rel=0.12)


@pytest.mark.xfail(
    strict=True, reason="250 draws are too few where the level rate is nearly 0"
)
def test_chains_converge_on_series_with_extreme_outliers():
    windows = [
        simulate_window(90, 0.8, 0.3, 0.05, 3.0, 400.0, 20.0, seed)
        for seed in range(40)
    ]
    for window in windows:
        window[0, [20, 32, 61]] += [250, 600, -300]
    posterior, r_hats = draws(windows, phi=0.8), []
    for name in PARAMETER_NAMES:
        split_chains = posterior[name].reshape(len(windows), 8, 125)
        between_var = split_chains.mean(2).var(1, ddof=1)
        within_var = split_chains.var(2, ddof=1).mean(1)
        r_hats.append(np.sqrt(124 / 125 + between_var / within_var))
    assert np.mean(np.max(r_hats, axis=0) < 1.1) >= 0.9


def test_estimates_are_independent_of_other_windows_in_batch():
    short, long = (
        simulate_window(days, 0.6, 0.4, 0.3, 3.0, 150.0, 25.0, days)
        for days in (20, 90)
    )
    for single, batched in [
        (modes([short]), modes([long, short])),
        (draws([short], [5]), draws([long, short], [9, 5])),
    ]:
        assert all(np.array_equal(single[name][0], batched[name][1]) for name in single)


@pytest.mark.parametrize("estimator", [modes, draws])
def test_degenerate_series_give_finite_values(estimator):
    degenerate_series = [
        np.zeros(30),
        np.full(7, 1e12),
        np.arange(60.0),
        np.eye(40)[20] * 1e9,
        np.arange(9) % 2.0,
    ]
    windows = [
        np.array([values, np.full(len(values), index % 2)])
        for index, values in enumerate(degenerate_series)
    ]
    with np.errstate(over="raise", divide="raise", invalid="raise"):
        estimates = estimator(windows)
    assert all(np.isfinite(values).all() for values in estimates.values())
    assert all(
        ((0 <= estimates[rate]) & (estimates[rate] <= 1)).all()
        for rate in ("rho_l", "rho_b")
    )
    assert (estimates["obs_sigma"] > 0).all()
    assert (estimates["beta"] == 0).all()
    assert np.median(estimates["last_level"][1]) == pytest.approx(1e12, abs=1)
