"""Estimating the damped local trend for the training windows that one task holds.

A window is an array with the values in its first row and a regressor in each further row. All
windows advance together, as the last axis of every other array. They never mix, so a window's
result doesn't depend on which others share its task.

The priors are uniform for both smoothing rates and for ``nu``; normal for the trend slope and the
regression coefficients, relative to the window's mean level; and half-Cauchy for ``obs_sigma``,
relative to the window's mean absolute daily change. That change is the error of repeating
yesterday's value, and parameters with a clearly larger mean one-step error have no prior mass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Each parameter and final state by its name.
Estimates = dict[str, np.ndarray]

# Prior standard deviations as shares of the mean level, and the limits of the noise.
TREND_PRIOR_SCALE = 0.01
REGRESSOR_PRIOR_SCALE = 2.0
MIN_SIGMA = 1e-3
MIN_NU, MAX_NU = 5.0, 40.0
MAX_RELATIVE_ERROR = 1.19

# The rows of a point in parameter space. The first three lie in [0, 1], with ``nu`` on a log scale;
# the trend slope and one coefficient per regressor come last.
_RHO_L, _RHO_B, _NU, _LOG_SIGMA, _TREND = range(5)
_RATES = slice(_NU)
_NOISE = slice(_NU, _TREND)
_COEFFICIENTS = slice(_TREND, None)
_BOUNDED_PARAMS = slice(_LOG_SIGMA)

# The posterior can peak both at a sluggish and at a nimble level, so the search starts from each.
# The last repeats yesterday's value, and so always has prior mass.
_INITIAL_RATES = ((0.1, 0.1), (0.4, 0.7), (1.0, 0.0))
# A search ends when this many sweeps together have raised its log density by less than this.
_PATIENCE, _TOLERANCE = 3, 1e-3
_INITIAL_STEP_SIZE = 0.25
_FINITE_DIFFERENCE_STEP = 1e-4
_TARGET_ACCEPTANCE = 0.3
# Chains step on the log of a rate plus this offset, so their steps are finer where it is small.
_RATE_OFFSET = 0.05
_SWEEPS_PER_REWEIGHTING = 10


def _build_data_matrix(window: np.ndarray, scale: float) -> np.ndarray:
    """One row per day: the scaled value, the day's number and the regressors."""
    values, *regressors = window
    return np.column_stack([values / scale, np.arange(len(values)) + 1, *regressors])


class _Posterior:
    """The posterior of each window, with ``copies`` points in it that can be moved."""

    # The current points, their log densities, the filtered columns at their rates, and whether
    # their errors are small enough to have prior mass.
    point: np.ndarray
    density: np.ndarray
    filtered: np.ndarray
    allowed: np.ndarray

    def __init__(
        self, windows: Sequence[np.ndarray], phi: np.ndarray, copies: int, dtype: type
    ):
        def per_point(per_window: Sequence) -> np.ndarray:
            return np.stack(per_window, axis=-1).repeat(copies, axis=-1)

        scales = [np.abs(np.diff(window[0])).mean() or 1.0 for window in windows]
        columns = list(map(_build_data_matrix, windows, scales))
        changes = [np.diff(days, axis=0) for days in columns]
        prior_shares = np.array(
            [TREND_PRIOR_SCALE] + [REGRESSOR_PRIOR_SCALE] * (len(windows[0]) - 1)
        )
        self.phi = per_point(phi)
        self.scale = per_point(scales)
        self.dtype = dtype
        self.steps = per_point([len(steps) for steps in changes])
        self.last_day = per_point([days[-1] for days in columns])
        self.varies = per_point(
            [steps[:, 1:].any(axis=0) & steps[:, 0].any() for steps in changes]
        )
        self.prior = per_point(
            [prior_shares * max(abs(days[:, 0]).mean(), 1) for days in columns]
        )
        self.shape = (_TREND + len(prior_shares), len(self.phi))

        # Each day's change less the damped change of the day before, padded to the longest window.
        padded = np.zeros((self.steps.max(), len(self.last_day), len(windows)))
        for index, steps in enumerate(changes):
            padded[: len(steps), :, index] = steps
        padded[1:] -= phi * padded[:-1]
        self.changes = padded.astype(dtype).repeat(copies, axis=-1)
        days_left = self.steps - 1 - np.arange(len(padded))[:, None]
        self.observed = (days_left >= 0).astype(dtype)
        self.weights = self.observed.copy()
        self.decay = (self.phi ** np.abs(days_left)).astype(dtype)

    def keep(self, chosen: np.ndarray) -> None:
        """Forget all points but the chosen ones."""
        for name, values in vars(self).items():
            if isinstance(values, np.ndarray):
                setattr(self, name, values.compress(chosen, axis=-1))

    def _filter(self, point: np.ndarray) -> np.ndarray:
        """One-step errors of every column: the level and slope recursion in its ARIMA(1,1,2) form.

        The model's errors are linear in these, so only a change of rates needs a new pass.
        """
        rho_l, rho_b = point[_RATES]
        lags = [1 - rho_l + self.phi * (1 - rho_l * rho_b), self.phi * (rho_l - 1)]
        lag_one, lag_two = np.array(lags, self.dtype)[:, None].repeat(
            len(self.last_day), axis=1
        )
        filtered = self.changes.copy()
        before = 0.0
        last = 0.0
        for today in filtered:
            today += lag_one * last
            today += lag_two * before
            before, last = last, today
        return filtered

    def _errors(self, point: np.ndarray, filtered: np.ndarray) -> np.ndarray:
        trend_slope, *betas = point[_COEFFICIENTS].astype(self.dtype)
        errors = filtered[:, 1] * -trend_slope
        for column, beta in enumerate(betas, start=2):
            errors -= filtered[:, column] * beta
        errors += filtered[:, 0]
        errors *= self.observed
        return errors

    @staticmethod
    def _noise(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            MIN_SIGMA + np.exp(point[_LOG_SIGMA]),
            MIN_NU * (MAX_NU / MIN_NU) ** point[_NU],
        )

    def _filtered_at(self, point: np.ndarray) -> np.ndarray:
        same_rates = np.array_equal(point[_RATES], self.point[_RATES])
        return self.filtered if same_rates else self._filter(point)

    def evaluate(self, point: np.ndarray) -> np.ndarray:
        """The log density at ``point``, up to a constant and as if all errors were allowed."""
        return self._density(point, self._errors(point, self._filtered_at(point)))

    def _density(self, point: np.ndarray, misfit: np.ndarray) -> np.ndarray:
        sigma, nu = self._noise(point)
        misfit *= misfit
        misfit *= (1 / (nu * sigma * sigma)).astype(self.dtype)
        # The series for the log of Student's normalising constant; its error is under 2e-6.
        constant = (-1 / 4 + (1 / 24 - 1 / (20 * nu * nu)) / (nu * nu)) / nu
        return (
            self.steps * (constant - np.log(sigma))
            - (nu + 1) / 2 * np.log1p(misfit, out=misfit).sum(axis=0)
            - np.square(point[_COEFFICIENTS] / self.prior).sum(axis=0) / 2
            + (point[_LOG_SIGMA] - np.log1p(sigma * sigma))
        )

    def start(self, point: np.ndarray) -> None:
        """Put the points at ``point``."""
        self.point, self.filtered = point, self._filter(point)
        self.allowed, self.density = self._judge(point, self.filtered)

    def _judge(
        self, point: np.ndarray, filtered: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        errors = self._errors(point, filtered)
        allowed = (
            np.abs(errors, out=errors).sum(axis=0) <= MAX_RELATIVE_ERROR * self.steps
        )
        return allowed, self._density(point, errors)

    def likely_coefficients(
        self, filtered: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The centre and width that each coefficient would have alone, by weighted regression."""
        shrinkage = np.square(self._noise(self.point)[0] / self.prior)
        columns = filtered[:, 1:] * self.weights[:, None]
        precision = (columns * filtered[:, 1:]).sum(axis=0) + shrinkage
        return (columns * filtered[:, :1]).sum(axis=0) / precision, precision**-0.5

    def reweigh(self) -> None:
        """Let the days that Student's distribution now takes for outliers count a little less."""
        sigma, nu = self._noise(self.point)
        weights = (nu + 1) / (
            nu + np.square(self._errors(self.point, self.filtered) / sigma)
        )
        self.weights += (weights * self.observed - self.weights) / 5

    def move_rates(self, point: np.ndarray, tolerated_loss: np.ndarray) -> np.ndarray:
        """``move`` to other rates, and take the coefficients along to where those rates put them.

        A sluggish level pins the trend down far more tightly than a nimble one. If the trend stayed
        where it is, a chain could hardly ever cross from the one to the other.
        """
        filtered = self._filter(point)
        centre, width = self.likely_coefficients(self.filtered)
        new_centre, new_width = self.likely_coefficients(filtered)
        point[_COEFFICIENTS] = (
            new_centre + (point[_COEFFICIENTS] - centre) * new_width / width
        )
        return self._move(
            point, filtered, tolerated_loss + np.log(new_width / width).sum(axis=0)
        )

    def move(self, point: np.ndarray, tolerated_loss: np.ndarray | float) -> np.ndarray:
        """Go to ``point`` wherever the log density falls by no more than the tolerated loss.

        A point that has prior mass never moves to one that has none.
        """
        return self._move(point, self._filtered_at(point), tolerated_loss)

    def _move(
        self,
        point: np.ndarray,
        filtered: np.ndarray,
        tolerated_loss: np.ndarray | float,
    ) -> np.ndarray:
        allowed, density = self._judge(point, filtered)
        moved = (density >= self.density - tolerated_loss) & (allowed | ~self.allowed)
        self.allowed = np.where(moved, allowed, self.allowed)
        self.point = np.where(moved, point, self.point)
        self.density = np.where(moved, density, self.density)
        if filtered is not self.filtered:
            filtered *= moved.astype(self.dtype)
            self.filtered *= (~moved).astype(self.dtype)
            self.filtered += filtered
        return moved

    def parameters(self) -> Estimates:
        """The current points in the series' own units, with the state on the last day."""
        point, scale = self.point.copy(), self.scale
        rho_l, rho_b = point[_RATES]
        point[_COEFFICIENTS] = coefficients = np.where(
            self.varies, point[_COEFFICIENTS], 0.0
        )
        errors = self._errors(point, self.filtered)
        remainder = self.last_day[0] - (coefficients * self.last_day[1:]).sum(axis=0)
        last_error = errors[self.steps - 1, np.arange(len(scale))]
        sigma, nu = self._noise(point)
        return {
            "rho_l": rho_l,
            "rho_b": rho_b,
            "trend_slope": coefficients[0] * scale,
            "beta": (coefficients[1:] * scale).T,
            "obs_sigma": sigma * scale,
            "nu": nu,
            "last_level": (remainder - (1 - rho_l) * last_error) * scale,
            "last_slope": rho_l * rho_b * (errors * self.decay).sum(axis=0) * scale,
            "mae": np.abs(errors).sum(axis=0) * scale / self.steps,
        }


def _trust_region_step(
    posterior: _Posterior, direction: np.ndarray, radius: np.ndarray | float
) -> np.ndarray:
    """Try a Newton step along ``direction`` within a trust radius, and return the next radius."""
    above = posterior.evaluate(posterior.point + direction * _FINITE_DIFFERENCE_STEP)
    below = posterior.evaluate(posterior.point - direction * _FINITE_DIFFERENCE_STEP)
    curvature = np.maximum(2 * posterior.density - above - below, 1e-13)
    step = np.clip(
        _FINITE_DIFFERENCE_STEP / 2 * (above - below) / curvature, -radius, radius
    )
    point = posterior.point + direction * step
    point[_BOUNDED_PARAMS] = point[_BOUNDED_PARAMS].clip(0, 1)
    return np.where(
        posterior.move(point, 1e-9), np.maximum(radius, 2 * abs(step)), abs(step) / 3
    )


def find_modes(windows: Sequence[np.ndarray], phi: np.ndarray) -> Estimates:
    """Each window's posterior mode, as arrays indexed by window and by a single draw.

    A sweep climbs along one parameter at a time, and then along the way that it has come since the
    last sweep, which follows the ridges that single parameters can only zigzag across. A window
    leaves the search as soon as all of its own starts have stopped climbing.
    """
    starts = len(_INITIAL_RATES)
    posterior = _Posterior(windows, phi, starts, np.float64)
    earlier = np.zeros(posterior.shape)
    earlier[_RATES] = np.tile(np.transpose(_INITIAL_RATES), len(windows))
    posterior.start(earlier)
    radius = np.full(posterior.shape, _INITIAL_STEP_SIZE)
    radius[_COEFFICIENTS] = posterior.prior / 2
    modes = {
        name: values[::starts, None].copy()
        for name, values in posterior.parameters().items()
    }
    searching, recent = np.arange(len(windows)), np.full(
        (_PATIENCE, posterior.shape[1]), -np.inf
    )
    while len(searching):
        recent = np.vstack([recent[1:], posterior.density])
        for row in reversed(range(len(radius))):
            radius[row] = _trust_region_step(
                posterior, np.eye(len(radius))[:, [row]], radius[row]
            )
        way, earlier = posterior.point - earlier, posterior.point
        _trust_region_step(
            posterior, way / (np.abs(way).max(axis=0) + 1e-300), _INITIAL_STEP_SIZE
        )
        done = (
            ~(posterior.density - recent[0] >= _TOLERANCE)
            .reshape(-1, starts)
            .any(axis=1)
        )
        if done.any():
            heights = np.where(posterior.allowed, posterior.density, -np.inf).reshape(
                -1, starts
            )
            best = np.flatnonzero(done) * starts + heights[done].argmax(axis=1)
            for name, values in posterior.parameters().items():
                modes[name][searching[done], 0] = values[best]
            going = (~done).repeat(starts)
            posterior.keep(going)
            radius, earlier, recent = (
                rows[:, going] for rows in (radius, earlier, recent)
            )
            searching = searching[~done]
    return modes


def _reflect_into_unit_interval(values: np.ndarray) -> np.ndarray:
    return abs(values - 2 * np.rint(values / 2))


def _propose(
    posterior: _Posterior, block: slice, step: np.ndarray
) -> tuple[np.ndarray, ...]:
    """A step away from each point, and the log Jacobian that keeps the uniform priors uniform."""
    point = posterior.point
    moved = posterior.point.copy()
    if block is _RATES:
        span = np.log1p(1 / _RATE_OFFSET)
        old = np.log1p(point[block] / _RATE_OFFSET)
        new = span * _reflect_into_unit_interval(old / span + step)
        moved[block] = np.minimum(_RATE_OFFSET * np.expm1(new), 1)
        return moved, (new - old).sum(axis=0)
    if block is _COEFFICIENTS:
        step = step * posterior.likely_coefficients(posterior.filtered)[1]
    moved[block] += step
    moved[_NU] = _reflect_into_unit_interval(moved[_NU])
    return moved, (moved[_NU] - point[_NU]) * np.log(MAX_NU / MIN_NU)


def sample_posteriors(
    windows: Sequence[np.ndarray],
    phi: np.ndarray,
    seeds: Sequence[int],
    chains: int,
    warmup: int,
    draws: int,
) -> Estimates:
    """Posterior draws, as arrays indexed by window and by draw, one chain after another.

    Chains start at random rates, with the coefficients that suit those. The coefficients, the noise
    and the rates take Metropolis steps in turn, reflected at the bounds, which adapt during the
    warm-up only (after Vihola 2012). Single precision is ample for deciding on a step, and twice
    as fast.
    """
    posterior = _Posterior(windows, phi, chains, np.float32)
    blocks = (_COEFFICIENTS, _NOISE, _RATES)
    sweeps = warmup + draws
    streams = [
        np.random.default_rng([seed, chain])
        for seed in seeds
        for chain in range(chains)
    ]
    kicks = np.array(
        [rng.normal(size=(sweeps, posterior.shape[0])) for rng in streams], np.float32
    )
    # A tiny step costs as much as any other and gets nowhere (Yang and Rodríguez 2013).
    kicks = (np.sign(kicks) + kicks) / 2
    losses = np.array(
        [rng.exponential(size=(sweeps, len(blocks))) for rng in streams], np.float32
    )
    point = np.zeros(posterior.shape)
    point[_BOUNDED_PARAMS] = np.transpose(
        [rng.uniform(size=_BOUNDED_PARAMS.stop) for rng in streams]
    )
    posterior.start(point)
    point[_COEFFICIENTS] = posterior.likely_coefficients(posterior.filtered)[0]
    posterior.start(point)
    point[_RATES, ~posterior.allowed] = np.transpose(_INITIAL_RATES[-1:])
    point[_COEFFICIENTS, ~posterior.allowed] = 0
    posterior.start(point)
    stride = np.full(posterior.shape, _INITIAL_STEP_SIZE)
    kept = []
    for sweep in range(sweeps):
        kick = kicks[:, sweep].T.copy()
        for block, tolerated_loss in zip(blocks, losses[:, sweep].T):
            point, jacobian = _propose(posterior, block, stride[block] * kick[block])
            move = posterior.move_rates if block is _RATES else posterior.move
            accepted = move(point, tolerated_loss + jacobian)
            if sweep < warmup:
                share = np.square(kick[block]) / np.square(kick[block]).sum(axis=0)
                correction = (accepted - _TARGET_ACCEPTANCE) / (1 + sweep / 4) ** 0.5
                stride[block] *= 1 + share * correction
        if sweep >= warmup:
            kept.append(posterior.parameters())
        elif (sweep + 1) % _SWEEPS_PER_REWEIGHTING == 0:
            posterior.reweigh()
    return {
        name: np.array([draw[name] for draw in kept])
        .swapaxes(0, 1)
        .reshape(len(windows), chains * draws, *first.shape[1:])
        for name, first in kept[0].items()
    }
