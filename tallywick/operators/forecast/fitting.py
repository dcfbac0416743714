"""Trend model fitting. Windows are partitioned across all cores and fitted in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywick.functions.hashing import row_seed
from tallywick.operators.forecast.estimation import (
    Estimates,
    find_modes,
    sample_posteriors,
)
from tallywick.operators.forecast.series import UNUSUAL_DAY
from tallywick.operators.forecast.windows import build_full_series_windows
from tallywick.operators.joins import join_group_summary
from tallywick.session import repartition_across_cores

MIN_DAYS = 7

TREND_PARAMETERS = ("rho_l", "rho_b", "trend_slope")
NOISE_PARAMETERS = ("obs_sigma", "nu")

_ESTIMATES_SCHEMA = (
    "rho_l double, rho_b double, trend_slope double, beta array<double>, obs_sigma double, "
    "nu double, last_level double, last_slope double, mae double"
)

# Windows estimated per batch: large enough to vectorize well, small enough to bound memory use.
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class SamplerConfig:
    """MCMC settings: the number of chains, and the warm-up and retained draws per chain."""

    chains: int = 4
    warmup: int = 500
    draws: int = 250


@dataclass(frozen=True)
class TrendModel:
    """A damped local trend model, fitted by MCMC if ``sampler`` is set and by MAP otherwise."""

    name: str
    damping: float
    regressors: tuple[str, ...] = ()
    sampler: SamplerConfig | None = None


# The four standard models: MAP and MCMC, each with and without the campaign regressor.
MAP = TrendModel("map", 0.6)
MAP_REG = TrendModel("map_reg", 0.1, (UNUSUAL_DAY,))
MCMC = TrendModel("mcmc", 0.8, sampler=SamplerConfig())
MCMC_REG = TrendModel("mcmc_reg", 0.8, (UNUSUAL_DAY,), SamplerConfig())
STANDARD_MODELS = (MAP, MAP_REG, MCMC, MCMC_REG)


def standard_model(name: str) -> TrendModel:
    """Look up one of the four standard models by name."""
    models_by_name = {model.name: model for model in STANDARD_MODELS}
    if name not in models_by_name:
        raise ValueError(
            f"there is no model {name}; choose from {', '.join(models_by_name)}"
        )
    return models_by_name[name]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _with_model_columns(windows: DataFrame, model: TrendModel) -> DataFrame:
    """Add ``model`` and ``n_days``, and default a missing or null ``phi`` to the model's value."""
    phi_override = ["phi"] if "phi" in windows.columns else []
    phi = F.coalesce(*phi_override, F.lit(float(model.damping)))
    model_cols = {
        "model": F.lit(model.name),
        "n_days": F.size("train_values"),
        "phi": phi,
    }
    return windows.withColumns(model_cols)


def _estimate_windows(
    windows: DataFrame,
    id_cols: Sequence[str],
    model: TrendModel,
    seed: int,
    result_fn: Callable[[pa.RecordBatch, Estimates], list],
    result_ddl: str,
    dampings: Sequence[float] = (),
) -> DataFrame:
    """Fit every window and replace its training data with the columns returned by ``result_fn``.

    ``result_fn`` takes a chunk of windows and their estimates, and may return several rows per
    window. With ``dampings``, each window is replicated once per value after the shuffle.
    """
    windows = _with_model_columns(windows, model)
    passthrough_schema = windows.drop("train_values", "train_regressors").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])
    passthrough_cols = passthrough_schema.names
    output_cols = schema.names
    sampler_kwargs = asdict(model.sampler) if model.sampler else None

    def estimate_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        data = list(map(np.array, chunk["data"].to_pylist()))
        phi = chunk["phi"].to_numpy()
        if sampler_kwargs:
            estimates = sample_posteriors(
                data, phi, chunk["seed"].to_pylist(), **sampler_kwargs
            )
        else:
            estimates = find_modes(data, phi)
        results = result_fn(chunk, estimates)
        indices = np.arange(len(chunk)).repeat(len(results[0]) // len(chunk))
        return pa.record_batch(
            [*chunk.select(passthrough_cols).take(indices), *results], output_cols
        )

    def estimate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _WINDOW_BATCH_SIZE):
                yield estimate_chunk(batch.slice(start, _WINDOW_BATCH_SIZE))

    data = F.concat(
        F.array(F.col("train_values").cast("array<double>")), "train_regressors"
    )
    input_df = windows.select(
        *passthrough_cols,
        data.alias("data"),
        row_seed(seed, *id_cols, "model").alias("seed"),
    )
    # Sort by length to minimize padding: windows in a batch are padded to the longest one.
    input_df = repartition_across_cores(input_df, "seed").sortWithinPartitions("n_days")
    if dampings:
        input_df = input_df.withColumn("phi", F.explode(F.lit(list(dampings))))
    return input_df.mapInArrow(estimate_partition, schema)


def fit(
    series: DataFrame,
    keys: Sequence[str],
    model: TrendModel,
    seed: int = 0,
    dampings: DataFrame | None = None,
) -> DataFrame:
    """Fit every series with at least seven days and return the *parameter table*.

    The table has one row per series for a MAP model, and one per series, ``chain`` and ``draw`` for
    an MCMC model. Each row holds everything needed to forecast: the parameters, with one ``beta``
    per regressor, and the level and slope on ``last_day``. ``mae`` is the mean absolute one-step
    error. ``dampings`` optionally overrides ``phi`` per series.
    """
    windows = build_full_series_windows(series, keys, model.regressors, MIN_DAYS)
    if dampings is not None:
        windows = join_group_summary(windows, dampings.select(*keys, "phi"), keys)
    chains, draws = (
        (model.sampler.chains, model.sampler.draws) if model.sampler else (1, 1)
    )

    def flatten_draws(chunk: pa.RecordBatch, estimates: Estimates) -> list:
        n_rows = len(chunk) * chains * draws
        chain_draw_ids = (
            np.indices((len(chunk), chains, draws), np.int32).reshape(3, n_rows)[1:] + 1
        )
        return [*chain_draw_ids] + [
            (
                values.ravel()
                if values.ndim == 2
                else _matrix_to_list_array(values.reshape(n_rows, -1))
            )
            for values in estimates.values()
        ]

    result_ddl = f"chain int, draw int, {_ESTIMATES_SCHEMA}"
    return _estimate_windows(windows, keys, model, seed, flatten_draws, result_ddl)


def refit_and_predict(
    splits: DataFrame,
    keys: Sequence[str],
    model: TrendModel,
    horizon: int,
    seed: int = 0,
    dampings: Sequence[float] = (),
) -> DataFrame:
    """Fit each split from ``build_split_windows`` on its training days and add ``predictions``.

    An MCMC model predicts the posterior median. Draws are aggregated in the Python worker, which
    avoids returning a thousand rows per split and test day to Spark. ``dampings`` overrides the
    model's ``phi``.
    """
    n_regressors = len(model.regressors)

    def predict_chunk(chunk: pa.RecordBatch, estimates: Estimates) -> list:
        phi, n_days = (chunk[name].to_numpy()[:, None] for name in ("phi", "n_days"))
        x_test = np.reshape(
            chunk["test_regressors"].to_pylist(), (len(chunk), n_regressors, horizon)
        )
        level, medians = estimates["last_level"], []
        for h in range(1, horizon + 1):
            level = level + phi**h * estimates["last_slope"]
            regression = (estimates["beta"] * x_test[:, None, :, h - 1]).sum(axis=2)
            draw_predictions = (
                estimates["trend_slope"] * (n_days + h) + level + regression
            )
            medians.append(np.median(draw_predictions, axis=1))
        return [_matrix_to_list_array(np.column_stack(medians))]

    id_cols = [*keys, "split_no"]
    result_ddl = "predictions array<double>"
    return _estimate_windows(
        splits, id_cols, model, seed, predict_chunk, result_ddl, dampings
    )
