"""Poisson bootstrap and random A/A splits.

Units with identical values are exchangeable, so each group of ``m`` such units (a *cell*) needs
only one draw: the sum of their Poisson(1) weights is Poisson(m), and the number assigned to one
side of a 50/50 split is Binomial(m, 1/2). This gives exactly the same distribution as sampling per
unit, but the cost scales with the number of distinct values instead of the number of users.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.hashing import row_seed
from tallywick.operators.experiments.significance import (
    weighted_moments,
    welch_from_moments,
)
from tallywick.operators.experiments.units import Arms
from tallywick.operators.histograms import compute_histogram
from tallywick.operators.reshape import create_literal_df, union_all
from tallywick.session import repartition_across_cores

# Maps each resampled quantity to its column in the replicates DataFrame.
QUANTITIES = {
    "control": "ctr_control",
    "treatment": "ctr_treatment",
    "difference": "difference",
}

# Replicate number reserved for the observed data, where every unit has weight 1.
OBSERVED_REPLICATE = 0

_DRAWS_PER_ROW = 250


def _with_empty_cell(cells_df: DataFrame) -> DataFrame:
    """Append a cell with zero users so every repetition produces a row, even for empty input."""
    return union_all(
        [cells_df, create_literal_df(cells_df.sparkSession, F.lit(0).alias("users"))]
    )


def _draw_per_cell(
    cells_df: DataFrame,
    repetitions: int,
    seed: int,
    sample_fn: Callable[[np.random.Generator, int, int], np.ndarray],
) -> DataFrame:
    """Return one row per cell and 1-based ``repetition``, sampling ``drawn`` given ``users``."""
    block_size = _DRAWS_PER_ROW

    @F.arrow_udf("array<bigint>")
    def draw_block(seeds: pa.Array, user_counts: pa.Array) -> pa.Array:
        samples = [
            sample_fn(np.random.default_rng(block_seed), count, block_size)
            for block_seed, count in zip(seeds.to_pylist(), user_counts.to_pylist())
        ]
        return pa.array(samples, pa.list_(pa.int64()))

    key_cols = [name for name in cells_df.columns if name != "users"]
    block_starts = F.sequence(F.lit(1), F.lit(repetitions), F.lit(block_size))
    blocks_df = cells_df.withColumn("block_start", F.explode(block_starts)).withColumn(
        "seed", row_seed(seed, *key_cols, "block_start")
    )
    return (
        repartition_across_cores(blocks_df, "seed")
        .select("*", F.posexplode(draw_block("seed", "users")).alias("offset", "drawn"))
        .select(
            *cells_df.columns, F.expr("block_start + offset AS repetition"), "drawn"
        )
        .filter(F.col("repetition") <= repetitions)
    )


def poisson_bootstrap(
    units_df: DataFrame,
    arms: Arms = Arms(),
    replicates: int = 2000,
    seed: int = 0,
    keys: Sequence[str] = (),
    with_observed: bool = False,
) -> DataFrame:
    """Bootstrap each arm's pooled CTR and the difference (treatment minus control).

    Uses Poisson(1) unit weights (Hanley and MacGibbon 2006). Replicates are numbered from 1, and
    ``with_observed`` adds the unweighted data as replicate 0.
    """
    cells_df = units_df.groupBy(*keys, "exp_group", "likes", "views").agg(
        F.count("*").alias("users")
    )
    if not keys:
        cells_df = _with_empty_cell(cells_df)
    draws_df = _draw_per_cell(
        cells_df,
        replicates,
        seed,
        lambda rng, n_users, size: rng.poisson(n_users, size),
    )
    if with_observed:
        observed_df = cells_df.withColumns(
            {"repetition": F.lit(OBSERVED_REPLICATE), "drawn": F.col("users")}
        )
        draws_df = draws_df.unionByName(observed_df)

    def weighted_ctr(in_arm: Column) -> Column:
        weight = F.when(in_arm, F.col("drawn"))
        return F.try_divide(
            F.sum(weight * F.col("likes")), F.sum(weight * F.col("views"))
        )

    ctr_aggs = [
        weighted_ctr(in_arm).alias(f"ctr_{role}")
        for role, in_arm in arms.roles().items()
    ]
    return (
        draws_df.groupBy(*keys, F.col("repetition").alias("replicate"))
        .agg(*ctr_aggs)
        .withColumn("difference", F.col("ctr_treatment") - F.col("ctr_control"))
    )


def bootstrap_summary(
    replicates: DataFrame, level: float = 0.95, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the observed value and bootstrap mean, range and percentile CI per ``quantity``.

    For the difference, ``separated`` is true if the confidence interval excludes 0. For the arms,
    it is true if their ranges do not overlap. ``replicates`` must be the output of
    ``poisson_bootstrap(with_observed=True)``.
    """
    tail_prob = (1 - level) / 2
    is_observed = F.col("replicate") == OBSERVED_REPLICATE

    def summarize(column: str) -> Column:
        resampled = F.when(~is_observed, F.col(column))
        return F.struct(
            F.max(F.when(is_observed, F.col(column))).alias("observed"),
            F.avg(resampled).alias("boot_mean"),
            F.min(resampled).alias("boot_min"),
            F.max(resampled).alias("boot_max"),
            F.percentile(resampled, tail_prob).alias("ci_low"),
            F.percentile(resampled, 1 - tail_prob).alias("ci_high"),
        )

    summary_df = replicates.groupBy(*keys).agg(
        *[summarize(column).alias(quantity) for quantity, column in QUANTITIES.items()]
    )
    disjoint_sql = (
        "control.boot_max < treatment.boot_min OR treatment.boot_max < control.boot_min"
    )
    separated_sql = "if(quantity = 'difference', summary.ci_low > 0 OR summary.ci_high < 0, disjoint)"
    return (
        summary_df.withColumn("disjoint", F.expr(disjoint_sql))
        .unpivot([*keys, "disjoint"], list(QUANTITIES), "quantity", "summary")
        .select(
            *keys, "quantity", "summary.*", F.expr(separated_sql).alias("separated")
        )
    )


def bootstrap_histograms(replicates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute a histogram of the bootstrap replicates, binning each ``quantity`` separately."""
    values_df = (
        replicates.filter(F.col("replicate") != OBSERVED_REPLICATE)
        .select(
            *keys,
            *[F.col(column).alias(quantity) for quantity, column in QUANTITIES.items()],
        )
        .unpivot(list(keys), list(QUANTITIES), "quantity", "value")
    )
    return compute_histogram(
        values_df, "value", keys=[*keys, "quantity"], count="replicates"
    )


def run_aa_tests(
    units_df: DataFrame, metric: str, trials: int = 1000, seed: int = 0
) -> DataFrame:
    """Randomly split one arm's units ``trials`` times and run Welch's t-test on each split.

    The two sides differ only by chance, so about 5% of the p-values should be below 0.05.
    """
    value = F.col(metric)
    cells_df = (
        units_df.filter(value.isNotNull())
        .groupBy(metric)
        .agg(F.count("*").alias("users"))
    )
    draws_df = _draw_per_cell(
        _with_empty_cell(cells_df),
        trials,
        seed,
        lambda rng, n_users, size: rng.binomial(n_users, 0.5, size),
    )
    moments_df = draws_df.groupBy(F.col("repetition").alias("trial")).agg(
        *weighted_moments(value, F.col("drawn"), "a"),
        *weighted_moments(value, F.col("users") - F.col("drawn"), "b"),
    )
    return welch_from_moments(moments_df, ["a", "b"]).select(
        "trial", "n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b", "p_value"
    )
