"""MCMC convergence diagnostics and posterior summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_R_HAT = 1.1


def trace_diagnostics(
    draws_df: DataFrame, keys: Sequence[str], parameter: str = "obs_sigma"
) -> DataFrame:
    """Return a parameter's ``trace``, mean and variance per chain, with the series' ``r_hat``.

    ``r_hat`` is the split R-hat of Gelman et al. (2013), computed over both halves of every chain.
    It is close to 1 if the chains have converged, and null if they are all constant.
    """
    chain_keys = [*keys, "model", "chain"]
    value = F.col(parameter)
    half_index = F.floor(
        2 * (F.col("draw") - 1) / F.count("*").over(Window.partitionBy(*chain_keys))
    )
    half_stats = [
        F.struct(
            F.avg(half_value).alias("mean"), F.var_samp(half_value).alias("variance")
        )
        for half_value in (
            F.when(F.col("half") == 0, value),
            F.when(F.col("half") == 1, value),
        )
    ]
    chains_df = (
        draws_df.withColumn("half", half_index)
        .groupBy(*chain_keys)
        .agg(
            F.count("*").cast("int").alias("n_draws"),
            F.sort_array(F.collect_list(F.struct("draw", parameter)))[parameter].alias(
                "trace"
            ),
            F.avg(value).alias("trace_mean"),
            F.var_samp(value).alias("trace_var"),
            F.array(*half_stats).alias("halves"),
        )
    )
    model_window = Window.partitionBy(*keys, "model")
    between_var = F.var_samp("half.mean").over(model_window)
    within_var = F.avg("half.variance").over(model_window)
    return (
        chains_df.select("*", F.posexplode("halves").alias("position", "half"))
        .withColumn(
            "r_hat",
            F.sqrt(1 - 2 / F.col("n_draws") + F.try_divide(between_var, within_var)),
        )
        .filter(F.col("position") == 0)
        .drop("halves", "position", "half")
        .withColumn("converged", F.coalesce(F.col("r_hat") < MAX_R_HAT, F.lit(False)))
    )


def posterior_summary(
    draws_df: DataFrame,
    keys: Sequence[str],
    parameters: Sequence[str],
    level: float = 0.9,
) -> DataFrame:
    """Return the median, equal-tailed credible interval and ``r_hat`` per series and ``parameter``.

    ``converged`` is null for a fixed parameter, such as the coefficient of a constant regressor,
    because convergence is undefined when all draws are identical.
    """
    group_cols = [*keys, "model", "parameter"]
    tail_prob = (1 - level) / 2
    values_df = draws_df.unpivot(
        [*keys, "model", "chain", "draw"], list(parameters), "parameter", "value"
    )
    return (
        trace_diagnostics(values_df, [*keys, "parameter"], "value")
        .select(*group_cols, "r_hat", "converged", F.explode("trace").alias("value"))
        .groupBy(*group_cols)
        .agg(
            F.median("value").alias("median"),
            F.percentile("value", tail_prob).alias("interval_low"),
            F.percentile("value", 1 - tail_prob).alias("interval_high"),
            F.max("r_hat").alias("r_hat"),
            F.when(F.min("value") < F.max("value"), F.bool_and("converged")).alias(
                "converged"
            ),
        )
    )
