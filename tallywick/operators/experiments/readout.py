"""Combine the results of all test methods into a readout for one or more experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.experiments.buckets import bucket_metrics
from tallywick.operators.experiments.resampling import (
    bootstrap_summary,
    poisson_bootstrap,
)
from tallywick.operators.experiments.significance import compare_arms
from tallywick.operators.experiments.units import Arms, smoothed_ctr
from tallywick.operators.reshape import create_literal_df, union_all

# Maps each method to its metric and to its statistic and p-value columns in ``compare_arms``.
TEST_METHODS = {
    "welch": ("ctr", "t", "p_welch"),
    "mann_whitney": ("ctr", "u", "p_rank"),
    "smoothed_welch": ("smoothed_ctr", "t", "p_welch"),
    "bucket_welch": ("bucket_ctr", "t", "p_welch"),
    "bucket_mann_whitney": ("bucket_ctr", "u", "p_rank"),
    "ctr9_mann_whitney": ("ctr9", "u", "p_rank"),
}

# Minimum number of the seven methods that must be significant to reach a conclusion.
MAJORITY_THRESHOLD = 4


def _unpivot_metrics(df: DataFrame, metrics: list[str], groups: DataFrame) -> DataFrame:
    """Unpivot metrics to long format, adding a null row per group and metric so none is missing."""
    unpivoted = df.unpivot(
        [*groups.columns, "exp_group"], metrics, "metric", "metric_value"
    )
    return union_all(
        [unpivoted, groups.withColumn("metric", F.explode(F.lit(metrics)))]
    )


def _distinct_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct() if keys else create_literal_df(df.sparkSession)


def _run_significance_tests(
    samples: DataFrame, arms: Arms, keys: Sequence[str]
) -> DataFrame:
    expected_under_null = {
        "t": F.lit(0),
        "u": F.col("n_control") / 2 * F.col("n_treatment"),
    }

    def result_struct(
        method: str, metric: str, statistic_col: str, p_value_col: str
    ) -> Column:
        fields = F.struct(
            F.lit(method).alias("method"),
            "n_control",
            "n_treatment",
            F.col(statistic_col).alias("statistic"),
            F.col(p_value_col).alias("p_value"),
            (F.col(statistic_col) > expected_under_null[statistic_col]).alias(
                "control_leads"
            ),
        )
        return F.when(F.col("metric") == metric, fields)

    results = F.array(
        *[result_struct(method, *spec) for method, spec in TEST_METHODS.items()]
    )
    comparisons = compare_arms(samples, "metric_value", arms, keys=[*keys, "metric"])
    return comparisons.select(*keys, F.inline(F.array_compact(results)))


def run_bucket_tests(
    buckets: DataFrame, arms: Arms = Arms(), keys: Sequence[str] = ()
) -> DataFrame:
    """Test ``bucket_metrics``: Welch and Mann-Whitney on bucket CTR, Mann-Whitney on ``ctr9``."""
    samples = _unpivot_metrics(
        buckets, ["bucket_ctr", "ctr9"], _distinct_groups(buckets, keys)
    )
    return _run_significance_tests(samples, arms, keys).drop("control_leads")


def experiment_readout(
    units: DataFrame,
    arms: Arms = Arms(),
    alpha: float = 0.05,
    seed: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the results of the six ``TEST_METHODS`` and the bootstrap per group of ``keys``.

    The bootstrap statistic is the treatment's overall CTR minus the control's, and is significant
    if its confidence interval excludes 0. ``better_arm`` is set only for significant methods.
    ``conclusion`` is the bootstrap's ``better_arm`` if it has one and a majority of methods are
    significant, and ``undecided`` otherwise. ``units`` is scanned several times, so materialize it
    first.
    """
    groups = _distinct_groups(units, keys)
    samples = [
        _unpivot_metrics(
            smoothed_ctr(units, arms, keys=keys), ["ctr", "smoothed_ctr"], groups
        ),
        _unpivot_metrics(
            bucket_metrics(units, keys=keys), ["bucket_ctr", "ctr9"], groups
        ),
    ]
    test_results = _run_significance_tests(union_all(samples), arms, keys).withColumn(
        "significant", F.col("p_value") < alpha
    )
    replicates = poisson_bootstrap(
        units, arms, seed=seed, keys=keys, with_observed=True
    )
    bootstrap_results = (
        bootstrap_summary(replicates, 1 - alpha, keys)
        .filter(F.col("quantity") == "difference")
        .withColumnsRenamed({"observed": "statistic", "separated": "significant"})
        .withColumns(
            {"method": F.lit("bootstrap"), "control_leads": F.col("ci_high") < 0}
        )
    )

    window = Window.partitionBy(*keys)
    leading_arm = F.expr("if(control_leads, 'control', 'treatment')")
    bootstrap_winner = F.max(
        F.when(F.col("method") == "bootstrap", F.col("better_arm"))
    ).over(window)
    conclusion = F.when(
        F.count_if("significant").over(window) >= MAJORITY_THRESHOLD, bootstrap_winner
    )
    result_columns = [
        "method",
        "statistic",
        "p_value",
        "ci_low",
        "ci_high",
        "significant",
    ]
    return (
        union_all([test_results, bootstrap_results])
        .select(
            *keys,
            *result_columns,
            F.when(F.col("significant"), leading_arm).alias("better_arm"),
        )
        .withColumn("conclusion", F.coalesce(conclusion, F.lit("undecided")))
    )
