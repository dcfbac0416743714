"""Two-sided significance tests between two arms, optionally grouped by ``keys``.

Null metric values are ignored. Each test returns one row per group. Without keys it returns a
single row, even for empty input. Statistics that are undefined for a group are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.functions.distributions import normal_p_value, student_p_value
from tallywick.operators.experiments.units import Arms
from tallywick.operators.ranks import range_bucket_id

_ARM_ROLES = ("control", "treatment")
_SUMMARY_COLUMNS = ("n_control", "n_treatment", "mean_control", "mean_treatment")


def _format_per_arm(*templates: str) -> list[str]:
    return [template.format(arm=role) for template in templates for role in _ARM_ROLES]


def welch_from_moments(
    moments_df: DataFrame, suffixes: Sequence[str] = _ARM_ROLES
) -> DataFrame:
    """Add Welch's ``t``, ``dof`` and ``p_value`` from each sample's size, mean and variance.

    Expects the columns ``n_<suffix>``, ``mean_<suffix>`` and ``var_<suffix>``. ``t`` is based on
    the first sample's mean minus the second's.
    """
    first, second = suffixes
    squared_se = {
        suffix: f"try_divide(var_{suffix}, n_{suffix})" for suffix in suffixes
    }
    diff_variance = f"nullif({squared_se[first]} + {squared_se[second]}, 0)"
    dof_denominator = " + ".join(
        f"try_divide(pow({squared_se[suffix]}, 2), n_{suffix} - 1)"
        for suffix in suffixes
    )
    return moments_df.selectExpr(
        "*",
        f"(mean_{first} - mean_{second}) / sqrt({diff_variance}) AS t",
        f"try_divide(pow({diff_variance}, 2), {dof_denominator}) AS dof",
    ).withColumn("p_value", student_p_value(F.col("t"), F.col("dof")))


def welch_test(
    units_df: DataFrame, metric: str, arms: Arms = Arms(), keys: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's unequal-variance t-test (Welch 1947); ``t`` is control minus treatment."""
    moment_aggs = []
    for role, in_arm in arms.roles().items():
        value = F.when(in_arm, F.col(metric))
        # Force zero variance for constant values. Floating-point error can leave a tiny variance,
        # which would make the result look highly significant.
        has_variance = (F.min(value) < F.max(value)).cast("double")
        moment_aggs += [
            F.count(value).alias(f"n_{role}"),
            F.avg(value).alias(f"mean_{role}"),
            (F.var_samp(value) * has_variance).alias(f"var_{role}"),
        ]
    result_df = welch_from_moments(units_df.groupBy(*keys).agg(*moment_aggs))
    return result_df.select(*keys, *_SUMMARY_COLUMNS, "t", "dof", "p_value")


def weighted_moments(value: Column, count: Column, suffix: str) -> list[Column]:
    """Build the aggregates for ``welch_from_moments``, using ``count`` as a frequency weight."""
    n = F.sum(count)
    total = F.sum(count * value)
    included_value = F.when(count > 0, value)
    sum_sq_deviations = F.sum(count * value * value) - total * F.try_divide(total, n)
    has_variance = (F.min(included_value) < F.max(included_value)).cast("double")
    return [
        F.coalesce(n, F.lit(0)).alias(f"n_{suffix}"),
        F.try_divide(total, n).alias(f"mean_{suffix}"),
        F.try_divide(
            F.greatest(sum_sq_deviations, F.lit(0.0)) * has_variance, n - 1
        ).alias(f"var_{suffix}"),
    ]


def welch_test_from_counts(
    counts_df: DataFrame, metric: str, count_col: str, arms: Arms
) -> DataFrame:
    """Run Welch's t-test on unit counts pre-aggregated by arm and non-null metric value."""
    moment_aggs = [
        moment
        for role, in_arm in arms.roles().items()
        for moment in weighted_moments(
            F.col(metric), F.when(in_arm, F.col(count_col)), role
        )
    ]
    return welch_from_moments(counts_df.agg(*moment_aggs)).select(
        *_SUMMARY_COLUMNS, "t", "dof", "p_value"
    )


def _build_single_value_runs(
    units_df: DataFrame, metric: str, arms: Arms, keys: Sequence[str]
) -> DataFrame:
    """Aggregate the units into one *run* per distinct metric value.

    A run is a partial aggregate over a contiguous range of sorted values. Per arm, it holds the
    count, mean, sum of squared deviations and distinct value count. Across both arms, it holds the
    control ``u`` statistic, the tie correction term and the distinct value count.
    """
    count_aggs = [
        F.count(F.when(in_arm, F.col(metric))).alias(f"n_{role}")
        for role, in_arm in arms.roles().items()
    ]
    return (
        units_df.groupBy(*keys, F.col(metric).cast("double").alias("value"))
        .agg(*count_aggs)
        .withColumn("value_range", range_bucket_id("value"))
        .selectExpr(
            "*",
            *_format_per_arm(
                "value AS mean_{arm}",
                "0D AS squares_{arm}",
                "sign(n_{arm}) AS values_{arm}",
            ),
            "n_control / 2 * n_treatment AS u",
            "pow(n_control + n_treatment, 3) - (n_control + n_treatment) AS ties",
            "sign(n_control + n_treatment) AS pooled_values",
        )
    )


def _merge_runs(
    runs_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's runs. Control values rank above all treatment values in earlier runs."""
    group_window = (
        f"PARTITION BY {', '.join(f'`{name}`' for name in group_cols)}"
        if group_cols
        else ""
    )
    preceding_window = f"{group_window} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    windowed_df = runs_df.selectExpr(
        "*",
        f"coalesce(sum(double(n_treatment)) OVER ({preceding_window}), 0) AS beaten",
        *[
            f"try_divide(sum(n_{arm} * mean_{arm}) OVER ({group_window}), sum(n_{arm}) OVER ({group_window}))"
            f" AS centre_{arm}"
            for arm in _ARM_ROLES
        ],
    )
    agg_exprs = [
        *_format_per_arm(
            "coalesce(sum(n_{arm}), 0) AS n_{arm}",
            "max(centre_{arm}) AS mean_{arm}",
            "sum(squares_{arm} + n_{arm} * pow(mean_{arm} - centre_{arm}, 2)) AS squares_{arm}",
            "sum(values_{arm}) AS values_{arm}",
        ),
        "sum(u + n_control * beaten) AS u",
        "sum(ties) AS ties",
        "sum(pooled_values) AS pooled_values",
    ]
    return windowed_df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def _rank_test(
    units_df: DataFrame, metric: str, arms: Arms, keys: Sequence[str]
) -> DataFrame:
    """Return one merged run per group, with the Mann-Whitney ``z`` and ``p_rank``.

    Runs are merged within each range bucket first, so the task that merges a whole group only
    processes one row per bucket.
    """
    runs_df = _build_single_value_runs(units_df, metric, arms, keys)
    merged_df = _merge_runs(
        _merge_runs(runs_df, [*keys, "value_range"], "value"), keys, "value_range"
    )
    u_stddev_sql = "sqrt(pairs / 12 * (n + 1 - try_divide(ties, n * (n - 1))))"
    z_sql = f"try_divide(abs(u - pairs / 2) - 0.5D, {u_stddev_sql})"
    return (
        merged_df.selectExpr(
            "*",
            "double(n_control) * n_treatment AS pairs",
            "double(n_control + n_treatment) AS n",
        )
        .withColumns(
            {
                "u": F.expr("if(pairs > 0, u, NULL)"),
                "z": F.expr(f"if(pooled_values > 1, {z_sql}, NULL)"),
            }
        )
        .withColumn("p_rank", normal_p_value(F.col("z")))
    )


def mann_whitney_test(
    units_df: DataFrame, metric: str, arms: Arms = Arms(), keys: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Whitney U test (Mann and Whitney 1947); ``u`` is the control arm's statistic.

    The p-value uses the normal approximation with tie and continuity corrections, regardless of
    sample size.
    """
    result_df = _rank_test(units_df, metric, arms, keys).withColumnRenamed(
        "p_rank", "p_value"
    )
    return result_df.select(*keys, "n_control", "n_treatment", "u", "z", "p_value")


def compare_arms(
    units_df: DataFrame, metric: str, arms: Arms = Arms(), keys: Sequence[str] = ()
) -> DataFrame:
    """Run the Welch (``t``, ``p_welch``) and Mann-Whitney (``u``, ``p_rank``) tests in one pass."""
    moments_df = _rank_test(units_df, metric, arms, keys).selectExpr(
        "*",
        *_format_per_arm(
            "try_divide(if(values_{arm} > 1, squares_{arm}, 0), n_{arm} - 1) AS var_{arm}"
        ),
    )
    result_df = welch_from_moments(moments_df).withColumnRenamed("p_value", "p_welch")
    return result_df.select(*keys, *_SUMMARY_COLUMNS, "t", "p_welch", "u", "p_rank")


def sample_ratio_test(
    units_df: DataFrame, arms: Arms = Arms(), keys: Sequence[str] = ()
) -> DataFrame:
    """Test for sample ratio mismatch (SRM) against an expected 50/50 split of users.

    A small p-value indicates lost or misassigned users, which makes the other tests unreliable.
    """
    count_aggs = [
        F.count_if(in_arm).alias(f"users_{role}")
        for role, in_arm in arms.roles().items()
    ]
    z_sql = "try_divide(users_control - users_treatment, sqrt(users_control + users_treatment))"
    return (
        units_df.groupBy(*keys)
        .agg(*count_aggs)
        .withColumn("z", F.expr(z_sql))
        .withColumn("p_value", normal_p_value(F.abs("z")))
    )
