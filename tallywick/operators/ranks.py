"""Exact ranks and quantiles without sorting an entire group in a single task.

Rows are first counted per distinct value, and the values are assigned to fixed, narrow range
buckets. Cumulative counts are computed within each bucket in parallel, so only the bucket totals
are summed in a single partition. The number of buckets is bounded by the ``double`` type,
regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.joins import NUM_SALT_BUCKETS, join_group_summary

_BUCKETS_PER_DOUBLING = 256
# Lower bound on the base-2 exponent of any positive double.
_MIN_EXPONENT = -1075


def range_bucket_id(column: str) -> Column:
    """Return the ID of a value's range bucket, monotonically non-decreasing in the value."""
    value = F.col(column).cast("double")
    magnitude_bucket = F.rint(
        (F.log2(F.abs(value)) - _MIN_EXPONENT) * _BUCKETS_PER_DOUBLING
    )
    return F.coalesce(F.signum(value) * magnitude_bucket, F.lit(0.0))


def with_sorted_positions(
    counts: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each value's position within its group, in ascending order.

    ``counts`` contains ``column`` and its row count, ``weight``; a value may span several rows.
    Adds ``below`` (total weight of smaller values), ``tied`` (total weight of equal values) and
    ``n`` (total weight of the group).
    """
    bucketed = counts.withColumn("value_range", range_bucket_id(column))
    group_window = Window.partitionBy(*keys)
    preceding_buckets = group_window.orderBy("value_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_offsets = (
        bucketed.groupBy(*keys, "value_range")
        .agg(F.sum("weight").alias("weight"))
        .select(
            *keys,
            "value_range",
            F.coalesce(F.sum("weight").over(preceding_buckets), F.lit(0)).alias(
                "below_range"
            ),
            F.sum("weight").over(group_window).alias("n"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "value_range").orderBy(column)
    cumulative_weight = F.sum("weight").over(bucket_window)
    tied_weight = F.sum("weight").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return join_group_summary(bucketed, bucket_offsets, [*keys, "value_range"]).select(
        *counts.columns,
        (F.col("below_range") + cumulative_weight - tied_weight).alias("below"),
        tied_weight.alias("tied"),
        "n",
    )


def value_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per non-null value as ``weight``, the input to ``with_sorted_positions``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("weight"))
    )


def value_at_index(column: str, index: Column) -> Column:
    """Aggregate ``with_sorted_positions`` output to the value at a zero-based sorted index."""
    offset = index - F.col("below")
    return F.max(F.when((offset >= 0) & (offset < F.col("tied")), F.col(column)))


def exact_quantile(column: str, percent: int) -> Column:
    """Aggregate ``with_sorted_positions`` output to the value at index ``floor(percent * n / 100)``.

    For the values 1 to 10, the 90th percentile is 10, whereas ``percentile_disc`` returns 9.
    """
    return value_at_index(column, F.expr(f"least({percent:d} * n div 100, n - 1)"))


def interpolated_quantile(column: str, probability: float) -> Column:
    """Aggregate ``with_sorted_positions`` output to a linearly interpolated quantile."""
    index = (F.col("n") - 1) * probability
    lower = value_at_index(column, F.floor(index))
    upper = value_at_index(column, F.ceil(index))
    return lower + (upper - lower) * F.max(index - F.floor(index))


def compute_exact_quantiles(
    df: DataFrame, column: str, percents: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and ``pct`` with ``n`` and ``<column>_quantile``, ignoring nulls."""
    quantiles = [
        F.struct(
            F.lit(percent).alias("pct"),
            F.max("n").alias("n"),
            exact_quantile(column, percent).alias(f"{column}_quantile"),
        )
        for percent in percents
    ]
    return (
        with_sorted_positions(value_counts(df, column, keys), column, keys)
        .groupBy(*keys)
        .agg(F.array(*quantiles).alias("quantiles"))
        .select(*keys, F.inline("quantiles"))
        .filter(F.col("n").isNotNull())
    )


def with_midranks(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``midrank`` (1-based, ties averaged) and ``tie_size``, dropping rows with a null value.

    Many rows can share a value, such as a CTR of 0, so the join key is salted to avoid skew.
    """
    salted = df.filter(F.col(column).isNotNull()).withColumn(
        "salt", F.pmod(F.hash(*df.columns), F.lit(NUM_SALT_BUCKETS))
    )
    ranks = with_sorted_positions(
        value_counts(salted, column, [*keys, "salt"]), column, keys
    ).select(
        *keys,
        column,
        "salt",
        (F.col("below") + (F.col("tied") + 1) / 2).alias("midrank"),
        F.col("tied").alias("tie_size"),
    )
    return join_group_summary(salted, ranks, [*keys, column, "salt"]).drop("salt")
