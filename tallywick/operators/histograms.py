"""Histograms computed as DataFrames for plotting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.operators.joins import join_group_summary
from tallywick.operators.ranks import (
    interpolated_quantile,
    value_counts,
    with_sorted_positions,
)
from tallywick.operators.reshape import fill_gaps


def _auto_bin_count(column: str, span: Column) -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis (capped at 2 sqrt(n)) bin counts."""
    n = F.max("n")
    iqr = interpolated_quantile(column, 0.75) - interpolated_quantile(column, 0.25)
    # ceil(log2(n)) + 1, in a form that is exact at powers of two.
    sturges = F.length(F.bin(n - 1)) + 1
    freedman_diaconis = F.least(
        F.try_divide(span * F.pow(n, 1 / 3), 2 * iqr), 2 * F.sqrt(n)
    )
    return F.greatest(sturges, F.ceil(freedman_diaconis))


def compute_histogram(
    df: DataFrame,
    column: str,
    bins: int | None = None,
    keys: Sequence[str] = (),
    by: Sequence[str] = (),
    count: str = "count",
) -> DataFrame:
    """Count non-null values in equal-width bins from minimum to maximum, including empty bins.

    Bin edges are computed per ``keys`` group and shared by its ``by`` subgroups. If ``bins`` is not
    set, the bin count is chosen from the data. Bins include ``bin_low`` and exclude ``bin_high``,
    except the last, which includes both. Constant values produce a single bin.
    """
    counts = value_counts(df, column, [*keys, *by])
    span = F.max(column) - F.min(column)
    if bins is None:
        stats_df = with_sorted_positions(counts, column, keys)
        n_bins = _auto_bin_count(column, span)
    else:
        stats_df, n_bins = counts, F.lit(bins)
    bin_specs = stats_df.groupBy(*keys).agg(
        F.min(column).alias("origin"),
        span.alias("span"),
        F.when(span > 0, n_bins).otherwise(1).cast("int").alias("bins"),
    )

    def bin_edge(index: Column) -> Column:
        return F.col("origin") + index * F.col("span") / F.col("bins")

    position = F.try_divide(
        F.col("bins") * (F.col(column) - F.col("origin")), F.col("span")
    )
    last_bin = F.col("bins") - 1
    non_empty_bins = (
        join_group_summary(counts, bin_specs, keys)
        .withColumn("bin", F.least(F.floor(position), last_bin).cast("int"))
        .groupBy(*keys, *by, "origin", "span", "bins", "bin")
        .agg(F.sum("weight").alias(count))
    )
    return fill_gaps(
        non_empty_bins, [*keys, *by], "bin", count, bounds=(F.lit(0), last_bin)
    ).select(
        *keys,
        *by,
        "bin",
        bin_edge(F.col("bin")).alias("bin_low"),
        bin_edge(F.col("bin") + 1).alias("bin_high"),
        count,
    )
