"""Aggregate units into hash buckets, whose metrics are near normal even if user metrics are not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.hashing import hash_bucket
from tallywick.functions.metrics import pooled_ctr, sum_counters
from tallywick.operators.ranks import exact_quantile, with_sorted_positions


def _user_bucket(num_buckets: int) -> Column:
    return hash_bucket(F.col("user_id"), num_buckets).alias("bucket")


def bucket_totals(
    units: DataFrame, num_buckets: int = 50, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``users`` and ``bucket_ctr`` (total likes / total views) per arm and ``bucket``."""
    return units.groupBy(*keys, "exp_group", _user_bucket(num_buckets)).agg(
        F.count("*").alias("users"), pooled_ctr().alias("bucket_ctr")
    )


def bucket_metrics(
    units: DataFrame, num_buckets: int = 50, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``bucket_totals`` plus ``ctr9``, the exact 0.9 quantile of user CTR per bucket."""
    group_keys = [*keys, "exp_group", "bucket"]
    ctr_counts = units.groupBy(
        *keys, "exp_group", _user_bucket(num_buckets), "ctr"
    ).agg(
        F.count("ctr").alias("weight"),
        F.count("*").alias("users"),
        *sum_counters(["likes", "views"]),
    )
    return (
        with_sorted_positions(ctr_counts, "ctr", group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("users").alias("users"),
            pooled_ctr().alias("bucket_ctr"),
            exact_quantile("ctr", 90).alias("ctr9"),
        )
    )
