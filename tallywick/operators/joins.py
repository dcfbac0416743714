"""Join helpers that avoid data skew on low-cardinality or hot join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
NUM_SALT_BUCKETS = 256


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join log rows to a narrow lookup table, such as a calendar keyed by day.

    The lookup is counted first and broadcast only if it is small. Otherwise the join key is salted
    with a hash of ``salt_by``, so that no single task processes an entire day or group.
    """
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(on))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(*salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*on, "_salt"]).drop("_salt")


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a summary with one row per group onto ``df``, using null-safe key equality.

    With no keys, the summary must be a single row and is read as a scalar subquery.
    """
    summary_cols = [name for name in summary_df.columns if name not in keys]
    if not keys:
        summary_struct = summary_df.select(F.struct(*summary_cols)).scalar()
        return df.withColumn("_summary", summary_struct).select(
            *df.columns, "_summary.*"
        )
    renamed_df = summary_df.withColumnsRenamed({key: f"_summary_{key}" for key in keys})
    join_condition = [F.col(key).eqNullSafe(F.col(f"_summary_{key}")) for key in keys]
    return df.join(renamed_df, join_condition, "left").select(
        *df.columns, *summary_cols
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with ``updates_df`` rows updated or inserted. Keys must not be null."""
    old_df, new_df = (
        df.select(*keys, F.struct(*target_df.columns).alias(alias))
        for alias, df in (("old", target_df), ("new", updates_df))
    )
    merged_df = old_df.join(new_df, list(keys), "full").select(
        F.coalesce("new", "old").alias("latest")
    )
    return merged_df.select("latest.*")
