"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.joins import join_group_summary


def compute_row_offsets(
    counts: DataFrame, keys: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Return the exclusive prefix sum of ``rows`` within each group of ``keys``, as ``before``.

    ``counts`` has a ``rows`` count for each combination of keys and levels. ``levels`` defines the
    sort order, coarsest first. Sums are computed one level at a time, so each window partition only
    contains the children of one parent.
    """
    *coarser, finest = levels
    parent_keys = [*keys, *coarser]
    preceding = (
        Window.partitionBy(*parent_keys)
        .orderBy(finest)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_offset = F.coalesce(F.sum("rows").over(preceding), F.lit(0))
    if not coarser:
        return counts.select(*parent_keys, finest, local_offset.alias("before"))
    parents = compute_row_offsets(
        counts.groupBy(*parent_keys).agg(F.sum("rows").alias("rows")), keys, coarser
    )
    return join_group_summary(
        counts.select(*parent_keys, finest, local_offset.alias("within")),
        parents,
        parent_keys,
    ).select(*parent_keys, finest, (F.col("before") + F.col("within")).alias("before"))
