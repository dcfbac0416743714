"""Mixing sources to target weights by systematic sampling (Madow 1949).

The documents of a source are assigned consecutive intervals, each as long as the document's expected
number of copies. All intervals are shifted by one random offset, and a document is sampled once for
each integer in its interval. Documents are sorted by size, so the sampled total differs from the
target by less than the size of the longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.llm.columns import INPUT_ROW_COLUMN, unpack_row, pack_row, word_count
from tallywick.llm.offsets import compute_row_offsets
from tallywick.llm.staging import settle
from tallywick.operators.joins import join_group_summary

# Offsets are multiples of a small power of two, so adding one to an integer has no rounding error.
_OFFSET_STEPS = 4096


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return a column that looks up each source's weight by name, falling back to ``default``."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(weights)), source_index % len(weights))


def with_source_targets(
    source_sizes: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one row per ``source`` and its ``source_size``.

    ``budget`` times the total size is allocated to the sources by weight. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed to the others by weight
    (water-filling). Sources reach their cap in order of capacity per unit weight, so the final share
    per unit weight is the maximum over all prefixes of that order.
    """
    global_window = Window.partitionBy()
    fill_window = global_window.orderBy(F.try_divide("room", "weight"), "source")
    prior_capacity = F.sum("room").over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    remaining_budget = F.sum("source_size").over(global_window) * budget - F.coalesce(
        prior_capacity, F.lit(0)
    )
    capacity = F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(
        0
    )
    share_per_weight = F.coalesce(F.max("share").over(global_window), F.lit(0.0))
    return (
        source_sizes.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("room", capacity)
        .withColumn("share", F.try_divide(remaining_budget, remaining_weight))
        .select(
            *source_sizes.columns,
            F.least("room", share_per_weight * F.col("weight")).alias("target"),
        )
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weight`` is evaluated on one row per ``source`` and ``source_size``; sources with a null or
    non-positive weight are excluded from the mix. ``size`` defaults to the word count, and null is
    treated as 0. The null source is handled like any other, and a source with a total size of 0 gets
    no copies. Duplicate rows and rows with null ids count as separate documents. For a given seed,
    the result is deterministic regardless of partitioning. No text is shuffled.
    """
    sized = _with_size_and_draw(docs, F.col("doc_id"), size, seed)
    planned = _with_copy_counts(sized, weight, budget, max_copies, seed)
    return planned.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, repeated by the number of ``copies`` from ``plan_mix``."""
    sized = _with_size_and_draw(docs, pack_row(), size, seed)
    planned = _with_copy_counts(sized, weight, budget, max_copies, seed)
    return unpack_row(
        planned.select(INPUT_ROW_COLUMN, F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _with_size_and_draw(
    docs: DataFrame, payload: Column, size: Column | None, seed: int
) -> DataFrame:
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    return docs.select(
        payload, "source", size.alias("size"), sampling_hash.alias("draw")
    )


def _with_copy_counts(
    df: DataFrame, weight: Column, budget: float, max_copies: int, seed: int
) -> DataFrame:
    # Spread rows with the same source and size across all tasks by the leading bits of ``draw``.
    # Rows are also sorted by that hash, so the number of blocks does not affect the result.
    block_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    df = df.withColumn("block", F.shiftright("draw", 64 - block_bits))
    cell_key = F.struct("source", "size", "block").alias("cell")

    cell_counts = settle(
        df.groupBy("source", "size", "block").agg(F.count("*").alias("rows"))
    )
    source_sizes = cell_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    cell_offsets = join_group_summary(
        compute_row_offsets(cell_counts, ["source"], ["size", "block"]),
        with_source_targets(source_sizes, weight, budget, max_copies),
        ["source"],
    ).select(cell_key, "before", "source_size", "target")

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) + 0.5
    ) / _OFFSET_STEPS
    position = F.col("before") + F.row_number().over(
        Window.partitionBy("cell").orderBy("draw")
    )
    start, end = (offset + expected_copies * (F.col("place") - lag) for lag in (1, 0))
    return (
        df.select("*", cell_key)
        .join(cell_offsets, "cell")
        .withColumn("place", position)
        .withColumn("copies", (F.floor(end) - F.floor(start)).cast("int"))
    )
