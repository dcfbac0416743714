"""Bitmask encoding of users' active days.

Tracking users over time requires a shuffle by user. With one bit per day, each user contributes one
row per 64 days to that shuffle instead of one row per visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_BLOCK = 64

_DAY_OFFSET_SQL = f"pmod(unix_date(event_date), {DAYS_PER_BLOCK})"


def block_start() -> Column:
    """Return the first day of the block containing ``event_date``, for use as a grouping key."""
    return F.expr(f"event_date - {_DAY_OFFSET_SQL}").alias("block_start")


def day_mask() -> Column:
    """Aggregate a block's rows into a bitmask with one bit set per distinct ``event_date``."""
    return F.expr(f"bit_or(shiftleft(1L, {_DAY_OFFSET_SQL}))").alias("day_mask")


def explode_day_masks(masks: DataFrame) -> DataFrame:
    """Replace ``block_start`` and ``day_mask`` with one row per ``event_date`` in the mask."""
    bit_positions = F.sequence(F.lit(0), F.lit(DAYS_PER_BLOCK - 1))
    return (
        masks.withColumn("place", F.explode(bit_positions))
        .filter("getbit(day_mask, place) = 1")
        .withColumn("event_date", F.date_add("block_start", "place"))
        .drop("block_start", "day_mask", "place")
    )


def distinct_user_days(events: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``event_date``) pairs, partitioned by ``user_id``."""
    masks = events.groupBy("user_id", block_start()).agg(day_mask())
    return explode_day_masks(masks.repartition("user_id"))
