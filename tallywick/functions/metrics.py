"""Feed action counts and the ratio metrics derived from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
LIKE = "like"


def action_counts() -> list[Column]:
    """Return ``views`` and ``likes`` aggregates. Matching is case- and whitespace-sensitive."""
    return [
        F.count_if(F.col("action") == VIEW).alias("views"),
        F.count_if(F.col("action") == LIKE).alias("likes"),
    ]


def action_flags() -> list[Column]:
    """Return boolean ``views`` and ``likes`` columns that flag each row's action."""
    return [
        (F.col("action") == VIEW).alias("views"),
        (F.col("action") == LIKE).alias("likes"),
    ]


def sum_counters(counter_cols: Iterable[str]) -> list[Column]:
    """Return a sum aggregate per counter column, keeping its name and replacing null with 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counter_cols]


def ctr() -> Column:
    """Return the click-through rate ``likes / views``; null if there are no views. May exceed 1."""
    return F.try_divide("likes", "views")


def pooled_ctr() -> Column:
    """Return a group's pooled CTR, computed as a ratio of sums rather than a mean of ratios."""
    return F.try_divide(F.sum("likes"), F.sum("views"))


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round like NumPy: scale, round half to even, then scale back.

    ``round`` and ``bround`` use the decimal representation instead, and differ at 0.125 and 0.575.
    """
    return F.rint(value * 10**digits) / 10**digits
