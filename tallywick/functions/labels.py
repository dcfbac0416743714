"""Display labels for attribute values in reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Report labels for attributes that the feed stores as integer codes.
CODE_LABELS = {"gender": {0: "Man", 1: "Woman"}}


def decode_labels(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    return F.coalesce(
        *[F.when(code == value, label) for value, label in labels.items()]
    )


def dimension_label(dimension: str) -> Column:
    """Return a dimension's display label, decoding coded values and defaulting to ``Unknown``."""
    value = F.col(dimension)
    if dimension in CODE_LABELS:
        value = decode_labels(value, CODE_LABELS[dimension])
    return F.coalesce(value.cast("string"), F.lit(UNKNOWN))
