"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
INPUT_ROW_COLUMN = "input_row"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the whitespace-delimited words in the text."""
    return F.size(words(text)).cast("long")


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit hash to shuffle in place of the text. Null hashes as the empty string."""
    return F.unhex(F.md5(null_to_empty(text)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambda functions, so an array derived
    from a string and indexed in a loop would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def block_count(bucket_size: Column, max_block_size: int) -> Column:
    """Return how many blocks of at most about ``max_block_size`` to split a bucket into.

    If that would produce only a few blocks, smaller blocks are used to increase parallelism.
    """
    return F.ceil(
        F.greatest(
            bucket_size / max_block_size, 4 * F.sqrt(bucket_size / max_block_size)
        )
    )


def explode_block_ids(num_blocks: Column) -> Column:
    """Generate one row per block id from 0 to ``num_blocks - 1``."""
    return F.explode(F.sequence(F.lit(0), num_blocks - 1))


def pack_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias(INPUT_ROW_COLUMN)


def unpack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the ``pack_row`` struct. Extra columns replace same-named ones, as ``withColumns``."""
    columns = {
        name.lower(): F.col(INPUT_ROW_COLUMN)[name].alias(name)
        for name in df.schema[INPUT_ROW_COLUMN].dataType.names
    }
    columns.update(
        {name.lower(): value.alias(name) for name, value in extra_cols.items()}
    )
    return df.select(*columns.values())
