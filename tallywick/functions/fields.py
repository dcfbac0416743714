"""Null handling, escaping and strict type parsing for TSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType

NULL_FIELD = r"\N"
# Escape sequence for the empty string.
EMPTY_FIELD = r"\E"

# Patterns a field must fully match. Spark's casts also accept padding, signs and date-only values.
INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Characters that are not allowed in a field, mapped to their escape sequences.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
# Placeholder for a literal backslash while the other escape sequences are decoded.
_BACKSLASH_PLACEHOLDER = r"\B"


def matches_fully(field: Column, pattern: str) -> Column:
    """Check whether the entire field matches ``pattern``, without ignoring a trailing newline."""
    return field.rlike(rf"\A(?:{pattern})\z")


def is_missing(field: Column) -> Column:
    """Check whether an exported field is empty or holds the null marker."""
    return field.isin("", NULL_FIELD)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse the field as ``data_type``, returning null if it is missing or malformed."""
    if isinstance(data_type, StringType):
        return F.when(~is_missing(field), field)
    if isinstance(data_type, IntegralType):
        return F.when(matches_fully(field, INTEGER_PATTERN), field.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return F.when(matches_fully(field, TIME_PATTERN), field.try_cast(data_type))
    raise TypeError(f"exports have no fields of type {data_type.simpleString()}")


def escape(text: Column) -> Column:
    """Backslash-escape text so it can be written as a single TSV field."""
    for char, escape_seq in {"\\": "\\\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit(escape_seq))
    return text


def unescape(field: Column) -> Column:
    """Decode backslash escape sequences. This is the inverse of ``escape``."""
    field = F.replace(field, F.lit("\\\\"), F.lit(_BACKSLASH_PLACEHOLDER))
    for char, escape_seq in {
        **_ESCAPES,
        "": EMPTY_FIELD,
        "\\": _BACKSLASH_PLACEHOLDER,
    }.items():
        field = F.replace(field, F.lit(escape_seq), F.lit(char))
    return field
