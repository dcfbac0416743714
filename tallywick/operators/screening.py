"""Data quality validation for log rows and export lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tallywick.functions.fields import (
    NUMBER_PATTERN,
    is_missing,
    matches_fully,
    parse_field,
)
from tallywick.functions.metrics import LIKE, VIEW
from tallywick.schemas import EXPORTED_ACTION_SCHEMA

ACCEPTED = "accepted"

HEADER, OK, BAD_SHAPE, BAD_VALUE = LINE_STATUSES = (
    "header",
    "ok",
    "bad_shape",
    "bad_value",
)

# Types that can be inferred for a text column, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add ``status`` to each action: ``accepted``, or the first failed validation check."""
    status = (
        F.when(F.col("time").isNull(), "no_time")
        .when(F.col("user_id").isNull(), "no_user")
        .when(F.col("action").isin(VIEW, LIKE), ACCEPTED)
        .otherwise("bad_action")
    )
    return feed.withColumn("status", status)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``status`` to each message: ``accepted``, or the first failed validation check."""
    status = (
        F.when(F.col("time").isNull(), "no_time")
        .when(F.col("user_id").isNull(), "no_sender")
        .when(F.col("receiver_id").isNull(), "no_receiver")
        .otherwise(ACCEPTED)
    )
    return messages.withColumn("status", status)


def count_feed_by_status(validated_df: DataFrame) -> DataFrame:
    """Count rows, users and late rows (loaded on a later day) per ``event_date`` and ``status``."""
    return validated_df.groupBy("event_date", "status").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(F.col("loaded_at").cast("date") > F.col("event_date")).alias(
            "n_late"
        ),
    )


def count_messages_by_status(validated_df: DataFrame) -> DataFrame:
    """Count rows, senders and recipients per ``event_date`` and ``status``."""
    return validated_df.groupBy("event_date", "status").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_senders"),
        F.count_distinct("receiver_id").alias("n_receivers"),
    )


def _is_header(schema: StructType) -> Column:
    return F.col("line_text") == "\t".join(schema.names)


def parse_export_lines(
    lines: DataFrame, schema: StructType = EXPORTED_ACTION_SCHEMA
) -> DataFrame:
    """Add each line's ``status`` and its typed fields, which are null unless the status is ``ok``.

    Lines are split on every tab, with no quoting, escaping or trimming. Headers are detected by
    content, because concatenated exports repeat them in the middle of a file.
    """
    raw_values = {
        field.name: F.get("fields", index) for index, field in enumerate(schema)
    }
    typed_df = lines.withColumn("fields", F.split("line_text", "\t")).withColumns(
        {
            field.name: parse_field(raw_values[field.name], field.dataType)
            for field in schema
        }
    )
    status = F.when(_is_header(schema), HEADER).when(
        F.size("fields") != len(schema), BAD_SHAPE
    )
    for field in schema:
        if field.dataType != StringType():
            status = status.when(
                F.isnull(field.name) & ~is_missing(raw_values[field.name]), BAD_VALUE
            )
    is_ok = F.col("status") == OK
    return typed_df.withColumn("status", status.otherwise(OK)).select(
        *lines.columns,
        "status",
        *[F.when(is_ok, F.col(name)).alias(name) for name in schema.names],
    )


def count_export_lines_by_status(parsed_df: DataFrame) -> DataFrame:
    """Count the lines with each status per ``file_name``."""
    counts = [
        F.count_if(F.col("status") == name).alias(f"{name}_lines")
        for name in LINE_STATUSES
    ]
    return parsed_df.groupBy("file_name").agg(*counts)


def infer_export_types(
    lines: DataFrame, schema: StructType = EXPORTED_ACTION_SCHEMA
) -> DataFrame:
    """Infer the narrowest type that fits each column's values, per file.

    A column that is ``bigint`` in one file and ``double`` or ``string`` in the next shows where
    schema inference would cause schema drift. Lines with the wrong field count are skipped.
    """
    tab_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit("\t"))
    )
    fields = lines.filter(~_is_header(schema) & (tab_count == len(schema) - 1)).select(
        "file_name", F.posexplode(F.split("line_text", "\t")).alias("position", "field")
    )
    field = F.col("field")
    type_index = (
        F.when(is_missing(field), None)
        .when(
            parse_field(field, LongType()).isNotNull(), INFERRED_TYPES.index("bigint")
        )
        .when(matches_fully(field, NUMBER_PATTERN), INFERRED_TYPES.index("double"))
        .otherwise(INFERRED_TYPES.index("string"))
    )
    column_stats = fields.groupBy("file_name", "position").agg(
        F.coalesce(F.max(type_index), F.lit(INFERRED_TYPES.index("string"))).alias(
            "width"
        ),
        F.count_if(~is_missing(field)).alias("n_values"),
        F.count_if(is_missing(field)).alias("n_missing"),
    )
    return column_stats.select(
        "file_name",
        F.get(F.lit(schema.names), "position").alias("column_name"),
        F.get(F.lit(list(INFERRED_TYPES)), "width").alias("inferred_type"),
        "n_values",
        "n_missing",
    )
