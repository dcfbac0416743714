"""Schemas for the app's tables and the daily report."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED_SCHEMA = _build_schema(
    user_id=LongType(),
    post_id=LongType(),
    time=TimestampNTZType(),
    action=StringType(),
    gender=IntegerType(),
    os=StringType(),
    age=IntegerType(),
    exp_group=IntegerType(),
    source=StringType(),
    city=StringType(),
    loaded_at=TimestampNTZType(),
)

MESSAGES_SCHEMA = _build_schema(
    user_id=LongType(),
    receiver_id=LongType(),
    time=TimestampNTZType(),
    loaded_at=TimestampNTZType(),
)

EXPORT_LINES_SCHEMA = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)

# Exported lines are feed actions that have not been loaded yet, so they have no loaded_at.
EXPORTED_ACTION_SCHEMA = StructType(
    [field for field in FEED_SCHEMA if field.name != "loaded_at"]
)

EXPERIMENTS_SCHEMA = _build_schema(
    experiment_id=LongType(),
    title=StringType(),
    start_day=DateType(),
    end_day=DateType(),
    control_group=IntegerType(),
    treatment_group=IntegerType(),
)

UNUSUAL_PERIODS_SCHEMA = _build_schema(
    period_id=LongType(), title=StringType(), start_day=DateType(), end_day=DateType()
)

LOAD_RUNS_SCHEMA = _build_schema(
    run_id=LongType(),
    report_day=DateType(),
    started_at=TimestampNTZType(),
    outcome=StringType(),
)

PROFILE_COLUMNS = ("gender", "os", "age")
FEED_COUNTERS = ("views", "likes")
MESSAGE_COUNTERS = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
REPORT_COUNTERS = FEED_COUNTERS + MESSAGE_COUNTERS
REPORT_KEYS = ("event_date", "dimension", "dimension_value")

REPORT = _build_schema(
    event_date=DateType(),
    dimension=StringType(),
    dimension_value=StringType(),
    **{counter: IntegerType() for counter in REPORT_COUNTERS},
)
