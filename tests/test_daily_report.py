"""Test the daily report on a small fixed dataset, along with its load and maintenance jobs."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tallywick import schemas
from tallywick.operators import activity, freshness
from tallywick.operators.activity import daily_report
from tallywick.operators.reshape import conform_to_schema
from tallywick.periods import Period
from tallywick.plans import daily_load, ingest, report_upkeep
from tallywick.plans.morning_report import read_morning_report, write_morning_report
from tallywick.queries.app_data import AppData
from tests.helpers import (
    action,
    assert_rows_equal,
    list_parquet_files,
    create_event_log_df,
    make_message,
    to_datetime,
    settings,
    write_tables,
)

DAY = date(2026, 1, 2)
RUN_DATE = date(2026, 1, 3)
NOON = "2026-01-02 12:00"

# User 2 has two profiles, user 3 only receives, user 4 only sends and user 5 has an unknown gender.
FEED_ROWS = [
    *[
        action(1, NOON, action_type, gender=0, os="iOS", age=25)
        for action_type in ("view", "view", "like")
    ],
    action(2, NOON, gender=1, os="Android", age=30),
    *[
        action(2, NOON, action_type, gender=1, os="iOS", age=30)
        for action_type in ("view", "like")
    ],
    action(5, NOON, "like", gender=2, os="Android", age=25),
]
MESSAGE_ROWS = [
    make_message(*pair, NOON) for pair in [(1, 2), (1, 2), (1, 3), (4, 1), (4, 2)]
]
ADJACENT_DAY_ROWS = [
    action(1, "2026-01-01 23:59:59.999999"),
    action(1, "2026-01-03 00:00"),
]
REPORT = [
    (DAY, "age", "25", 2, 2, 1, 3, 1, 2),
    (DAY, "age", "30", 2, 1, 3, 0, 2, 0),
    (DAY, "age", "Unknown", 0, 0, 1, 2, 1, 2),
    (DAY, "gender", "Man", 2, 1, 1, 3, 1, 2),
    (DAY, "gender", "Unknown", 0, 1, 1, 2, 1, 2),
    (DAY, "gender", "Woman", 2, 1, 3, 0, 2, 0),
    (DAY, "os", "Android", 1, 1, 3, 0, 2, 0),
    (DAY, "os", "Unknown", 0, 0, 1, 2, 1, 2),
    (DAY, "os", "iOS", 3, 2, 1, 3, 1, 2),
]
THREE_DAY_PERIOD = Period.parse("2026-01-01..2026-01-03")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "report")


@pytest.fixture
def logs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_actions=FEED_ROWS + ADJACENT_DAY_ROWS,
        message_actions=MESSAGE_ROWS,
    )
    return AppData(spark, data_dir).log_paths


def read_stored_days(spark, target):
    return sorted(
        {row.event_date.day for row in daily_load.read_report(spark, target).collect()}
    )


def test_daily_report_matches_expected_rows(spark):
    report_df = daily_report(
        create_event_log_df(spark, FEED_ROWS),
        create_event_log_df(spark, MESSAGE_ROWS, schemas.MESSAGES_SCHEMA),
    )
    assert report_df.columns == schemas.REPORT.names
    assert_rows_equal(report_df, REPORT)


def test_int32_limit_applies_only_to_stored_report(spark, logs, target, monkeypatch):
    original_feed_user_day = activity.feed_user_day
    monkeypatch.setattr(
        activity,
        "feed_user_day",
        lambda *args: original_feed_user_day(*args).withColumn("views", F.lit(2**31)),
    )
    report_df = daily_report(
        create_event_log_df(spark, FEED_ROWS),
        create_event_log_df(spark, [], schemas.MESSAGES_SCHEMA),
    )
    assert report_df.agg(F.max("views")).first()[0] == 2**32
    with pytest.raises(PySparkException, match="views does not fit int"):
        daily_load.load_yesterday(spark, *logs, target, RUN_DATE)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_overflow_fails_job(spark, ansi):
    int_schema = spark.createDataFrame([], "views int").schema
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        valid_rows = [(2**31 - 1,), (None,)]
        assert_rows_equal(
            conform_to_schema(
                spark.createDataFrame(valid_rows, "views bigint"), int_schema
            ),
            valid_rows,
        )
        with pytest.raises(
            PySparkException, match="views does not fit int: 2147483648"
        ):
            conform_to_schema(
                spark.createDataFrame([(2**31,)], "views bigint"), int_schema
            ).collect()


def test_load_is_idempotent_and_preserves_other_partitions(spark, logs, target):
    daily_load.load_yesterday(spark, *logs, target, DAY)
    existing_files = list_parquet_files(target)
    for _ in range(2):
        daily_load.load_yesterday(spark, *logs, target, RUN_DATE)
    assert existing_files < list_parquet_files(target)
    assert_rows_equal(
        daily_load.read_report(spark, target).filter(F.col("event_date") >= DAY), REPORT
    )


def test_load_registers_report_in_catalog(spark, logs, target):
    for run_date in (DAY, RUN_DATE):
        daily_load.load_yesterday(
            spark, *logs, target, run_date, catalog_name="nightly_report"
        )
    catalog_df = spark.table("nightly_report").select(*schemas.REPORT.names)
    assert_rows_equal(catalog_df, daily_load.read_report(spark, target).collect())
    assert read_stored_days(spark, target) == [1, 2]


def test_read_failure_aborts_load_before_writing(spark, logs, target, tmp_path):
    with pytest.raises(AnalysisException):
        daily_load.load_yesterday(
            spark, logs[0], str(tmp_path / "absent"), target, RUN_DATE
        )
    assert not (tmp_path / "report").exists()


def test_load_rejects_target_with_mismatched_schema(spark, logs, target):
    create_event_log_df(spark, FEED_ROWS).write.partitionBy("event_date").parquet(
        target
    )
    with pytest.raises(schemas.SchemaError):
        daily_load.load_yesterday(spark, *logs, target, RUN_DATE)
    assert spark.read.parquet(target).count() == len(FEED_ROWS)


def test_reload_clears_partition_with_no_source_rows(spark, logs, target, tmp_path):
    daily_load.load_days(spark, *logs, target, THREE_DAY_PERIOD)
    cleaned_data = AppData(
        spark, write_tables(tmp_path / "cleaned", feed_actions=ADJACENT_DAY_ROWS[:1])
    )
    daily_load.load_days(
        spark, *cleaned_data.log_paths, target, Period(THREE_DAY_PERIOD.start, DAY)
    )
    assert read_stored_days(spark, target) == [1, 3]


def test_backfill_resumes_after_crash_and_skips_committed_batches(
    spark, logs, target, monkeypatch
):
    period = Period.parse("2025-12-31..2026-01-04")
    original_replace_days = daily_load.replace_days

    def crash_after_second_batch_write(df, path, days):
        original_replace_days(df, path, days)
        if DAY in days:
            raise ConnectionError("the job was lost before it recorded the step")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily_load, "replace_days", crash_after_second_batch_write)
        daily_load.catch_up(spark, *logs, target, period, days_per_step=2)
    first_batch_files = {
        name for name in list_parquet_files(target) if "2026-01-01" in name
    }

    assert daily_load.catch_up(spark, *logs, target, period) == [
        Period(DAY, period.end)
    ]
    assert daily_load.catch_up(spark, *logs, target, period) == []
    assert first_batch_files < list_parquet_files(target)
    assert read_stored_days(spark, target) == [1, 2, 3]
    assert_rows_equal(
        daily_load.read_report(spark, target).filter(F.col("event_date") == DAY), REPORT
    )


def test_backfill_skips_days_loaded_by_nightly_job(spark, logs, target):
    daily_load.load_yesterday(spark, *logs, target, RUN_DATE)
    missing_periods = daily_load.find_missing_periods(
        spark, target, THREE_DAY_PERIOD, max_days=10
    )
    assert missing_periods == [Period.parse("2026-01-01"), Period.parse("2026-01-03")]


def test_late_row_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, target, tmp_path
):
    runs = [
        dict(
            run_id=1,
            report_day=date(2026, 1, 1),
            started_at=to_datetime("2026-01-02 01:00"),
        ),
        dict(run_id=2, report_day=DAY, started_at=to_datetime("2026-01-03 01:00")),
    ]
    # The late-arriving action gives user 1 a profile, moving their message out of gender Unknown.
    data_dir = write_tables(
        tmp_path,
        feed_actions=[
            ADJACENT_DAY_ROWS[0],
            action(1, NOON, loaded_at="2026-01-05", gender=0),
        ],
        message_actions=[make_message(1, 1, NOON)],
        load_runs=[run | {"outcome": "success"} for run in runs],
    )
    data = AppData(spark, data_dir)
    source_paths = (*data.log_paths, data.load_runs_path)
    report_upkeep.rebuild_as_loaded(spark, *source_paths, target)
    first_day_files = {
        name for name in list_parquet_files(target) if "2026-01-01" in name
    }

    changes_df = report_upkeep.merge_late_rows(
        spark, *source_paths, target, str(tmp_path / "changes")
    )
    assert_rows_equal(
        changes_df.filter("change != 'unchanged'").select(
            "dimension", "dimension_value", "change"
        ),
        [
            ("gender", "Man", "inserted"),
            ("gender", "Unknown", "deleted"),
            ("os", "Unknown", "updated"),
            ("age", "Unknown", "updated"),
        ],
    )
    assert first_day_files < list_parquet_files(target)
    assert_rows_equal(
        daily_load.read_report(spark, target), daily_report(*data.logs()).collect()
    )
    assert all(
        row.agrees
        for row in report_upkeep.reconcile_report(
            spark, *source_paths, target
        ).collect()
    )

    files_after_merge = list_parquet_files(target)
    rerun_changes_df = report_upkeep.merge_late_rows(
        spark, *source_paths, target, str(tmp_path / "changes")
    )
    assert {row.change for row in rerun_changes_df.collect()} == {"unchanged"}
    assert list_parquet_files(target) == files_after_merge


def make_successful_runs(*days):
    return [
        dict(run_id=day, report_day=date(2026, 1, day), outcome="success")
        | {"started_at": to_datetime(f"2026-01-{day + 1:02} 01:00")}
        for day in days
    ]


def test_maintenance_jobs_preserve_custom_dimensions(spark, target, tmp_path):
    feed_rows = [
        action(1, f"2026-01-0{day}", source="ads", city="A") for day in (1, 2, 3, 4)
    ]
    feed_rows.append(
        action(2, NOON, loaded_at="2026-01-09", source="organic", city="B")
    )
    data_dir = write_tables(
        tmp_path, feed_actions=feed_rows, load_runs=make_successful_runs(1, 2)
    )
    data = AppData(spark, data_dir)
    dimensions = ["source", "city"]
    source_paths = (*data.log_paths, data.load_runs_path)
    daily_load.load_yesterday(spark, *data.log_paths, target, DAY, dimensions)
    report_upkeep.rebuild_as_loaded(spark, *source_paths, target)
    report_upkeep.merge_late_rows(
        spark, *source_paths, target, str(tmp_path / "changes")
    )
    daily_load.catch_up(spark, *data.log_paths, target, Period(RUN_DATE, RUN_DATE))
    daily_load.load_yesterday(spark, *data.log_paths, target, date(2026, 1, 5))
    with pytest.raises(ValueError, match="is a report by"):
        daily_load.load_days(
            spark, *data.log_paths, target, THREE_DAY_PERIOD, ["city", "source"]
        )
    expected = daily_report(*data.logs(), dimensions).collect()
    assert_rows_equal(daily_load.read_report(spark, target), expected)
    reconciliation_df = report_upkeep.reconcile_report(
        spark, *source_paths, target
    ).select("dimension", "agrees")
    assert_rows_equal(reconciliation_df, [("source", True), ("city", True)] * 2)


def test_load_does_not_overwrite_report_without_dimension_metadata(spark, logs, target):
    city_report_df = daily_report(
        create_event_log_df(spark, FEED_ROWS),
        create_event_log_df(spark, [], schemas.MESSAGES_SCHEMA),
        ["city"],
    )
    conform_to_schema(city_report_df, schemas.REPORT).write.partitionBy(
        "event_date"
    ).parquet(target)
    with pytest.raises(ValueError, match="is a report by"):
        daily_load.load_yesterday(spark, *logs, target, RUN_DATE)


def test_merge_scans_only_newly_ingested_batches(spark, target, tmp_path, monkeypatch):
    log_paths = (str(tmp_path / "feed"), str(tmp_path / "messages"))
    scanned_row_counts = []
    original_missed_rows = freshness.missed_rows

    def spy_missed_rows(feed_df, *args):
        scanned_row_counts.append(feed_df.count())
        return original_missed_rows(feed_df, *args)

    monkeypatch.setattr(freshness, "missed_rows", spy_missed_rows)
    late_batches = [
        [action(9, NOON, loaded_at=f"2026-01-0{day}", age=day)] for day in (5, 6)
    ]
    for batch_id, rows in enumerate([FEED_ROWS + ADJACENT_DAY_ROWS[:1], *late_batches]):
        data_dir = write_tables(
            tmp_path / "in", feed_actions=rows, load_runs=make_successful_runs(1, 2)
        )
        data = AppData(spark, data_dir)
        ingest.ingest_feed(spark, data.feed_path, log_paths[0], str(batch_id))
        if batch_id == 0:
            create_event_log_df(spark, [], schemas.MESSAGES_SCHEMA).write.parquet(
                log_paths[1]
            )
            report_upkeep.rebuild_as_loaded(
                spark, *log_paths, data.load_runs_path, target
            )
        changes_path = str(tmp_path / "changes")
        report_upkeep.merge_late_rows(
            spark, *log_paths, data.load_runs_path, target, changes_path
        )
    assert scanned_row_counts[1:] == [1, 1]
    expected = daily_report(*map(spark.read.parquet, log_paths)).collect()
    assert_rows_equal(daily_load.read_report(spark, target), expected)


def test_morning_report_is_idempotent_and_sorted_by_date(spark, logs, tmp_path):
    for _ in range(2):
        write_morning_report(spark, logs[0], str(tmp_path / "out"), RUN_DATE)
    (digest_file,) = (tmp_path / "out" / "2026-01-03" / "digest").glob("part-*")
    expected_lines = [
        "Feed metrics for 2026-01-02",
        "DAU: 3",
        "Views: 4",
        "Likes: 3",
        "CTR: 0.75",
    ]
    assert digest_file.read_text() == "\n".join(expected_lines) + "\n"
    report_rows = read_morning_report(spark, str(tmp_path / "out"), RUN_DATE).collect()
    assert [row.date.day for row in report_rows if row.metric != "digest"] == [
        1
    ] * 4 + [2] * 4
