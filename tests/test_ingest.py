"""Test ingestion and validation of logs and export lines, and user table merges."""

from collections import Counter
from datetime import date

import pytest

from tallywick import schemas
from tallywick.operators.activity import daily_report
from tallywick.operators.audience import service_overlap, service_usage
from tallywick.operators.forecast.series import daily_series
from tallywick.operators.kpis import compute_daily_kpis
from tallywick.plans import ingest, nightly
from tallywick.plans.user_table import merge_delivery, get_user_table
from tallywick.queries.app_data import AppData
from tallywick.queries.nightly_sql import DAILY_OVERVIEW
from tallywick.sources import files
from tallywick.sources.deliveries import read_days
from tallywick.sources.logs import read_feed, read_messages
from tests.awkward_tables import EXPORT_LINE_CASES, make_export_rows
from tests.helpers import (
    action,
    assert_matches_sql,
    assert_rows_equal,
    list_parquet_files,
    create_event_log_df,
    make_message,
    to_datetime,
    write_parquet,
    write_tables,
)


def test_ingest_is_lossless_and_idempotent(spark, awkward_dir, tmp_path):
    data = AppData(spark, awkward_dir)
    target = str(tmp_path / "feed")
    for _ in range(2):
        ingest.ingest_feed(spark, data.feed_path, target)
    accepted = (
        read_feed(spark, ingest.accepted_table_path(target))
        .drop("event_date")
        .collect()
    )
    quarantine_df = spark.read.parquet(ingest.quarantine_table_path(target))
    rejected = quarantine_df.select(*schemas.FEED_SCHEMA.names).collect()
    assert Counter(accepted + rejected) == Counter(
        data.feed().drop("event_date").collect()
    )
    assert {row.action for row in accepted} == {"view", "like"}
    assert {row.status for row in quarantine_df.collect()} == {
        "no_time",
        "no_user",
        "bad_action",
    }


def test_ingested_and_raw_logs_produce_same_results(spark, awkward_dir, tmp_path):
    data = AppData(spark, awkward_dir)
    targets = (str(tmp_path / "feed"), str(tmp_path / "messages"))
    ingest.ingest_feed(spark, data.feed_path, targets[0])
    ingest.ingest_messages(spark, data.messages_path, targets[1])

    def run_queries(feed_df, messages_df):
        yield compute_daily_kpis(feed_df)
        yield daily_report(feed_df, messages_df)
        yield service_overlap(service_usage(feed_df, messages_df))
        yield daily_series(feed_df, ["city"], date(2026, 3, 1))

    ingested_results = run_queries(
        read_feed(spark, targets[0]), read_messages(spark, targets[1])
    )
    for actual_df, expected_df in zip(ingested_results, run_queries(*data.logs())):
        assert_rows_equal(actual_df, expected_df.collect())


def test_overwriting_delivery_does_not_list_data_files(spark, tmp_path, monkeypatch):
    listed_paths, original_find = [], files.find
    monkeypatch.setattr(
        files,
        "find",
        lambda *args: listed_paths.extend(original_find(*args)) or original_find(*args),
    )
    source = write_parquet(
        tmp_path / "delivery", [action(1, "2026-01-02")], schemas.FEED_SCHEMA
    )
    for _ in range(2):
        ingest.ingest_feed(spark, source, str(tmp_path / "feed"))
    assert listed_paths and all(path.endswith("delivery=full") for path in listed_paths)


def test_nightly_refresh_rewrites_only_affected_days_without_double_counting(
    spark, tmp_path, monkeypatch
):
    # The late-arriving action moves user 1's message out of the Unknown slice, removing that slice.
    feed_rows = [
        action(2, "2026-01-01"),
        action(1, "2026-01-02", loaded_at="2026-01-05", gender=0),
    ]
    cutoff = to_datetime("2026-01-02")
    data_dir = write_tables(
        tmp_path, feed_actions=feed_rows, message_actions=[make_message(1, 1, cutoff)]
    )
    log_paths = AppData(spark, data_dir).log_paths
    target = str(tmp_path / "out")
    day1, day2 = date(2026, 1, 1), date(2026, 1, 2)
    assert nightly.refresh_nightly(
        spark, *log_paths, target, loaded_through=cutoff
    ) == [day1, day2]
    day1_files = {name for name in list_parquet_files(target) if f"={day1}" in name}

    def raise_connection_error(*args):
        raise ConnectionError("lost after the logs were stored")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(nightly, "replace_days", raise_connection_error)
        nightly.refresh_nightly(spark, *log_paths, target, loaded_after=cutoff)
    assert nightly.refresh_nightly(spark, *log_paths, target, loaded_after=cutoff) == [
        day2
    ]
    with pytest.raises(ValueError, match="overlaps"):
        nightly.refresh_nightly(spark, *log_paths, target)

    assert day1_files < list_parquet_files(target)
    assert (
        len(
            read_days(spark, f"{target}/feed", schemas.FEED_SCHEMA, [day2]).inputFiles()
        )
        == 1
    )
    assert_matches_sql(
        nightly.build_nightly_overview(spark, target), data_dir, DAILY_OVERVIEW
    )
    expected = daily_report(*AppData(spark, data_dir).logs()).collect()
    assert_rows_equal(nightly.read_nightly_tables(spark, target)["report"], expected)


def test_later_delivery_appends_to_existing_date_partition(spark, tmp_path):
    target = str(tmp_path / "feed")
    for user, delivery in [(1, "monday"), (2, "tuesday"), (2, "tuesday")]:
        source = write_parquet(
            tmp_path / delivery, [action(user, "2026-01-02")], schemas.FEED_SCHEMA
        )
        assert ingest.ingest_feed(spark, source, target, delivery).first().n_rows == 1
    assert_rows_equal(
        read_feed(spark, ingest.accepted_table_path(target)).select("user_id"),
        [(1,), (2,)],
    )


def test_corrected_delivery_overwrites_all_its_previous_rows(spark, tmp_path):
    source = tmp_path / "delivery"
    target = str(tmp_path / "feed")
    for times in (["2026-01-02", None], ["2026-01-03", "2026-01-03"]):
        write_parquet(source, [action(1, time) for time in times], schemas.FEED_SCHEMA)
        status_counts_df = ingest.ingest_feed(spark, str(source), target)
    assert_rows_equal(status_counts_df.select("status", "n_rows"), [("accepted", 2)])
    assert_rows_equal(
        spark.read.parquet(target).select("time"), [(to_datetime("2026-01-03"),)] * 2
    )


def test_rejects_path_as_delivery_name(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="name a delivery"):
        ingest.ingest_feed(
            spark, AppData(spark, awkward_dir).feed_path, str(tmp_path), "a/*"
        )


def test_import_exports_assigns_status_and_quarantines_malformed_lines_verbatim(
    spark, tmp_path
):
    rows = make_export_rows([text for text, _ in EXPORT_LINE_CASES])
    source = write_parquet(tmp_path / "lines", rows, schemas.EXPORT_LINES_SCHEMA)
    target = str(tmp_path / "out")
    written_rows = (
        ingest.import_exports(spark, source, target).orderBy("line_no").collect()
    )
    assert [row.status for row in written_rows] == [
        status for _, status in EXPORT_LINE_CASES
    ]
    assert_rows_equal(
        spark.read.parquet(ingest.quarantine_table_path(target)).select(
            "file_name", "line_no", "line_text", "status"
        ),
        [
            ("export.tsv", line_no, text, status)
            for line_no, (text, status) in enumerate(EXPORT_LINE_CASES, start=1)
            if status != "ok"
        ],
    )
    accepted_df = spark.read.parquet(ingest.accepted_table_path(target))
    schemas.validate_schema(
        accepted_df.schema, schemas.EXPORTED_ACTION_SCHEMA, "the typed table"
    )
    assert accepted_df.count() == sum(status == "ok" for _, status in EXPORT_LINE_CASES)


def test_merge_delivery_is_idempotent_and_late_rows_update_first_seen(spark, tmp_path):
    target = str(tmp_path / "users")
    initial_df = create_event_log_df(spark, [action(1, "2026-01-05", source="ads")] * 2)
    late_df = create_event_log_df(
        spark,
        [
            action(1, "2026-01-02"),
            action(1, "2026-01-02", source="organic"),
            action(2, "2026-01-06"),
        ],
    )
    was_merged = [
        merge_delivery(df, target, delivery_no)
        for delivery_no, df in [(1, initial_df), (2, late_df), (2, late_df)]
    ]
    assert was_merged == [True, True, False]
    with pytest.raises(
        ValueError, match="delivery 3 has to be merged before delivery 4"
    ):
        merge_delivery(late_df, target, 4)
    assert_rows_equal(
        get_user_table(spark, target).read(),
        [
            (1, to_datetime("2026-01-02"), "organic", to_datetime("2026-01-05"), 4),
            (2, to_datetime("2026-01-06"), None, to_datetime("2026-01-06"), 1),
        ],
    )
