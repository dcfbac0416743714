"""Live jobs between batches, and after crashes."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tallywick import schemas
from tallywick.queries import (
    audience_sql,
    experiments_sql,
    intake_sql,
    kpis_sql,
    live_sql,
    reports_sql,
)
from tallywick.queries.calendar import EXPERIMENT_WEEK
from tallywick.sources import files
from tallywick.streaming.arrivals import LiveArrivals
from tallywick.streaming.counters import ExperimentMonitor, LiveSeries
from tallywick.streaming.day_tables import (
    LiveKpis,
    LiveMessageDays,
    LiveReport,
    LiveServiceOverlap,
)
from tallywick.streaming.imports import LiveImport
from tallywick.streaming.replay import replay
from tests.helpers import (
    action,
    assert_matches_sql,
    assert_rows_equal,
    make_message,
    write_parquet,
)

EVENT_LOG_TABLES = ["feed_actions", "message_actions"]

# Each job with its input tables and the statement of its result.
STREAMING_JOB_CASES = {
    LiveKpis: (["feed_actions"], kpis_sql.DAILY_KPIS),
    LiveReport: (EVENT_LOG_TABLES, reports_sql.ALL_DAYS_REPORT),
    LiveMessageDays: (["message_actions"], reports_sql.MESSAGE_USER_DAY),
    LiveServiceOverlap: (EVENT_LOG_TABLES, audience_sql.SERVICE_OVERLAP),
    LiveArrivals: (["feed_actions"], audience_sql.NEW_USERS),
    LiveSeries: (["feed_actions"], live_sql.ON_TIME_AND_LATE_ACTIONS),
    LiveImport: (["feed_export_lines"], intake_sql.LINES_PER_FILE),
    ExperimentMonitor: (["feed_actions"], experiments_sql.CTR_WELCH_TEST),
}


@pytest.mark.parametrize("kind", STREAMING_JOB_CASES, ids=lambda kind: kind.__name__)
def test_crashes_and_random_arrival_change_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    tables, statement = STREAMING_JOB_CASES[kind]
    job = kind(
        spark,
        str(tmp_path / "job"),
        *([EXPERIMENT_WEEK] if kind is ExperimentMonitor else []),
    )
    landings = [str(tmp_path / table) for table in tables]
    for table, landing in zip(tables, landings):
        spark.read.parquet(f"{awkward_dir}/{table}.parquet").repartition(
            2
        ).write.parquet(landing)
    absorb, attempts = kind.absorb, Counter()

    def lose_the_marker(spark, path):
        raise ConnectionError("lost before a write was marked as complete")

    def unreliable(self, batch, number):
        attempts[number] += 1
        with monkeypatch.context() as patch:
            if (number, attempts[number]) == (1, 1):
                patch.setattr(files, "write_marker", lose_the_marker)
            absorb(self, batch, number)
        if number == 1 and attempts[number] <= 2:
            raise ConnectionError("lost before the batch was committed")

    monkeypatch.setattr(kind, "absorb", unreliable)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="lost before"):
            job.run(landings, max_files_per_batch=1)
    job.run(landings, max_files_per_batch=1)
    assert attempts == {0: 1, 1: 3}
    assert_matches_sql(job.table(), awkward_dir, statement)


def test_the_files_that_a_batch_reads_do_not_grow(
    spark, awkward_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    batches = 23
    read = DataFrameReader.parquet
    session.conf.set("spark.sql.shuffle.partitions", "1")
    files_read = {
        kind.__name__: [0]
        for kind in STREAMING_JOB_CASES
        if kind not in (LiveSeries, LiveImport)
    }

    def counting_read(reader, *paths, **options):
        frame = read(reader, *paths, **options)
        for name in files_read.keys() & paths[0].split("/"):
            files_read[name][-1] += len(frame.inputFiles())
        return frame

    def run(kind):
        def absorb(self, changes, number):
            files_read[kind.__name__].append(0)
            kind.absorb(self, changes, number)

        tables, statement = STREAMING_JOB_CASES[kind]
        settings = [EXPERIMENT_WEEK] if kind is ExperimentMonitor else []
        counted = type("Counted", (kind,), {"absorb": absorb})
        job = counted(session, str(tmp_path / kind.__name__), *settings)
        job.run([str(tmp_path / table) for table in tables], max_files_per_batch=1)
        assert_matches_sql(job.table(), awkward_dir, statement)

    for table in EVENT_LOG_TABLES:
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        order = random.Random(0).sample(range(len(rows)), len(rows))
        (tmp_path / table).mkdir()
        for batch in range(batches):
            pq.write_table(
                rows.take(order[batch::batches]), tmp_path / table / f"{batch}.parquet"
            )
    monkeypatch.setattr(DataFrameReader, "parquet", counting_read)
    with ThreadPoolExecutor(len(files_read)) as pool:
        list(
            pool.map(
                run,
                [kind for kind in STREAMING_JOB_CASES if kind.__name__ in files_read],
            )
        )
    for _, *counts in files_read.values():
        # Eight increments are folded into one file, and eight such files into one again.
        assert len(counts) == batches and max(counts[8:-1]) <= max(counts[:8]) + 1


def test_the_report_is_current_after_each_batch_and_drops_vanished_slices(
    spark, tmp_path
):
    job = LiveReport(spark, str(tmp_path / "job"))
    landings = [tmp_path / "feed", tmp_path / "messages"]

    def genders():
        job.run(list(map(str, landings)))
        return (
            job.table()
            .filter("dimension = 'gender'")
            .select("dimension_value", "messages_sent")
        )

    landings[0].mkdir()
    write_parquet(
        landings[1] / "1.parquet",
        [make_message(1, 1, "2026-01-02")],
        schemas.MESSAGES_SCHEMA,
    )
    assert_rows_equal(genders(), [("Unknown", 1)])
    write_parquet(
        landings[0] / "1.parquet",
        [action(1, "2026-01-02", gender=1)],
        schemas.FEED_SCHEMA,
    )
    assert_rows_equal(genders(), [("Woman", 1)])
    assert_rows_equal(genders(), [("Woman", 1)])


def test_the_report_counts_a_partner_once_a_day_without_a_state_store(spark, tmp_path):
    job = LiveReport(spark, str(tmp_path / "job"))
    logs = [tmp_path / "feed", tmp_path / "messages"]
    for number, (gender, receivers) in enumerate([(1, [2]), (0, [2, 2, 3])]):
        actions = [action(1, "2026-01-02", gender=gender)]
        messages = [make_message(1, receiver, "2026-01-02") for receiver in receivers]
        write_parquet(logs[0] / f"{number}.parquet", actions, schemas.FEED_SCHEMA)
        write_parquet(logs[1] / f"{number}.parquet", messages, schemas.MESSAGES_SCHEMA)
        job.run(list(map(str, logs)))
    counters = [
        "views",
        "messages_sent",
        "users_sent",
        "messages_received",
        "users_received",
    ]
    assert_rows_equal(
        job.table().filter("dimension = 'gender'").select("dimension_value", *counters),
        [("Man", 1, 4, 2, 0, 0), ("Woman", 1, 0, 0, 0, 0), ("Unknown", 0, 0, 0, 4, 2)],
    )
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_a_job_with_an_interval_keeps_picking_up_files_until_it_is_stopped(
    spark, tmp_path
):
    job = LiveKpis(spark, str(tmp_path / "job"))
    landing = tmp_path / "feed"
    landing.mkdir()
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(job.run, [str(landing)], every="100 milliseconds")
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for user in (1, 2):
                write_parquet(
                    tmp_path / "next", [action(user, "2026-01-02")], schemas.FEED_SCHEMA
                )
                (tmp_path / "next").rename(landing / f"{user}.parquet")
                # The first call may be answered by a listing that began before the file landed.
                query.processAllAvailable()
                query.processAllAvailable()
                assert job.table().first().dau == user
        finally:
            query.stop()
        assert running.result() is None


def test_a_landing_folder_with_the_wrong_log_is_refused(spark, tmp_path):
    write_parquet(
        tmp_path / "landing" / "1.parquet",
        [make_message(1, 2, "2026-01-02")],
        schemas.MESSAGES_SCHEMA,
    )
    with pytest.raises(
        schemas.SchemaError, match="action should be string but is missing"
    ):
        LiveKpis(spark, str(tmp_path / "job")).run([str(tmp_path / "landing")])


def test_late_actions_move_a_user_to_earlier_cohorts(spark, tmp_path):
    job = LiveArrivals(spark, str(tmp_path / "job"))
    landing = tmp_path / "feed"
    steps = [
        (action(1, "2026-01-05", source="ads"), (date(2026, 1, 5), "ads", 1)),
        (action(1, "2026-01-02"), (date(2026, 1, 2), "Unknown", 1)),
        (action(1, "2026-01-02", source="organic"), (date(2026, 1, 2), "organic", 1)),
        (action(1, "2026-01-03", source="ads"), (date(2026, 1, 2), "organic", 1)),
    ]
    for number, (row, cohort) in enumerate(steps):
        write_parquet(landing / f"{number}.parquet", [row], schemas.FEED_SCHEMA)
        job.run([str(landing)])
        assert_rows_equal(job.table(), [cohort])


def test_rows_loaded_after_one_at_night_are_set_aside(spark, tmp_path):
    job = LiveSeries(spark, str(tmp_path / "job"))
    landing = tmp_path / "feed"
    arrivals = ["2026-01-01", "2026-01-03 01:00:00", "2026-01-03 01:00:00.000001"]
    rows = [
        action(n, "2026-01-02 12:00", loaded_at=at, city="A")
        for n, at in enumerate(arrivals)
    ]
    write_parquet(landing / "1.parquet", rows, schemas.FEED_SCHEMA)
    for _ in range(2):
        job.run([str(landing)])
    assert_rows_equal(job.table(), [("A", date(2026, 1, 2), 2, 1)])
    assert_rows_equal(job.late_rows().select("user_id"), [(2,)])


def test_every_imported_line_is_written_once(spark, awkward_dir, tmp_path):
    job = LiveImport(spark, str(tmp_path))
    lines = spark.read.parquet(f"{awkward_dir}/feed_export_lines.parquet")
    replay(job, [lines], arrival="line_id")
    assert_rows_equal(
        spark.read.parquet(job.target).select("line_id"),
        lines.select("line_id").collect(),
    )
    assert spark.read.parquet(job.target).select("delivery").distinct().count() == 3
