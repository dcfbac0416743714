"""Tests for readers, writers and the shared checkpoint directory."""

import random
from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tallywick import schemas
from tallywick.periods import Period
from tallywick.session import materialize, get_shared_dir
from tallywick.sources.catalog import run_sql
from tallywick.sources.database import Database, append_rows, publish_days, read_query
from tallywick.sources.logs import read_feed, read_messages
from tallywick.sources.tables import (
    IncrementalTable,
    VersionedTable,
    replace_table,
    write_and_read_back_all,
)
from tallywick.sources.tsv import read_tsv, write_tsv
from tests.awkward_tables import OS_VALUES
from tests.helpers import (
    action,
    assert_rows_equal,
    create_event_log_df,
    settings,
    write_parquet,
)

JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    feed_df = (
        create_event_log_df(spark, [action(1, "2026-01-02")])
        .drop("city")
        .withColumn("age", F.lit("30"))
    )
    feed_df.write.parquet(str(tmp_path / "feed"))
    with pytest.raises(
        schemas.SchemaError, match="age should be int but is string; city .* missing"
    ):
        read_feed(spark, str(tmp_path / "feed"))


def test_timestamps_require_time_zone_and_convert_to_local_date(spark, tmp_path):
    late_evening = datetime(2026, 1, 2, 22, 30, tzinfo=timezone.utc)
    path = str(tmp_path / "log")
    schema = "user_id bigint, receiver_id bigint, time timestamp, loaded_at timestamp"
    spark.createDataFrame([(1, 2, late_evening, late_evening)], schema).write.parquet(
        path
    )
    with pytest.raises(schemas.SchemaError):
        read_messages(spark, path)
    with settings(spark, {"spark.sql.session.timeZone": "America/Denver"}):
        row = read_messages(spark, path, zone="Europe/Istanbul").first()
    assert (row.time, row.event_date) == (datetime(2026, 1, 3, 1, 30), date(2026, 1, 3))


def test_run_sql_queries_selected_database(spark, tmp_path):
    for database, num_users in {"north": 1, "south": 3}.items():
        rows = [
            action(user_id, "2026-01-02", os="it's") for user_id in range(num_users)
        ]
        feed_path = write_parquet(
            tmp_path / f"{database}.parquet", rows, schemas.FEED_SCHEMA
        )
        spark.sql(f"CREATE DATABASE {database}")
        spark.catalog.createTable(f"{database}.feed", feed_path)
    query = "SELECT count(*) FROM {db}.feed WHERE os = :os"
    assert run_sql(spark, query, "north", {"os": "it's"}).first()[0] == 1
    assert run_sql(spark, query, "south", {"os": "it's"}).first()[0] == 3
    assert run_sql(spark, query, "south", {"os": "' OR true --"}).first()[0] == 0
    assert read_feed(spark, "table:south.feed").count() == 3
    with pytest.raises(AnalysisException):
        run_sql(spark, query, "north.feed UNION SELECT 1 FROM south", {"os": ""})


def test_tsv_round_trip_preserves_strings(spark, tmp_path):
    rows = [(text, index, text) for index, text in enumerate(OS_VALUES)] + [
        ("", None, "")
    ]
    df = spark.createDataFrame(
        rows, "first string, `a.number` int, last string"
    ).repartition(3)
    write_tsv(df.limit(1), str(tmp_path / "out"))
    write_tsv(df, str(tmp_path / "out"))
    assert_rows_equal(read_tsv(spark, str(tmp_path / "out"), df.schema), rows)
    lines_per_file = [
        path.read_bytes().split(b"\n")[:-1]
        for path in (tmp_path / "out").glob("part-*")
    ]
    assert {lines[0] for lines in lines_per_file} == {b"first\ta.number\tlast"}
    assert sum(len(lines) - 1 for lines in lines_per_file) == len(rows)


@pytest.mark.parametrize(
    "rows", [[("",), (" ",), (None,), ("a",)], [("", ""), (" ", ""), ("a", "b")]]
)
def test_tsv_round_trip_preserves_blank_rows_and_rows_matching_header(
    spark, tmp_path, rows
):
    df = spark.createDataFrame(rows, ["a", "b"][: len(rows[0])])
    write_tsv(df, str(tmp_path / "out"))
    assert_rows_equal(read_tsv(spark, str(tmp_path / "out"), df.schema), rows)


def test_tsv_round_trip_preserves_random_special_characters(spark, tmp_path):
    rng, characters = random.Random(0), "\\\t\n\r\0\x01\x85\u2028\ufeff#\"', NEBt0é"
    rows = [
        tuple("".join(rng.choices(characters, k=rng.randrange(4))) for _ in "ab")
        for _ in range(5000)
    ]
    df = spark.createDataFrame(rows, "a string, b string")
    write_tsv(df, str(tmp_path))
    assert_rows_equal(read_tsv(spark, str(tmp_path), df.schema), rows)


def test_tsv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "in.tsv").write_text(
        "n\tx\tday\tos\n1\t0.5\t2026-01-02\ta\\tb\n\\N\t2\t\\N\t\\N\n"
    )
    df = read_tsv(spark, str(tmp_path / "in.tsv"))
    assert [dtype for _, dtype in df.dtypes] == ["int", "double", "date", "string"]
    assert_rows_equal(df, [(1, 0.5, date(2026, 1, 2), "a\tb"), (None, 2.0, None, None)])


# Deliberately malformed files: a non-numeric value, a truncated row and swapped columns.
@pytest.mark.parametrize("text", ["a\tb\n1\tmany\n", "a\tb\n1\n", "b\ta\n1\t2\n"])
def test_read_tsv_raises_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "in.tsv").write_text(text)
    schema = spark.createDataFrame([], "a int, b int").schema
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        read_tsv(spark, str(tmp_path / "in.tsv"), schema).collect()


def test_versioned_table_updates_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "id bigint")

    def add_row(df):
        return df.union(spark.range(1))

    assert (table.version(), table.read().count()) == (None, 0)
    applied = [table.advance(version, add_row) for version in (0, 0, 9, 10, 9)]
    assert applied == [True, False, True, True, False]
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        table.advance(
            11, lambda df: df.select(F.raise_error("lost").cast("bigint").alias("id"))
        )
    assert (table.version(), table.read().count()) == (10, 3)
    assert table.advance(11, add_row)
    assert table.read().count() == 4


@pytest.mark.parametrize("write", [replace_table, write_tsv])
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), str(target))
    assert notes_path.read_text() == "keep me"


def test_concurrent_write_failure_is_propagated(spark, tmp_path):
    failing_df = spark.range(1).select(F.raise_error("lost").cast("bigint").alias("id"))
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        write_and_read_back_all(
            {"sound": spark.range(1), "broken": failing_df}, str(tmp_path)
        )


def test_checkpoints_are_written_to_configured_dir(spark):
    assert materialize(spark.range(5)).count() == 5
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert list(Path(get_shared_dir(spark).removeprefix("file://")).glob("*/rdd-*"))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("connections", [1, 3, 50])
def test_partitioned_jdbc_read_returns_each_row_once(spark, connections):
    database = Database(Database.embedded(spark).url, max_connections=connections)
    rows = [(date(2026, 1, day), day) for day in range(1, 21)] + [(None, 0)]
    append_rows(spark.createDataFrame(rows, "day date, n int"), database, "numbers")
    partition_spec = ("day", Period.parse("2026-01-05..2026-01-11"))
    assert_rows_equal(
        read_query(spark, database, "SELECT * FROM numbers", partition_spec), rows
    )


def test_failed_database_query_raises(spark):
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        read_query(spark, Database.embedded(spark), "SELECT * FROM nowhere")


def test_republishing_a_day_overwrites_only_that_day(spark):
    database = Database.embedded(spark)
    first_day = date(2026, 1, 1)
    second_day = date(2026, 1, 2)
    for day, label in [(first_day, "kept"), (second_day, "old"), (second_day, "new")]:
        df = spark.createDataFrame([(day, label)], "event_date date, label string")
        publish_days(df, database, "report", Period(day, day))
    assert_rows_equal(
        read_query(spark, database, "SELECT * FROM report"),
        [(first_day, "kept"), (second_day, "new")],
    )
    tables_df = read_query(
        spark, database, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert_rows_equal(tables_df, [("REPORT",)])


def test_rows_staged_twice_by_task_retry_are_published_once(spark, monkeypatch):
    database = Database.embedded(spark)
    day = date(2026, 1, 1)
    duplicated_tables = []

    def append_first_batch_twice(df, database, table):
        append_rows(df, database, table)
        if not duplicated_tables and not df.isEmpty():
            duplicated_tables.append(table)
            append_rows(df, database, table)

    monkeypatch.setattr(
        "tallywick.sources.database.append_rows", append_first_batch_twice
    )
    df = spark.createDataFrame([(day, "once")], "event_date date, label string")
    publish_days(df, database, "report", Period(day, day))
    assert duplicated_tables
    assert_rows_equal(
        read_query(spark, database, "SELECT * FROM report"), [(day, "once")]
    )


def test_failed_publish_preserves_existing_rows(spark):
    database = Database.embedded(spark)
    day = date(2026, 1, 1)
    df = spark.createDataFrame([(day, "old")], "event_date date, label string")
    publish_days(df, database, "report", Period(day, day))
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        publish_days(
            df.withColumnRenamed("label", "other"), database, "report", Period(day, day)
        )
    assert_rows_equal(
        read_query(spark, database, "SELECT * FROM report"), [(day, "old")]
    )


def test_database_loads_spark_conf_and_omits_password_from_repr(spark):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy values for this test.
    conf = {
        "spark.tallywick.database.url": "jdbc:none",
        "spark.tallywick.database.password": "xyzzy",
    }
    with settings(spark, conf):
        database = Database.from_settings(spark)
    assert database == Database("jdbc:none", {"password": "xyzzy"})
    assert "xyzzy" not in repr(database)


def test_incremental_table_compacts_without_data_loss(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = IncrementalTable(spark, str(tmp_path), "key long, n long", sum_by_key)
    file_counts = []
    for batch_id in range(53, 74):
        df = spark.range(1).select(
            F.lit(batch_id % 2).cast("long"), F.lit(2 ** (batch_id - 53))
        )
        increment_df = df.toDF("key", "n").withColumn("n", F.col("n").cast("long"))
        assert table.add(batch_id, increment_df) and not table.add(
            batch_id, increment_df
        )
        file_counts.append(len(table.increments().inputFiles()))
    assert file_counts == [1, 2, 1, *range(2, 9), 1, *range(2, 9), 2, 3, 4]
    assert_rows_equal(
        table.read(), [(1, int("10" * 10 + "1", 2)), (0, int("10" * 10, 2))]
    )
