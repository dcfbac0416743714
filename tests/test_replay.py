"""Test that replay feeds a log to a streaming job in arrival order, one delivery at a time."""

import pytest
from pyspark.sql import DataFrameWriter

from tallywick.streaming.counters import LiveSeries
from tallywick.streaming.replay import replay
from tests.helpers import action, create_event_log_df


@pytest.mark.parametrize("days, sizes", [("112233", [2, 4, 6]), ("111111", [6, 6, 6])])
def test_replay_writes_deliveries_without_sorting(
    spark, tmp_path, monkeypatch, days, sizes
):
    user_ids_per_run = []
    partition_cols = []
    original_partition_by = DataFrameWriter.partitionBy

    def fake_run(job, landing_dirs):
        rows = spark.read.parquet(*landing_dirs, recursiveFileLookup=True).collect()
        user_ids_per_run.append(sorted(row.user_id for row in rows))

    # Track partitionBy calls: a partitioned write sorts each task's rows by the partition columns.
    def spy_partition_by(writer, *columns):
        partition_cols.extend(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(LiveSeries, "run", fake_run)
    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    feed_df = create_event_log_df(
        spark, [action(user, f"2026-01-0{day}") for user, day in enumerate(days)]
    )
    replay(LiveSeries(spark, str(tmp_path)), [feed_df])
    assert user_ids_per_run == [list(range(size)) for size in sizes]
    assert len(list((tmp_path / "landing" / "0").iterdir())) == len(set(sizes))
    assert not partition_cols
