"""Test the CLI commands in-process using the shared test SparkSession."""

import numpy as np
import pytest

from tallywick.cli import COMMANDS, main
from tallywick.plans.daily_load import read_report
from tallywick.queries import forecasts_sql, kpis_sql, reports_sql
from tallywick.queries.app_data import AppData
from tallywick.sources.database import Database
from tests.helpers import assert_matches_sql, assert_rows_equal, group_rows, settings


def run(command, **options):
    arguments = [command]
    for name, value in options.items():
        values = value if isinstance(value, list) else [value]
        arguments += [f"--{name.replace('_', '-')}", *map(str, values)]
    main(arguments)


@pytest.fixture
def data(spark, awkward_dir):
    return AppData(spark, awkward_dir)


@pytest.mark.parametrize("command", COMMANDS)
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: tallywick {command}" in capsys.readouterr().out


def test_rejects_malformed_date():
    with pytest.raises(SystemExit) as exc_info:
        run("morning-report", feed="feed", output="out", run_date="yesterday")
    assert exc_info.value.code == 2


def test_nightly_load(spark, data, awkward_dir, tmp_path):
    log_options = {"feed": data.feed_path, "messages": data.messages_path}
    run("load-yesterday", **log_options, target=tmp_path, run_date="2026-03-07")
    assert_matches_sql(
        read_report(spark, str(tmp_path)), awkward_dir, reports_sql.YESTERDAY_REPORT
    )


def test_published_report_round_trips_through_database(
    spark, data, awkward_dir, tmp_path
):
    log_options = {"feed": data.feed_path, "messages": data.messages_path}
    with pytest.raises(SystemExit):
        run("publish-report", **log_options, table="report", period="2026-03-06")
    with settings(
        spark, {"spark.tallywick.database.url": Database.embedded(spark).url}
    ):
        run("publish-report", **log_options, table="report", period="2026-03-06")
        partition_options = {
            "split_by": "event_date",
            "period": "2026-03-01..2026-03-08",
        }
        run(
            "read-database",
            query="SELECT * FROM report",
            output=tmp_path,
            **partition_options,
        )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), awkward_dir, reports_sql.YESTERDAY_REPORT
    )


def test_run_sql_binds_tables_and_parameters(spark, tmp_path):
    numbers_path = tmp_path / "numbers"
    output_path = tmp_path / "output"
    spark.range(5).write.parquet(str(numbers_path))
    sql = "SELECT id FROM {db}.numbers WHERE id > :least"
    run(
        "run-sql",
        text=sql,
        output=output_path,
        tables=f"numbers={numbers_path}",
        parameters="least=3",
    )
    assert_rows_equal(spark.read.parquet(str(output_path)), [(4,)])


@pytest.mark.parametrize("keys", [["city"], []], ids=["by city", "whole app"])
def test_forecast_pipeline_end_to_end(spark, data, tmp_path, keys):
    series_path = tmp_path / "series"
    common_options = {"output": tmp_path, "models": "map_reg", "keys": keys}
    source_options = {"feed": data.feed_path, "calendar": data.unusual_periods_path}
    run(
        "build-series",
        **source_options,
        target=series_path,
        before="2026-03-01",
        keys=keys,
    )
    run("fit-models", series=series_path, **common_options)
    run("forecast", parameters=tmp_path / "models", horizon=3, **common_options)
    run(
        "backtest",
        series=series_path,
        output=tmp_path,
        model="map",
        plan="7,7,30,rolling",
        keys=keys,
    )
    run(
        "refresh-states",
        feed=data.feed_path,
        target=tmp_path / "states",
        before="2026-03-01",
        keys=keys,
    )
    num_models = spark.read.parquet(str(tmp_path / "models")).count()
    assert spark.read.parquet(str(tmp_path / "forecasts")).count() == 3 * num_models > 0
    scores_df = spark.read.parquet(str(tmp_path / "backtest_scores"))
    predictions = spark.read.parquet(str(tmp_path / "backtest_predictions")).collect()
    expected = []
    for rows in group_rows(predictions, "model", *keys).values():
        abs_errors = np.array([abs(row.actual - row.prediction) for row in rows])
        expected.append(
            (len(rows), float(abs_errors.mean()), float(np.square(abs_errors).mean()))
        )
    assert len(expected) == num_models
    assert_rows_equal(scores_df.select("n_points", "mae", "mse"), expected)


def test_streaming_job_prints_kpis(spark, data, tmp_path, capsys):
    data.feed().write.parquet(str(tmp_path / "landing"))
    run("live", job="kpis", folder=tmp_path / "job", landings=tmp_path / "landing")
    assert "dau" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("kpi_yesterday", kpis_sql.YESTERDAY_KPIS),
        ("rolling_splits", forecasts_sql.ROLLING_SPLITS),
    ],
    ids=["kpis", "splits"],
)
def test_query_by_name(spark, awkward_dir, tmp_path, name, statement):
    run("query", name=name, data_dir=awkward_dir, output=tmp_path)
    assert_matches_sql(spark.read.parquet(str(tmp_path)), awkward_dir, statement)


def test_list_queries_prints_descriptions(capsys):
    run("list-queries")
    assert "\ncohort_retention: Day-by-day retention" in capsys.readouterr().out
