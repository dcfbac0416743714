"""Test that physical plans scale: single scans, pruning, no Python UDFs and no cross joins."""

import re

import pytest
from pyspark.sql import functions as F

from tallywick.plans.ingest import ingest_feed
from tallywick.queries import audience, experiments, forecasts, intake, kpis
from tallywick.queries.app_data import AppData
from tallywick.session import repartition_across_cores

RELATIONAL_QUERIES = [
    kpis.app_kpis_daily,
    kpis.feed_use_by_messaging,
    kpis.kpi_last_week_by_segment,
    audience.trailing_active_users,
    audience.cohort_retention,
    audience.campaign_usage_frequency,
    experiments.ctr_exact_quantiles,
    experiments.ctr_midranks,
    experiments.ctr_histogram_auto,
    experiments.ctr_mann_whitney_test,
    experiments.smoothed_user_ctr,
    experiments.smoothed_ctr_welch_test,
    experiments.bucket_metrics,
    experiments.bucket_tests,
    experiments.bucket_ctr_histogram,
    experiments.all_experiments_tests,
    experiments.experiment_day_by_day,
    forecasts.actual_vs_forecast,
    forecasts.backtest_scores_given_parameters,
]


def get_executed_operators(df):
    """Run the query and return one line per executed operator, excluding AQE initial plans."""
    df.collect()
    operators, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.match(r"[ :]*", line).end()
        if initial_plan_depth is None or depth <= initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            operators.append(line)
    return operators


@pytest.mark.parametrize("query", RELATIONAL_QUERIES, ids=lambda query: query.__name__)
def test_query_scans_each_log_once_without_python_udfs_or_cross_joins(
    spark, sample_dir, query
):
    operators = get_executed_operators(query(spark, sample_dir))
    scans = [line for line in operators if "FileScan" in line]
    assert sum("feed_actions" in scan for scan in scans) == 1
    assert sum("message_actions" in scan for scan in scans) <= 1
    assert not any("post_id" in scan for scan in scans)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "\n".join(operators)
    )


@pytest.mark.parametrize(
    ("partitions_per_core", "tasks_per_core"), [(0, 1), (3, 3), (50, 4)]
)
def test_repartition_creates_one_to_four_tasks_per_core(
    spark, partitions_per_core, tasks_per_core
):
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(1, partitions_per_core * cores))
    try:
        df = repartition_across_cores(spark.range(10_000), "id")
    finally:
        spark.conf.set(conf_key, original_value)
    assert (
        df.select(F.spark_partition_id()).distinct().count() == tasks_per_core * cores
    )


def test_date_and_group_filters_are_pushed_down(spark, sample_dir, capsys):
    experiments.experiment_user_ctr(spark, sample_dir).explain("formatted")
    (pushed_filters,) = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert all(
        predicate in pushed_filters
        for predicate in ("GreaterThanOrEqual(time", "LessThan(time", "In(exp_group")
    )


@pytest.mark.parametrize(
    ("query", "first_day"),
    [(kpis.kpi_last_week, "2026-02-28"), (intake.templated_sql_run, "2026-01-02")],
)
def test_ingested_log_is_partition_pruned_by_date(
    spark, awkward_dir, tmp_path, capsys, query, first_day
):
    ingest_feed(
        spark, AppData(spark, awkward_dir).feed_path, AppData(spark, tmp_path).feed_path
    )
    query(spark, str(tmp_path)).explain("formatted")
    assert re.search(
        rf"PartitionFilters: .*event_date#\d+ >= {first_day}", capsys.readouterr().out
    )
