"""Test audience metrics on small event logs, and sketch estimates against exact counts."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallywick.operators import cohorts, sketches
from tallywick.operators.audience import rolling_active_users, weekly_lifecycle
from tallywick.operators.day_masks import block_start, day_mask, explode_day_masks
from tallywick.plans import dashboards
from tallywick.queries import audience, audience_sql
from tallywick.queries.app_data import AppData
from tests.helpers import (
    action,
    assert_matches_sql,
    assert_rows_equal,
    create_event_log_df,
    run_duckdb_query,
)

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def is_near(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(0.05 * (scale or exact), 2)


def pair_with_sql_rows(df, data_dir, sql, num_key_columns):
    """Match DataFrame and SQL rows on their leading key columns and return the paired values."""
    expected = {
        row[:num_key_columns]: row[num_key_columns:]
        for row in run_duckdb_query(data_dir, sql)[1]
    }
    actual = {
        tuple(row[:num_key_columns]): row[num_key_columns:] for row in df.collect()
    }
    assert actual.keys() == expected.keys()
    return [(actual[key], expected[key]) for key in expected]


def test_day_masks_round_trip_distinct_dates(spark):
    dates_df = (
        spark.range(-200, 200)
        .filter("id % 3 != 1 OR id > 60")
        .select(F.date_from_unix_date(F.col("id").cast("int")).alias("event_date"))
    )
    masks_df = dates_df.union(dates_df).groupBy(block_start()).agg(day_mask())
    assert masks_df.count() == 8
    assert_rows_equal(explode_day_masks(masks_df), dates_df.collect())


def test_campaign_with_four_percent_retention(spark):
    rows = [action(user, "2026-01-15 10:00", source="ads") for user in range(100)]
    rows += [action(user, "2026-01-16 10:00", source="organic") for user in range(4)]
    rows += [action(100, "2026-01-10"), action(100, "2026-01-15", source="ads")]
    visits_df = cohorts.cohort_visits(create_event_log_df(spark, rows))
    campaign_visits_df = cohorts.campaign_visits(
        visits_df, date(2026, 1, 15), date(2026, 1, 10)
    )
    assert_rows_equal(
        cohorts.campaign_retention(campaign_visits_df),
        [
            ("campaign_ads", 0, 100, 100, 1.0, 0.96),
            ("campaign_ads", 1, 100, 4, 0.04, 0.96),
            ("baseline_all", 0, 1, 1, 1.0, 1.0),
            ("baseline_all", 5, 1, 1, 1.0, 1.0),
        ],
    )


def test_user_transitions_through_all_lifecycle_states(spark):
    event_times = ["2026-01-04 23:59", "2026-01-05 00:00", "2026-01-26"]
    assert_rows_equal(
        weekly_lifecycle(
            create_event_log_df(
                spark, [action(1, event_time) for event_time in event_times]
            )
        ),
        [
            (date(2025, 12, 29), 1, 0, 0, 0, 1),
            (date(2026, 1, 5), 0, 1, 0, 0, 1),
            (date(2026, 1, 12), 0, 0, 0, 1, 0),
            (date(2026, 1, 26), 0, 0, 1, 0, 1),
        ],
    )


def test_refresh_overwrites_dashboard_table(spark, sample_dir, awkward_dir, tmp_path):
    for data_dir in (sample_dir, awkward_dir):
        dashboards.refresh_service_overlap(
            spark, *AppData(spark, data_dir).log_paths, str(tmp_path)
        )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), awkward_dir, audience_sql.SERVICE_OVERLAP
    )


@parametrize_datasets
def test_estimated_trailing_users(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = audience.approx_trailing_active_users(spark, data_dir)
    for estimates, exact in pair_with_sql_rows(
        result_df, data_dir, audience_sql.TRAILING_ACTIVE_USERS, 1
    ):
        assert all(map(is_near, estimates, exact))


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    visits_df = spark.range(600_000).select(
        F.pmod(F.xxhash64("id"), F.lit(300_000)).alias("user_id"),
        F.date_add(F.lit(date(2026, 1, 1)), (F.col("id") % 12 * 3).cast("int")).alias(
            "event_date"
        ),
    )
    sketches_df = sketches.build_daily_user_sketches(visits_df)
    # Duplicate every sketch to simulate a retried append.
    estimated_rows = sorted(
        sketches.estimate_trailing_users(sketches_df.union(sketches_df)).collect()
    )
    for estimates, exact in zip(
        estimated_rows, sorted(rolling_active_users(visits_df).collect()), strict=True
    ):
        assert all(map(is_near, estimates[1:], exact[1:]))


@parametrize_datasets
def test_estimated_reach(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = audience.approx_slice_reach(spark, data_dir)
    for actual, exact in pair_with_sql_rows(
        result_df, data_dir, audience_sql.EXACT_MONTHLY_REACH, 3
    ):
        assert is_near(actual[0], exact[0])
        assert actual[1:] == exact[1:]


@parametrize_datasets
def test_estimated_weekly_overlap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = audience.approx_weekly_service_overlap(spark, data_dir)
    for actual, exact in pair_with_sql_rows(
        result_df, data_dir, audience_sql.EXACT_WEEKLY_OVERLAP, 1
    ):
        assert all(map(is_near, actual[:3], exact[:3]))
        assert is_near(actual[3], exact[3], scale=exact[2])


def test_weekly_overlap_reports_zero_for_unused_service(spark):
    usage_df = spark.createDataFrame(
        [(0, date(2026, 1, 5), "feed")], ["user_id", "event_date", "service"]
    )
    assert_rows_equal(
        sketches.estimate_weekly_overlap(usage_df), [(date(2026, 1, 5), 1, 0, 1, 0)]
    )


@parametrize_datasets
def test_estimated_ctr_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = audience.approx_ctr_quantiles(spark, data_dir)
    for (num_users, *estimates), (ctrs,) in pair_with_sql_rows(
        result_df, data_dir, audience_sql.SORTED_DAILY_CTRS, 2
    ):
        assert num_users == len(ctrs)
        for quantile, value in zip((0.5, 0.9), estimates):
            ranks = range(bisect_left(ctrs, value) + 1, bisect_right(ctrs, value) + 1)
            assert any(
                abs(rank - quantile * num_users) <= 0.01 * num_users + 1
                for rank in ranks
            )
