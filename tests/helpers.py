"""Helpers for building small test tables and comparing results."""

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallywick import schemas
from tallywick.sources.logs import with_event_date

TABLE_SCHEMAS = {
    "feed_actions": schemas.FEED_SCHEMA,
    "message_actions": schemas.MESSAGES_SCHEMA,
    "feed_export_lines": schemas.EXPORT_LINES_SCHEMA,
    "experiments": schemas.EXPERIMENTS_SCHEMA,
    "unusual_periods": schemas.UNUSUAL_PERIODS_SCHEMA,
    "load_runs": schemas.LOAD_RUNS_SCHEMA,
}


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def action(user_id, time, action="view", loaded_at=None, **attributes):
    """Build a feed row. ``loaded_at`` defaults to the event time."""
    load_time = to_datetime(loaded_at or time or "2026-01-01")
    return dict(
        user_id=user_id,
        time=to_datetime(time),
        action=action,
        loaded_at=load_time,
        **attributes,
    )


def make_message(user_id, receiver_id, time, loaded_at=None):
    load_time = to_datetime(loaded_at or time or "2026-01-01")
    return dict(
        user_id=user_id,
        receiver_id=receiver_id,
        time=to_datetime(time),
        loaded_at=load_time,
    )


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_tables(folder, **rows_by_table):
    """Write every source table as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            Path(folder) / f"{name}.parquet", rows_by_table.get(name, []), schema
        )
    return str(folder)


def create_event_log_df(spark, rows, schema=schemas.FEED_SCHEMA):
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return with_event_date(spark.createDataFrame(table, schema))


def create_time_series_df(spark, values_by_city, first_day=date(2026, 1, 1)):
    rows = [
        (city, first_day + timedelta(offset), int(value))
        for city, values in values_by_city.items()
        for offset, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "city string, day date, actions bigint")


def run_duckdb_query(folder, statement):
    """Run a DuckDB query over the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(found, expected):
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-10)
    return found == expected


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df, folder, statement):
    columns, rows = run_duckdb_query(folder, statement)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def group_rows(rows, *keys, order=None):
    """Group rows into a dict by key or tuple of keys, optionally sorted by the ``order`` column."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]) if order else rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def list_parquet_files(folder):
    """Return the relative paths of the Parquet files under ``folder``.

    Spark never reuses a file name, so a rewrite changes the set.
    """
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_queries_concurrently(request, run_query):
    """Submit ``run_query(query, tables)`` for each selected test that uses the calling fixture.

    Use this as a fixture body; it yields the futures keyed by ``(query, tables)``. Small Spark jobs
    spend most of their time waiting, so running a few concurrently is much faster.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


class ReferenceDampedTrend:
    """Reference damped local trend model that applies the update equations one day at a time."""

    def __init__(self, values, phi, rho_l, rho_b, trend_slope=0.0, beta=0.0, flags=0.0):
        days = np.arange(1, len(values) + 1)
        residuals = (
            np.asarray(values, float) - trend_slope * days - beta * np.asarray(flags)
        )
        self.phi = phi
        self.trend_slope = trend_slope
        self.n_days = len(values)
        self.level = residuals[0]
        self.slope = 0.0
        self.errors = []
        for value in residuals[1:]:
            error = value - self.level - phi * self.slope
            self.level += phi * self.slope + rho_l * error
            self.slope = phi * self.slope + rho_b * rho_l * error
            self.errors.append(error)

    @property
    def mae(self):
        return np.abs(self.errors).mean()

    def ahead(self, horizon):
        damping_sum = sum(self.phi**step for step in range(1, horizon + 1))
        return (
            self.trend_slope * (self.n_days + horizon)
            + self.level
            + damping_sum * self.slope
        )
