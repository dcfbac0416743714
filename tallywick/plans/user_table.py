"""Maintain the table of each user's first-seen time and traffic source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators.cohorts import (
    USER_TABLE_SCHEMA,
    merge_sightings,
    build_partial_user_rows,
)
from tallywick.sources.logs import read_feed
from tallywick.sources.tables import IncrementalTable


def get_user_table(spark: SparkSession, target: str) -> IncrementalTable:
    """Return the user table at ``target``, whose increments come from ``build_partial_user_rows``."""
    return IncrementalTable(spark, target, USER_TABLE_SCHEMA, merge_sightings)


def merge_delivery(feed_df: DataFrame, target: str, delivery: int) -> bool:
    """Upsert a delivery's users into the user table, creating the table if it does not exist.

    Deliveries are numbered consecutively. An already merged delivery is skipped to avoid double
    counting, and an out-of-order one is rejected. Returns whether this call merged the delivery.
    """
    return get_user_table(feed_df.sparkSession, target).add(
        delivery, build_partial_user_rows(feed_df)
    )


def upsert_users(spark: SparkSession, feed: str, target: str, delivery: int) -> bool:
    """Merge the feed rows of one numbered delivery into the user table."""
    return merge_delivery(read_feed(spark, feed), target, delivery)
