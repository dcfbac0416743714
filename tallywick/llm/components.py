"""Connected components of an edge list, computed using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.staging import join_skewed_aggregate, materialize_as_parquet


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest node.

    ``links_df`` must have two non-null integer columns. In each iteration, a node's parent is its
    smallest neighbour. The edge to the parent is redirected to the grandparent, and every other
    edge to the parents of its endpoints (Liu and Tarjan 2019), which halves path lengths. Parents
    are computed with partial aggregation and adaptive query execution splits skewed joins, so a
    high-degree node is never processed by a single task.
    """
    endpoints = links_df.columns
    edges_df = links_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges_df = materialize_as_parquet(
        edges_df.filter(F.col("node") != F.col("root")), "links"
    )
    while True:
        contracted_df = materialize_as_parquet(_contract_edges(edges_df), "links")
        edges_df = contracted_df.select("node", "root")
        if contracted_df.filter("moved").isEmpty():
            return edges_df


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    parents_df = materialize_as_parquet(
        edges_df.groupBy("node").agg(F.min("root").alias("parent")), "parents"
    )
    joined_df = edges_df.join(parents_df, "node").join(
        parents_df.toDF("root", "above"), "root", "left"
    )
    src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("above", "root")
    return (
        joined_df.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .agg(F.bool_or((src != F.col("node")) | (dst != F.col("root"))))
        .toDF("node", "root", "moved")
    )


def with_component_root(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. An isolated node is its own root."""
    return nodes_df.join(components_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_leader(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``leader_id``, the smallest ``first_id`` in each component, and a ``leads`` flag.

    ``leads`` is true for exactly one node per component. Null ids sort last.
    """
    rooted_df = with_component_root(nodes_df, components_df)
    sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "content")
    leaders_df = rooted_df.groupBy("root").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("nodes")
    )
    leader = F.coalesce("leader", sort_key)
    return join_skewed_aggregate(
        rooted_df, leaders_df.filter(F.col("nodes") > 1), "root", "left"
    ).select(
        *nodes_df.columns,
        leader["first_id"].alias("leader_id"),
        (leader == sort_key).alias("leads"),
    )
