"""Near-duplicate detection for embeddings by cosine similarity, using a graph-based ANN index.

1. Deduplicate identical vectors and partition the distinct ones into overlapping shards.
2. Build a robust-pruned graph per shard and merge each vector's adjacency lists across its shards.
3. Search the merged graph for each vector, starting from the medoid of each of its shards. A task
   holds one shard's subgraph, plus the out-of-shard neighbours that meet the threshold.
4. Verify candidates in double precision and count matches within the task to avoid emitting pairs.
5. Measure recall on a sample against brute force, and rebuild with a wider index if it is too low.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.llm.columns import explode_block_ids
from tallywick.llm.components import connected_components, with_component_leader
from tallywick.llm.proximity_graph import (
    build_graph,
    find_medoid,
    to_padded_matrix,
    range_search,
    to_unit_vectors,
)
from tallywick.llm.staging import settle
from tallywick.llm.vector_shards import MAX_CENTROIDS, KMeansSharder

_AUDIT_BATCH_SIZE = 2048


@dataclass(frozen=True)
class GraphIndex:
    """Index parameters: shard size, shards per vector at each split, degree and beam width."""

    shard_size: int = 2048
    overlap: int = 2
    degree: int = 24
    beam: int = 16

    def widened(self) -> GraphIndex:
        """Return parameters for a more expensive index with higher recall."""
        return replace(
            self, overlap=2 * self.overlap, degree=self.degree + 8, beam=2 * self.beam
        )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float,
    index: GraphIndex = GraphIndex(),
    min_recall: float = 0.95,
    audit_sample_size: int = 2048,
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of linked rows),
    ``component_id`` (the smallest id in its connected component), ``kept`` (whether the row has
    that id) and ``recall`` (measured on up to ``audit_sample_size`` vectors against all others).

    Only vectors with the same label and dimension are compared. Rows with a null id or label, or
    whose vector is null, empty, all zeros or contains a null or non-finite value, are kept and have
    no links. Duplicate rows count as separate vectors and are linked to each other. No link is
    below the threshold, and the number of links per vector is unbounded.
    """
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < float("inf"))
        & F.exists(vector, lambda x: x != 0)
    )
    hashes = [
        F.xxhash64(F.lit(name), "label", vector).alias(name)
        for name in ("draw", "check")
    ]
    content_hash = F.when(is_valid, F.struct(*hashes)).alias("content")
    nodes_df = settle(
        embeddings_df.filter(is_valid)
        .groupBy(content_hash, F.xxhash64("label", F.size(vector)).alias("space"))
        .agg(F.min("vec_id"), F.count("*"), F.first(vector))
        .toDF("content", "space", "first_id", "copies", "vector")
        .withColumns(
            {"node": F.monotonically_increasing_id(), "draw": F.col("content.draw")}
        )
    )

    ground_truth_df = _sample_ground_truth(nodes_df, threshold, audit_sample_size)
    while True:
        links_df = _search_links(nodes_df, threshold, index)
        counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _estimate_recall(ground_truth_df, counts_df)
        if recall >= min_recall:
            break
        if index.overlap >= MAX_CENTROIDS:
            raise RuntimeError(
                f"even the widest index has a recall of only {recall:.3f}"
            )
        index = index.widened()

    components_df = connected_components(links_df.select("node", "other"))
    groups_df = with_component_leader(nodes_df.drop("vector"), components_df).join(
        counts_df, "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component_id = F.coalesce("leader_id", "vec_id")
    return (
        embeddings_df.select("vec_id", content_hash)
        .join(groups_df, "content", "left")
        .select(
            "vec_id",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            F.lit(recall).alias("recall"),
        )
    )


def _search_links(
    nodes_df: DataFrame, threshold: float, index: GraphIndex
) -> DataFrame:
    """Return partial ``links`` counts per ``node``, each with an ``other`` in its component."""
    vectors_df = nodes_df.select(
        F.col("space").alias("cluster"), "node", "draw", "vector"
    )
    sharded_df = settle(
        KMeansSharder(threshold, index.shard_size, index.overlap).assign(vectors_df)
    )
    adjacency_df = sharded_df.groupBy("cluster", "block").applyInArrow(
        lambda shard: _build_adjacency_lists(shard, threshold, index.degree),
        "node long, cluster long, neighbours array<long>, near array<long>",
    )

    def merge_lists(name: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(name))).alias(name)

    graph_df = settle(
        adjacency_df.groupBy("node")
        .agg(
            F.collect_list("cluster").alias("clusters"),
            merge_lists("neighbours"),
            merge_lists("near"),
        )
        .join(nodes_df.select("node", "draw", "copies", "vector"), "node")
    )

    # In a cluster split into blocks, each block searches its own graph and those of later blocks.
    paired_block = explode_block_ids(F.col("blocks")).alias("partner")
    tile_keys = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }
    members_df = (
        sharded_df.select("cluster", "node", "block", paired_block)
        .withColumns(tile_keys)
        .drop("partner")
    )
    external_df = (
        sharded_df.join(graph_df.select("node", "near"), "node")
        .selectExpr(
            "cluster", "block AS left", "block AS right", "explode(near) AS node"
        )
        .distinct()
    )
    links_df = settle(
        members_df.unionByName(external_df, allowMissingColumns=True)
        .join(graph_df.drop("near"), "node")
        .filter(
            F.col("block").isNotNull() | ~F.array_contains("clusters", F.col("cluster"))
        )
        .groupBy("cluster", *tile_keys)
        .applyInArrow(
            lambda tile: _search_tile(tile, threshold, index.beam),
            "node long, other long, links long, outside boolean",
        )
    )
    return links_df.filter(~F.col("outside")).union(
        links_df.filter("outside").distinct()
    )


def _build_adjacency_lists(shard: pa.Table, threshold: float, degree: int) -> pa.Table:
    shard = shard.sort_by("draw")
    nodes = shard["node"].to_numpy()
    vectors = to_unit_vectors(shard["vector"]).astype(np.float32)
    graph = build_graph(vectors, degree)
    cosines = np.stack(
        [np.einsum("nd,nd->n", vectors, vectors[dst]) for dst in graph.T], axis=1
    )

    def to_list_array(mask: np.ndarray) -> pa.Array:
        offsets = np.cumsum([0, *mask.sum(axis=1)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, nodes[graph[mask]])

    edges = {
        "neighbours": to_list_array(graph >= 0),
        "near": to_list_array((graph >= 0) & (cosines >= threshold)),
    }
    return pa.table({"node": nodes, "cluster": shard["cluster"], **edges})


def _search_tile(tile: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Count a tile's links, assigning each to its lowest shared cluster to avoid double counting.

    Links whose endpoints share no cluster are returned individually and flagged as ``outside`` so
    the caller can deduplicate them.
    """
    tile = tile.sort_by([("block", "descending"), ("draw", "ascending")])
    low, high = _find_linked_pairs(tile, threshold, beam_width)

    row_idx, clusters = _flatten_lists(tile["clusters"])
    cluster_ids, cluster_idx = np.unique(clusters, return_inverse=True)
    memberships = to_padded_matrix(row_idx, cluster_idx, len(tile))
    lowest_shared = np.full(len(low), len(cluster_ids))
    for clusters_a in memberships.T:
        for clusters_b in memberships.T:
            is_shared = (clusters_a[low] >= 0) & (clusters_a[low] == clusters_b[high])
            np.minimum(
                lowest_shared, clusters_a[low], out=lowest_shared, where=is_shared
            )

    def symmetrize(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.append(low[mask], high[mask]), np.append(high[mask], low[mask])

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = symmetrize(
        lowest_shared == np.searchsorted(cluster_ids, tile["cluster"][0].as_py())
    )
    external_src, external_dst = symmetrize(lowest_shared == len(cluster_ids))
    link_counts = np.bincount(src, copies[dst]).astype(np.int64)
    linked_idx = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes[np.append(linked_idx, external_src)],
            "other": nodes[
                np.append(
                    _find_local_roots(src, dst, len(tile))[linked_idx], external_dst
                )
            ],
            "links": np.append(link_counts[linked_idx], copies[external_dst]),
            "outside": np.repeat([False, True], [len(linked_idx), len(external_src)]),
        }
    )


def _find_linked_pairs(
    tile: pa.Table, threshold: float, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct linked row pairs. Expects the right block first and external rows last."""
    block = tile["block"].fill_null(-1).to_numpy()
    in_left, in_right = (block == tile[side].to_numpy() for side in ("left", "right"))
    if not (in_left.any() and in_right.any()):
        return np.empty(0, int), np.empty(0, int)
    queries = np.flatnonzero(in_left)
    num_indexed = np.count_nonzero(in_right | (block < 0))
    vectors = to_unit_vectors(tile["vector"])

    src, neighbours = _flatten_lists(tile["neighbours"][:num_indexed])
    dst = pc.index_in(neighbours, tile["node"][:num_indexed]).fill_null(-1).to_numpy()
    edges = np.unique(src[dst >= 0] * num_indexed + dst[dst >= 0])
    graph = to_padded_matrix(*np.divmod(edges, num_indexed), num_indexed)

    # An indexed query also starts from its own node, so the search cannot stall in a dense region.
    medoid = np.full(len(queries), find_medoid(vectors[in_right]))
    entry_points = np.stack(
        [medoid, np.where(in_right[queries] & (queries != medoid), queries, -1)], 1
    )
    query_idx, match_idx = range_search(
        vectors[:num_indexed],
        graph,
        vectors[queries],
        entry_points,
        threshold,
        beam_width,
    )
    low = np.minimum(queries[query_idx], match_idx)
    high = np.maximum(queries[query_idx], match_idx)
    return np.divmod(np.unique((low * len(tile) + high)[low != high]), len(tile))


def _find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()


def _sample_ground_truth(
    nodes_df: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Count ``true_links`` by brute force for a random sample of nodes, omitting unlinked ones."""
    sample = (
        nodes_df.orderBy("draw")
        .limit(sample_size)
        .select("space", "node", "vector")
        .toArrow()
    )
    sample_by_space = {}
    for space in sample["space"].unique():
        subset = sample.filter(pc.equal(sample["space"], space))
        sample_by_space[space.as_py()] = subset["node"].to_numpy(), to_unit_vectors(
            subset["vector"]
        )
    sample_broadcast = nodes_df.sparkSession.sparkContext.broadcast(sample_by_space)

    def count_links(batches):
        for batch in batches:
            for space in (
                sample_broadcast.value.keys() & batch["space"].unique().to_pylist()
            ):
                query_ids, queries = sample_broadcast.value[space]
                rows = batch.filter(pc.equal(batch["space"], space))
                for offset in range(0, len(rows), _AUDIT_BATCH_SIZE):
                    chunk = rows.slice(offset, _AUDIT_BATCH_SIZE)
                    is_linked = (
                        queries @ to_unit_vectors(chunk["vector"]).T >= threshold
                    )
                    is_linked &= query_ids[:, None] != chunk["node"].to_numpy()
                    link_counts = is_linked @ chunk["copies"].to_numpy()
                    yield pa.record_batch(
                        {"node": query_ids, "links": link_counts}
                    ).filter(link_counts > 0)

    vectors_df = nodes_df.select("space", "node", "copies", "vector")
    partial_counts_df = vectors_df.mapInArrow(count_links, "node long, links long")
    return settle(
        partial_counts_df.groupBy("node").agg(F.sum("links").alias("true_links"))
    )


def _estimate_recall(ground_truth_df: DataFrame, counts_df: DataFrame) -> float:
    """Return the lower of micro- and macro-averaged recall, or 1 if there are no true links."""
    found_links = F.least(F.coalesce("links", F.lit(0)), "true_links")
    recalls = (
        F.sum(found_links) / F.sum("true_links"),
        F.avg(found_links / F.col("true_links")),
        F.lit(1.0),
    )
    return (
        ground_truth_df.join(counts_df, "node", "left")
        .agg(F.round(F.least(*recalls), 6))
        .first()[0]
    )
