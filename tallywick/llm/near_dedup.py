"""Grouping of exact and near-duplicate documents.

Identical texts are deduplicated first. Distinct texts with a common Order MinHash key share a
bucket, and every pair in a bucket that meets the similarity threshold ends up in the same group.
The full set of candidate pairs is never materialized:

1. Each text is compared with the earliest text in each of its buckets. This is linear in the bucket
   size and links most members of a near-duplicate cluster.
2. In buckets that still contain several groups, texts with too many unique shingles are pruned. This
   is also linear, and it eliminates buckets caused by shared boilerplate.
3. The remaining texts are split into blocks of bounded size, and each pair of blocks (a tile) is
   processed independently. The largest group is not compared with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.columns import (
    block_count,
    explode_block_ids,
    fingerprint,
    null_to_empty,
    unpack_row,
    pack_row,
)
from tallywick.llm.components import (
    connected_components,
    with_component_leader,
    with_component_root,
)
from tallywick.llm.order_minhash import OrderMinHash, label_occurrences
from tallywick.llm.staging import join_skewed_aggregate, settle, materialize_as_parquet

BLOCK_BYTES = 2 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``group_id`` (the group's smallest id) and ``kept`` for each input row.

    Groups are the transitive closure of the near-duplicate relation. Null, empty and whitespace-only
    texts are all duplicates of each other. The text with the smallest id is kept; null ids sort
    last, and ties are broken by the smaller fingerprint. Rows with the same id and text get the same
    result.
    """
    return _assign_groups(docs, minhash, block_bytes).select(
        "doc_id", "group_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return exactly one unchanged row for each group from ``find_near_duplicate_groups``."""
    kept_keys = settle(
        _assign_groups(docs, minhash, block_bytes)
        .filter("kept")
        .select("content", "doc_id")
    )
    return unpack_row(_attach_representative_rows(docs, kept_keys))


def _assign_groups(
    docs: DataFrame, minhash: OrderMinHash, block_bytes: int
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * minhash.keys
        return pa.ListArray.from_arrays(offsets, minhash.sketches(texts).ravel())

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    fingerprinted = texts.select("*", fingerprint("text").alias("content"))
    fingerprinted = fingerprinted.withColumn("bytes", F.octet_length("text") + 1)
    sketches = settle(
        fingerprinted.withColumn("keys", sketch(F.make_valid_utf8("text"))).drop("text")
    )
    nodes = settle(
        sketches.groupBy("content")
        .agg(
            F.min("doc_id").alias("first_id"),
            *(F.first(c).alias(c) for c in ("bytes", "keys")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    head_pairs = settle(_pair_with_bucket_heads(nodes))
    candidates = settle(_get_candidate_texts(head_pairs, nodes, texts))
    components = connected_components(
        _verify_head_links(head_pairs, candidates, minhash)
    )
    unresolved = settle(
        _find_unresolved_members(
            with_component_root(head_pairs, components), candidates, minhash
        )
    )
    tile_links = _find_links_in_tiles(unresolved, candidates, minhash, block_bytes)
    groups = with_component_leader(
        nodes.drop("keys"), connected_components(components.union(tile_links))
    )
    return sketches.join(groups, "content").select(
        "content",
        "doc_id",
        F.col("leader_id").alias("group_id"),
        (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("leader_id"))).alias("kept"),
    )


def _attach_representative_rows(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Attach one packed input row to each distinct (``content``, ``doc_id``) pair in ``doc_keys``."""
    join_key = F.struct("content", "doc_id").alias("identity")
    rows = docs.select(pack_row(), "doc_id", fingerprint("text").alias("content"))
    rows, doc_keys = (
        df.select("*", join_key).drop("content", "doc_id") for df in (rows, doc_keys)
    )
    return rows.join(doc_keys.dropDuplicates(["identity"]), "identity").dropDuplicates(
        ["identity"]
    )


def _pair_with_bucket_heads(nodes: DataFrame) -> DataFrame:
    """Pair the earliest text in each bucket (its ``head``) with every other text in that bucket."""
    entries = nodes.select("node", "first_id", "bytes", F.explode("keys").alias("key"))
    earliest_node = F.coalesce(F.min_by("node", "first_id"), F.min("node"))
    buckets = entries.groupBy("key").agg(
        earliest_node.alias("head"), F.count("*").alias("texts")
    )
    return (
        join_skewed_aggregate(entries, buckets.filter(F.col("texts") > 1), "key")
        .filter(F.col("node") != F.col("head"))
        .select("key", "node", "bytes", "head")
    )


def _get_candidate_texts(
    head_pairs: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    candidate_nodes = head_pairs.select(
        F.explode(F.array("node", "head")).alias("node")
    ).distinct()
    doc_keys = nodes.join(candidate_nodes, "node").selectExpr(
        "node", "content", "first_id AS doc_id"
    )
    candidates = unpack_row(
        _attach_representative_rows(texts, doc_keys), node=F.col("node")
    )
    return candidates.select("node", F.make_valid_utf8("text").alias("text"))


def _verify_head_links(
    head_pairs: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    def verify_pairs(batches):
        for batch in batches:
            pair_shingles = minhash.shingles(batch["text"]), minhash.shingles(
                batch["head_text"]
            )
            is_match = pa.array(map(minhash.are_near, *pair_shingles), pa.bool_())
            yield batch.select(["node", "head"]).filter(is_match)

    pairs = head_pairs.select("node", "head").distinct()
    with_texts = pairs.join(candidates, "node").join(
        candidates.toDF("head", "head_text"), "head"
    )
    return with_texts.mapInArrow(verify_pairs, "node long, head long")


def _find_unresolved_members(
    members: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the members of multi-group buckets, excluding those that cannot match any other.

    A shingle that is unique to one text costs an edit in a comparison with any other text.
    """

    def extract_shingles(batches):
        for batch in batches:
            labelled = [
                label_occurrences(hashes) for hashes in minhash.shingles(batch["text"])
            ]
            lengths = np.array([len(hashes) for hashes in labelled])
            offsets = np.cumsum([0, *lengths], dtype=np.int32)
            shingles = pa.ListArray.from_arrays(
                offsets, np.concatenate(labelled).view(np.int64)
            )
            max_edits = minhash.allowed_edits(lengths)
            yield pa.record_batch(
                {"node": batch["node"], "allowed": max_edits, "shingles": shingles}
            )

    buckets = members.groupBy("key").agg((F.min("root") < F.max("root")).alias("mixed"))
    members = settle(
        join_skewed_aggregate(members, buckets.filter("mixed"), "key", "left_semi")
    )
    unmatchable = (
        candidates.join(members, "node", "left_semi")
        .mapInArrow(extract_shingles, "node long, allowed long, shingles array<long>")
        .select("node", "allowed", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            *(F.min(c).alias(c) for c in ("node", "allowed")),
        )
        .filter(F.col("texts") == 1)
        .groupBy("node", "allowed")
        .count()
        .filter(F.col("count") > F.col("allowed"))
    )
    return members.join(unmatchable, "node", "left_anti")


def _find_links_in_tiles(
    members: DataFrame, candidates: DataFrame, minhash: OrderMinHash, block_bytes: int
) -> DataFrame:
    """Find links between groups by comparing pairs of blocks.

    A near-duplicate cluster produces a bucket for every key, so buckets with the same largest group
    are merged into one pool to compare their pairs only once. The first blocks of a pool contain its
    smaller groups, and the remaining blocks contain its largest group.
    """
    group_sizes = members.groupBy("key", "root").agg(F.sum("bytes").alias("bytes"))
    buckets = group_sizes.groupBy("key").agg(
        F.max(F.struct("bytes", "root"))["root"].alias("pool"),
        F.count("*").alias("groups"),
    )
    mixed_members = join_skewed_aggregate(
        members, buckets.filter(F.col("groups") > 1), "key"
    )
    pooled = materialize_as_parquet(
        mixed_members.select("pool", "node", "root", "bytes").distinct(), "pools"
    )
    in_largest = F.col("root") == F.col("pool")
    block_counts = pooled.groupBy("pool").agg(
        block_count(F.sum(F.when(~in_largest, F.col("bytes"))), block_bytes).alias(
            "small_blocks"
        ),
        block_count(F.sum(F.when(in_largest, F.col("bytes"))), block_bytes).alias(
            "large_blocks"
        ),
    )
    n_small = F.col("small_blocks")
    n_large = F.col("large_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(in_largest, n_small + F.pmod(node_hash, n_large)).otherwise(
        F.pmod(node_hash, n_small)
    )
    other_block = explode_block_ids(
        F.when(in_largest, n_small).otherwise(n_small + n_large)
    )
    tile_keys = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }

    def process_tile(tile):
        links = np.array(list(_find_tile_links(tile, minhash)), np.int64).reshape(-1, 2)
        return pa.table({"node": links[:, 0], "root": links[:, 1]})

    return (
        join_skewed_aggregate(pooled, block_counts, "pool")
        .select(
            "pool", "node", "root", block.alias("block"), other_block.alias("partner")
        )
        .withColumns(tile_keys)
        .join(candidates, "node")
        .groupBy("pool", *tile_keys)
        .applyInArrow(process_tile, "node long, root long")
    )


def _find_tile_links(
    tile: pa.Table, minhash: OrderMinHash
) -> Iterator[tuple[int, int]]:
    """Yield enough links to connect all near-duplicate pairs between the two blocks of a tile.

    The shared shingle count gives an upper bound on similarity, so filtering on it causes no false
    negatives. The filter is applied first to each text against the whole tile, then to each pair.
    """
    shingles = list(minhash.shingles(tile["text"].combine_chunks()))
    lengths = np.array([len(hashes) for hashes in shingles])
    min_overlap = lengths - minhash.allowed_edits(lengths)
    labelled = np.concatenate([label_occurrences(hashes) for hashes in shingles])
    _, shingle_ids, doc_freq = np.unique(
        labelled, return_inverse=True, return_counts=True
    )
    is_matchable = _segment_sums(doc_freq[shingle_ids] > 1, lengths) >= min_overlap
    block, *sides = (tile[name].to_numpy() for name in ("block", "left", "right"))
    left, right = (np.flatnonzero(is_matchable & (block == side)) for side in sides)
    if not len(right):
        return

    ids_by_text = np.split(shingle_ids, np.cumsum(lengths)[:-1])
    right_shingle_ids = np.concatenate([ids_by_text[j] for j in right])
    roots = tile["root"].to_numpy().copy()
    for i in left:
        has_shingle = np.zeros(len(doc_freq), bool)
        has_shingle[ids_by_text[i]] = True
        overlap = _segment_sums(has_shingle[right_shingle_ids], lengths[right])
        for j in right[overlap >= np.maximum(min_overlap[i], min_overlap[right])]:
            if roots[i] != roots[j] and minhash.are_near(shingles[i], shingles[j]):
                yield roots[i], roots[j]
                roots[roots == roots[i]] = roots[j]


def _segment_sums(flags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(flags, np.cumsum(lengths) - lengths, dtype=np.int32)
