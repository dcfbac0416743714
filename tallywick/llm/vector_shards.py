"""Partition vectors into overlapping clusters, and clusters into shards that fit in one task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.columns import explode_block_ids
from tallywick.llm.proximity_graph import to_unit_vectors
from tallywick.llm.staging import settle

MAX_CENTROIDS = 512
SAMPLE_ROWS = 16_384

_SPLIT_SCHEMA = "cluster long, centres binary"
_VECTORS_PER_ROUTING_TASK = 8192
_LLOYD_ITERATIONS = 8
# A split only justifies replicating vectors if at most this fraction of the cluster's pairs remain.
_MAX_CHILD_FRACTION = 0.8


@dataclass(frozen=True)
class KMeansSharder:
    """Recursively split clusters of more than ``shard_size`` vectors with spherical k-means.

    Centroids are fitted on a sample of about ``SAMPLE_ROWS`` vectors per cluster. Each vector is
    assigned to its nearest centroid, and also to any of its ``overlap`` nearest centroids whose
    side of the decision boundary could hold a point within the cosine ``threshold`` of it.
    """

    threshold: float
    shard_size: int
    overlap: int

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return one row per vector and final ``cluster``, with its ``block`` out of ``blocks``.

        ``vectors`` has an initial ``cluster``, a ``node``, a random ``draw`` and the ``vector``.
        Only dense clusters of near-duplicates, which cannot be split without separating similar
        pairs, have multiple blocks.
        """
        leaf_dfs = []
        while True:
            cluster_sizes = settle(
                vectors.groupBy("cluster").agg(F.count("*").alias("size"))
            )
            with_sizes = vectors.join(cluster_sizes, "cluster")
            is_oversized = F.col("size") > self.shard_size
            if cluster_sizes.filter(is_oversized).isEmpty():
                break
            is_sampled = F.pmod(F.xxhash64("draw", "cluster"), "size") < SAMPLE_ROWS
            samples = with_sizes.filter(is_oversized & is_sampled).groupBy("cluster")
            fitted = samples.applyInArrow(
                lambda sample: self._fit(sample), _SPLIT_SCHEMA
            )
            splits = settle(fitted)
            leaf_dfs.append(with_sizes.join(splits, "cluster", "left_anti"))
            vectors = settle(
                self._split(vectors, splits.join(cluster_sizes, "cluster"))
            )
        num_blocks = F.ceil(F.col("size") / self.shard_size)
        assigned = reduce(DataFrame.unionByName, leaf_dfs, with_sizes)
        return assigned.withColumns(
            {"blocks": num_blocks, "block": F.pmod("draw", num_blocks)}
        ).drop("size")

    def _fit(self, sample):
        points = to_unit_vectors(sample.sort_by("draw")["vector"]).astype(np.float32)
        num_centroids = self.overlap * max(
            4, math.ceil(2 * sample["size"][0].as_py() / self.shard_size)
        )
        centroids = points[: min(num_centroids, MAX_CENTROIDS)]
        for _ in range(_LLOYD_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, np.argmax(points @ centroids.T, axis=1), points)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
            # Drop near-duplicate centroids, which would put a boundary through a dense cluster.
            centroids = centroids[
                ~np.tril(centroids @ centroids.T >= self.threshold, -1).any(axis=1)
            ]
        child_fractions = np.bincount(self._route(points, centroids)[1]) / len(points)
        split = pa.table(
            {"cluster": sample["cluster"][:1], "centres": [centroids.tobytes()]}
        )
        return (
            split
            if child_fractions @ child_fractions <= _MAX_CHILD_FRACTION
            else split[:0]
        )

    def _route(
        self, points: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cosines = points @ centroids.T
        nearest = np.argsort(-cosines, axis=1)[:, : self.overlap]
        top_cosines = np.take_along_axis(cosines, nearest, 1)
        centroid_sq_dists = 2 - 2 * (centroids @ centroids.T)[nearest[:, :1], nearest]
        is_assigned = (top_cosines[:, :1] - top_cosines) ** 2 <= (
            2 - 2 * self.threshold
        ) * centroid_sq_dists
        is_assigned[:, 0] = True
        return np.nonzero(is_assigned)[0], nearest[is_assigned]

    def _split(self, vectors: DataFrame, splits: DataFrame) -> DataFrame:
        columns = vectors.columns

        def route_group(rows, split):
            if not len(rows):
                return pa.table({})
            points = to_unit_vectors(rows["vector"]).astype(np.float32)
            centroids = np.frombuffer(split["centres"][0].as_py(), np.float32)
            row_indices, child_ids = self._route(
                points, centroids.reshape(-1, points.shape[1])
            )
            return (
                rows.select(columns)
                .take(row_indices)
                .append_column("child", pa.array(child_ids))
            )

        num_salts = F.ceil(F.col("size") / _VECTORS_PER_ROUTING_TASK)
        salted_vectors = vectors.join(splits.drop("centres"), "cluster")
        salted_vectors = salted_vectors.withColumn("part", F.pmod("draw", num_salts))
        replicated_centroids = splits.select(
            "cluster", explode_block_ids(num_salts), "centres"
        )
        replicated_centroids = replicated_centroids.toDF(
            "parent", "parent_part", "centres"
        )
        output_schema = vectors.withColumn(
            "child", F.lit(0).cast("long")
        ).schema.toNullable()
        return (
            salted_vectors.groupBy("cluster", "part")
            .cogroup(replicated_centroids.groupBy("parent", "parent_part"))
            .applyInArrow(route_group, output_schema)
            .withColumn("cluster", F.xxhash64("cluster", "child"))
            .drop("child")
        )
