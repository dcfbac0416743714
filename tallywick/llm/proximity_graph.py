"""Build and search a robust-pruned graph over one shard of unit vectors (Subramanya et al. 2019).

A graph is stored as a matrix with one row of neighbour indices per vector, padded with -1. Pruning
and search are vectorized over batches of vectors and queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Graph traversal uses float32 and lowers the threshold by this much. Matches are then verified
# in float64.
FLOAT32_TOLERANCE = 1e-4

_CHUNK_ROWS = 256


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, finite, non-zero lists to L2-normalized float64 rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector with the highest total cosine similarity to all others."""
    return int(np.argmax(vectors @ vectors.sum(axis=0)))


def build_graph(vectors: np.ndarray, degree: int, alpha: float = 1.2) -> np.ndarray:
    """Build a graph with up to ``degree`` pruned edges per vector and half as many reverse edges.

    A vector's candidates are its nearest neighbours, plus random vectors for long-range edges.
    """
    num_vectors = len(vectors)
    num_nearest = min(2 * degree + 1, num_vectors)
    rng = np.random.default_rng(num_vectors)
    pruned_edges = []
    for points in _iter_index_chunks(num_vectors):
        cosines = vectors[points] @ vectors.T
        nearest = np.argpartition(-cosines, num_nearest - 1, axis=1)[:, :num_nearest]
        candidates = np.hstack(
            [nearest, rng.integers(num_vectors, size=(len(points), degree // 2))]
        )
        order = np.argsort(
            -np.take_along_axis(cosines, candidates, 1), axis=1, kind="stable"
        )
        candidates = np.take_along_axis(candidates, order, 1)
        pruned_edges.append(robust_prune(vectors, points, candidates, degree, alpha))
    forward_edges = np.vstack(pruned_edges)
    rank, source = np.nonzero(forward_edges.T >= 0)
    target = forward_edges[source, rank]
    is_one_way = (forward_edges[target] != source[:, None]).all(axis=1)
    reverse_edges = to_padded_matrix(
        target[is_one_way], source[is_one_way], num_vectors
    )
    return np.hstack([forward_edges, reverse_edges[:, : degree // 2]])


def robust_prune(
    vectors: np.ndarray,
    points: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each point's edges from its ``candidates``, which must be sorted nearest first.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the point,
    since a search can reach it through that neighbour. Candidates that are closer to the point
    than to any selected neighbour are selected first.
    """
    rows = np.arange(len(points))
    candidate_vectors = vectors[candidates]
    distances = _cosine_to_euclidean(
        np.einsum("pd,pcd->pc", vectors[points], candidate_vectors)
    )
    pairwise_cosines = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    occlusion = np.where(candidates == points[:, None], np.inf, 0.0)
    edges = np.full((len(points), degree), -1)
    for slot in range(degree):
        best_index = ((occlusion >= 1).astype(np.int8) + (occlusion >= alpha)).argmin(
            axis=1
        )
        selected = candidates[rows, best_index]
        edges[:, slot] = np.where(occlusion[rows, best_index] < alpha, selected, -1)
        occlusion = np.maximum(
            occlusion,
            distances / _cosine_to_euclidean(pairwise_cosines[rows, best_index]),
        )
        occlusion[candidates == selected[:, None]] = np.inf
    return edges


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    threshold: float,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find (query, vector) index pairs whose float64 cosine similarity is at least ``threshold``.

    Each query runs a greedy beam search from its row of ``entry_points``. The search then expands
    from every vector in range until it finds no new ones, with no limit on the number of results.
    """
    vectors_f32 = vectors.astype(np.float32)
    matches = []
    for chunk in _iter_index_chunks(len(queries)):
        queries_f32 = queries[chunk].astype(np.float32)
        similarities = _greedy_search(
            vectors_f32, graph, queries_f32, entry_points[chunk], beam_width
        )
        reached = _expand_range(
            vectors_f32, graph, queries_f32, similarities, threshold - FLOAT32_TOLERANCE
        )
        columns = np.flatnonzero(reached.any(axis=0))
        verified = reached[:, columns] & (
            queries[chunk] @ vectors[columns].T >= threshold
        )
        query_idx, column_idx = np.nonzero(verified)
        matches.append(
            np.stack([chunk[query_idx], columns[column_idx]]).astype(np.int32)
        )
    return tuple(np.hstack(matches))


def to_padded_matrix(rows: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Group ``values`` by row index into a matrix padded with -1, preserving their order."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    columns = np.arange(len(rows)) - np.searchsorted(rows, rows)
    matrix = np.full((num_rows, columns.max(initial=0) + 1), -1)
    matrix[rows, columns] = values[order]
    return matrix


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return each query's cosine similarity to the vectors it visited, and -inf for the rest."""
    similarities = np.full((len(queries), len(vectors)), -np.inf, np.float32)
    active = np.arange(len(queries))
    beam, scores, pending = (
        np.empty((len(queries), 0), dtype) for dtype in (int, np.float32, bool)
    )
    candidates = entry_points
    while len(active):
        is_new = (candidates >= 0) & np.isneginf(
            similarities[active[:, None], candidates]
        )
        query_idx = active[np.nonzero(is_new)[0]]
        vector_idx = candidates[is_new]
        cosines = np.full(candidates.shape, -np.inf, np.float32)
        cosines[is_new] = np.einsum("nd,nd->n", queries[query_idx], vectors[vector_idx])
        similarities[query_idx, vector_idx] = cosines[is_new]
        beam = np.hstack([beam, candidates])
        scores = np.hstack([scores, cosines])
        top_k = (
            np.arange(len(active))[:, None],
            np.argsort(-scores, axis=1)[:, :beam_width],
        )
        beam = beam[top_k]
        scores = scores[top_k]
        pending = np.hstack([pending, is_new])[top_k]
        has_pending = pending.any(axis=1)
        active = active[has_pending]
        beam = beam[has_pending]
        scores = scores[has_pending]
        pending = pending[has_pending]
        next_idx = np.arange(len(active)), pending.argmax(axis=1)
        pending[next_idx] = False
        candidates = graph[beam[next_idx]]
    return similarities


def _expand_range(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    similarities: np.ndarray,
    threshold: float,
) -> np.ndarray:
    reached = similarities >= threshold
    query_idx, vector_idx = np.nonzero(reached)
    while len(query_idx):
        # The extra column absorbs writes from the -1 padding entries.
        frontier = np.zeros((len(queries), len(vectors) + 1), bool)
        for neighbours in graph.T:
            frontier[query_idx, neighbours[vector_idx]] = True
        frontier = frontier[:, :-1] & ~reached
        columns = np.flatnonzero(frontier.any(axis=0))
        in_range = queries @ vectors[columns].T >= threshold
        query_idx, column_idx = np.nonzero(frontier[:, columns] & in_range)
        vector_idx = columns[column_idx]
        reached[query_idx, vector_idx] = True
    return reached


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 1e-7))


def _iter_index_chunks(num_rows: int) -> Iterator[np.ndarray]:
    for start in range(0, num_rows, _CHUNK_ROWS):
        yield np.arange(start, min(start + _CHUNK_ROWS, num_rows))
