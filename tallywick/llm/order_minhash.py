"""Order MinHash (Marçais et al. 2019), with edit distance verification of candidate pairs.

A text is represented as its sequence of shingles (word n-grams). The similarity of two texts is
``1 - edits / length``, where ``edits`` is the edit distance between their shingle sequences and
``length`` is the length of the longer one. Unlike Jaccard similarity, this is sensitive to order and
repetition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywick.llm.word_hashes import (
    WHITESPACE_CHAR_CLASSES,
    iter_byte_slices,
    hash_ngrams,
    hash_words,
    splitmix64_mix,
)

_RANK_BATCH_SIZE = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters, with methods for sketching and comparing texts.

    Each of the ``keys`` hash functions selects the ``minima`` lowest-ranked shingles, in text order.
    At the default similarity two texts share at least two thirds of their shingles, so any given key
    matches with a probability of about 0.3, and the probability that no key matches is about 0.0002.
    """

    words: int = 5
    similarity: float = 0.8
    minima: int = 3
    keys: int = 24
    seed: int = 0

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle hashes of each text, ignoring case and the amount of whitespace.

        A text with fewer than ``words`` words, including an empty one, produces a single shingle.
        """
        for data, byte_offsets in iter_byte_slices(pc.utf8_lower(texts)):
            word_hashes, word_offsets = hash_words(
                data, byte_offsets, WHITESPACE_CHAR_CLASSES
            )
            ngram_hashes = hash_ngrams(word_hashes, self.words)
            for start, end in pairwise(word_offsets.tolist()):
                if end - start < self.words:
                    yield hash_ngrams(word_hashes[start:end], end - start)
                else:
                    yield ngram_hashes[start : end - self.words + 1]

    def sketches(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix with one row of MinHash keys per text."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            1 << 64, size=self.keys, dtype=np.uint64
        ) | np.uint64(1)
        min_shingles = np.empty((len(texts), self.keys, self.minima), np.uint64)
        for row, shingles in zip(min_shingles, self.shingles(texts)):
            labelled = label_occurrences(shingles)
            step = max(1, _RANK_BATCH_SIZE // len(labelled))
            for start in range(0, self.keys, step):
                ranks = multipliers[start : start + step, None] * labelled
                row[start : start + step] = shingles[
                    _lowest_rank_indices(ranks, self.minima)
                ]
        return (hash_ngrams(min_shingles, self.minima)[..., 0] ^ multipliers).view(
            np.int64
        )

    def allowed_edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for a match when the longer text has ``length`` shingles."""
        return np.floor(length * (1 - self.similarity) + _ROUNDING_TOLERANCE).astype(
            np.int64
        )

    def are_near(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold. The check is exact.

        Each unmatched shingle costs an edit. This lower bound rejects most pairs. For the rest it
        sets the initial band width, which is doubled until the result is conclusive.
        """
        length = max(len(left), len(right))
        max_edits = int(self.allowed_edits(length))
        shared = np.intersect1d(label_occurrences(left), label_occurrences(right), True)
        if length - len(shared) > max_edits:
            return False
        rows = left.tolist()
        columns = right.tolist()
        band = length - len(shared)
        while True:
            band = min(2 * band + 1, max_edits)
            if within_banded_distance(rows, columns, band):
                return True
            if band == max_edits:
                return False


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by mixing each one's occurrence index into its hash."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence = np.empty(len(shingles), np.uint64)
    sorted_occurrence = np.arange(len(sorted_shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    occurrence[np.argsort(shingles, kind="stable")] = sorted_occurrence
    # splitmix64_mix maps 0 to 0, so first occurrences keep their hash, as in the early return above.
    return shingles ^ splitmix64_mix(occurrence * shingles)


def within_banded_distance(
    rows: Sequence[int], columns: Sequence[int], band: int
) -> bool:
    """Return whether the edit distance is at most ``band``, using ``band`` diagonals on each side.

    Each column is stored as a bit vector, as in ``edit_distance``, but with no limit on its width.
    """
    length_diff = len(rows) - len(columns)
    edits = abs(length_diff)
    if edits > band:
        return False
    band_mask = (1 << 2 * band + 1) - 1
    vert_neg = (1 << band) - 1
    vert_pos = band_mask ^ vert_neg
    last_diagonal = 1 << band + length_diff
    # Maps each symbol to a base row and a bitmask of the band rows containing it, from that row on.
    match_masks: dict[int, tuple[int, int]] = {}
    for bottom in range(len(columns) + band):
        top = bottom - 2 * band
        if bottom < len(rows):
            mask = (
                _align_bits(top, *match_masks[rows[bottom]])
                if rows[bottom] in match_masks
                else 0
            )
            match_masks[rows[bottom]] = (
                (top, mask | 1 << 2 * band) if mask else (bottom, 1)
            )
        if bottom < band:
            continue
        matches = _align_bits(top, *match_masks.get(columns[bottom - band], (top, 0)))
        diag_zero = (
            ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        ) & band_mask
        edits += not diag_zero & last_diagonal
        if edits > band:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        shifted = diag_zero >> 1
        vert_pos = (diag_zero & vert_pos | ~(shifted | horiz_pos)) & band_mask
        vert_neg = shifted & horiz_pos
    return True


def _align_bits(top: int, base_row: int, bits: int) -> int:
    return bits << base_row - top if base_row >= top else bits >> top - base_row


def _lowest_rank_indices(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of each row's ``count`` lowest ranks. Modifies ``ranks`` in place."""
    indices = np.empty((len(ranks), count), np.intp)
    rows = np.arange(len(ranks))
    for i in range(count):
        indices[:, i] = min_indices = ranks.argmin(axis=1)
        ranks[rows, min_indices] = (1 << 64) - 1
    indices.sort(axis=1)
    return indices
