"""Vectorized word hashing that works directly on the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15

# Byte-to-character-class lookup tables. A word is a run of bytes of the same nonzero class.
WHITESPACE_CHAR_CLASSES = np.ones(256, np.uint8)
WHITESPACE_CHAR_CLASSES[list(string.whitespace.encode())] = 0
PUNCTUATION_CHAR_CLASSES = WHITESPACE_CHAR_CLASSES.copy()
PUNCTUATION_CHAR_CLASSES[list(string.punctuation.encode())] = 2


def iter_byte_slices(
    texts: pa.Array, slice_bytes: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(data, offsets)`` for slices of whole texts totalling about ``slice_bytes`` bytes.

    Offsets are relative to the slice. Nulls are treated as empty strings.
    """
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text word offsets for a slice from ``iter_byte_slices``."""
    byte_classes = char_classes.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]

    # A word's polynomial hash is a difference of prefix sums, divided by the power at its start.
    powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=prefix_sums[1:])
    inverse_powers = powers[len(data) - starts] * np.uint64(
        pow(_HASH_BASE, -len(data), 1 << 64)
    )
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers + (
        ends - starts
    ).astype(np.uint64)
    return splitmix64_mix(hashes), np.searchsorted(starts, offsets)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each window of ``ngram_size`` values on the last axis."""
    num_ngrams = max(hashes.shape[-1] - ngram_size + 1, 0)
    combined = np.full((*hashes.shape[:-1], num_ngrams), ngram_size, np.uint64)
    for shift in range(ngram_size):
        combined *= np.uint64(_HASH_BASE)
        combined += hashes[..., shift : shift + num_ngrams]
    return splitmix64_mix(combined)
