"""Supervised quality classifier: logistic regression on hashed word n-grams.

Weights are trained with FTRL-Proximal (McMahan et al. 2013). Each task streams over its partition
of the examples, and the optimizer states are averaged after every epoch (McDonald et al. 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.llm.staging import settle
from tallywick.llm.word_hashes import (
    PUNCTUATION_CHAR_CLASSES,
    iter_byte_slices,
    hash_ngrams,
    hash_words,
)

EXAMPLES_PER_TASK = 4096

_STATE_PARTITIONS = 64
# Two feature indices are reserved: the intercept, and one for any immediately repeated word.
_INTERCEPT, _DOUBLED_WORD, _FIRST_HASHED = 0, 1, 2


@dataclass(frozen=True)
class NgramFeatures:
    """Word n-grams of length 1 to ``order``, hashed into ``2 ** bits`` features.

    Case is preserved and a run of punctuation counts as a word. A feature's value is the square
    root of its relative frequency in the text, so texts of all lengths have the same norm.
    """

    order: int = 2
    bits: int = 18

    def of(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sparse rows in CSR form: row offsets, feature indices and values."""
        for data, byte_bounds in iter_byte_slices(texts):
            hashes, word_bounds = hash_words(
                data, byte_bounds, PUNCTUATION_CHAR_CLASSES
            )
            row_bases = np.arange(len(word_bounds)) << self.bits
            word_bases = np.repeat(row_bases[:-1], np.diff(word_bounds))
            is_repeat = (hashes[1:] == hashes[:-1]) & (
                word_bases[1:] == word_bases[:-1]
            )
            keys = [
                row_bases[:-1] + _INTERCEPT,
                word_bases[1:][is_repeat] + _DOUBLED_WORD,
            ]
            for length in range(1, self.order + 1):
                hashed = (
                    hash_ngrams(hashes, length) >> np.uint64(64 - self.bits)
                ).astype(np.int64)
                first_base = word_bases[: len(hashed)]
                last_base = word_bases[length - 1 :]
                keys.append(
                    (first_base + np.maximum(hashed, _FIRST_HASHED))[
                        first_base == last_base
                    ]
                )
            unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            rows = unique_keys >> self.bits
            row_bounds = np.searchsorted(unique_keys, row_bases)
            values = np.sqrt(counts / np.bincount(rows, counts)[rows])
            values[row_bounds[:-1]] = 1.0
            yield row_bounds, unique_keys & ((1 << self.bits) - 1), values


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader optimizer with per-feature learning rates.

    The state has two rows: each feature's adjusted gradient sum and its sum of squared gradients.
    """

    rate: float = 20.0
    smoothing: float = 1.0
    l1: float = 0.1
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far."""
        grad_sum, grad_sq_sum = state
        thresholded = np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0.0)
        return -thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, values: np.ndarray, label: int) -> np.ndarray:
        """Apply one training example and return the updated state of its features."""
        grad_sum, grad_sq_sum = state
        weights = self.weights(state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient**2
        proximal = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.rate
        return np.stack([grad_sum + gradient - proximal * weights, new_grad_sq_sum])


@dataclass(frozen=True)
class QualityModel:
    """A trained logistic regression model with one weight per feature."""

    features: NgramFeatures
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text. Null is scored as an empty text."""
        features = self.features
        weights_bc = SparkSession.active().sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = [
                np.add.reduceat(weights_bc.value[columns] * values, bounds[:-1])
                for bounds, columns, values in features.of(texts)
            ]
            return pa.array(_sigmoid(np.concatenate([[], *margins])))

        return quality_score(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    epochs: int = 4,
    max_examples: int = 32_768,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on ``labels``, which has a ``doc_id`` and a ``label`` of 0 or 1.

    At most ``max_examples`` labels are sampled using a seeded hash. Null or invalid labels, null
    ids and labels with no matching document are ignored. Duplicate labels count once, while
    duplicate documents each count as an example. With no examples, every text scores 0.5.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = settle(
        matched_labels.orderBy(sample_key, "label").limit(max_examples)
    )
    num_partitions = max(1, math.ceil(sampled_labels.count() / EXAMPLES_PER_TASK))
    examples = settle(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .repartitionById(
            num_partitions, F.pmod(sample_key, F.lit(num_partitions)).cast("int")
        )
        .sortWithinPartitions(sample_key, "label", "text")
        .select("text", "label")
    )
    state = np.zeros((2, 1 << features.bits))
    for _ in range(epochs):
        state = _train_epoch(examples, state, features, optimizer)
    return QualityModel(features, optimizer.weights(state))


def _train_epoch(
    examples: DataFrame,
    state: np.ndarray,
    features: NgramFeatures,
    optimizer: FtrlOptimizer,
) -> np.ndarray:
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches):
        local_state = state_bc.value.copy()
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            for bounds, columns, values in features.of(batch["text"]):
                for start, end in pairwise(bounds):
                    indices = columns[start:end]
                    local_state[:, indices] = optimizer.learn(
                        local_state[:, indices], values[start:end], next(labels)
                    )
        parts = [
            part.tobytes()
            for part in np.array_split(local_state.ravel(), _STATE_PARTITIONS)
        ]
        yield pa.record_batch({"part": range(_STATE_PARTITIONS), "state": parts})

    def average_states(table):
        # Sort so that floating-point rounding does not depend on task completion order.
        mean = np.mean(
            [np.frombuffer(buffer) for buffer in sorted(table["state"].to_pylist())],
            axis=0,
        )
        return pa.table({"part": table["part"][:1], "state": [mean.tobytes()]})

    schema = "part long, state binary"
    parts = (
        examples.mapInArrow(train_partition, schema)
        .groupBy("part")
        .applyInArrow(average_states, schema)
    )
    averaged = b"".join(part.state for part in sorted(parts.collect()))
    state_bc.destroy()
    return np.frombuffer(averaged).reshape(state.shape) if averaged else state


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
