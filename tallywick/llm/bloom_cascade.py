"""Exact set membership as a column expression, using a Bloom filter cascade.

The first filter holds the member keys, the second holds the first filter's false positives, the
third holds the members that are false positives of the second, and so on until none remain
(Larisch et al. 2017). The level of the first filter to reject a key determines its membership.
Results are exact only for keys in the universe the cascade was built from.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.llm.staging import settle

MAX_CASCADE_BYTES = 64 << 20

# Number of hash functions k for filters after the first, giving a false positive rate of 2**-k.
_DEEPER_LEVEL_PROBES = 6


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter with ``probes`` hash functions over a bit array stored as 64-bit ``words``."""

    level: int
    probes: int
    words: list[int]

    def might_contain(self, key: Column) -> Column:
        """Check whether the key may be in the filter. False positives are possible."""
        # A JSON string reaches the JVM in a single call, where it is constant-folded to an array.
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            word_idx, bit_idx = _bit_position(key, self.level, probe, len(self.words))
            return F.bit_get(F.get(words, word_idx), bit_idx) == 1

        return F.forall(F.lit(list(range(self.probes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter cascade with members at even levels and non-members at odd levels."""

    filters: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Check whether a key from the universe is a member. Returns false for null."""
        is_member = F.when(key.isNull(), False)
        for bloom in self.filters:
            is_member = is_member.when(~bloom.might_contain(key), bloom.level % 2 == 1)
        return is_member.otherwise(len(self.filters) % 2 == 1)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade encoding which ``key`` values in ``universe_df`` are in ``members_df``.

    Nulls and duplicates are ignored. The universe is only filtered, never shuffled. The first
    filter is sized to yield about as many false positives as there are members, so the cascade
    grows linearly with the members and logarithmically with the universe. It is sent to every
    task, so the total size is checked against ``max_bytes`` before each filter is built.
    """
    include_df = members_df = settle(members_df.select("key").dropna().distinct())
    exclude_df = universe_df.select("key").dropna()
    filters: list[BloomFilter] = []
    while num_keys := include_df.count():
        num_probes = (
            _DEEPER_LEVEL_PROBES
            if filters
            else max(1, (exclude_df.count() // num_keys).bit_length())
        )
        num_words = math.ceil(num_keys * num_probes / math.log(2) / 64)
        if 8 * (num_words + sum(len(bloom.words) for bloom in filters)) > max_bytes:
            raise ValueError(
                f"the cascade needs over {max_bytes} bytes; apply the list in parts"
            )
        bloom = _build_filter(include_df, len(filters), num_probes, num_words)
        false_positives_df = exclude_df.filter(bloom.might_contain(F.col("key")))
        if not filters:
            false_positives_df = false_positives_df.distinct().join(
                members_df, "key", "left_anti"
            )
        filters.append(bloom)
        include_df, exclude_df = settle(false_positives_df), include_df
    return BloomCascade(filters)


def _build_filter(
    keys_df: DataFrame, level: int, num_probes: int, num_words: int
) -> BloomFilter:
    word_idx, bit_idx = _bit_position(F.col("key"), level, F.col("probe"), num_words)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
    probes_df = keys_df.withColumn("probe", F.explode(F.lit(list(range(num_probes)))))
    words_by_idx = dict(probes_df.groupBy(word_idx).agg(F.bit_or(mask)).collect())
    return BloomFilter(
        level, num_probes, [words_by_idx.get(i, 0) for i in range(num_words)]
    )


def _bit_position(
    key: Column, level: int, probe: Column, num_words: int
) -> tuple[Column, Column]:
    key_hash = F.xxhash64(F.lit(level), probe, key)
    return F.pmod(key_hash, F.lit(num_words)).cast("int"), F.shiftrightunsigned(
        key_hash, 58
    ).cast("int")
