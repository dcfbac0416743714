"""Column expressions for bounded Levenshtein distance checks."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywick.llm.columns import let

# The band of 2 * max_edits + 1 diagonals must fit in a long, with room for a carry bit.
MAX_EDITS = 30

_HISTOGRAM_CHARS = string.ascii_lowercase + string.digits + " .,:-/ATSEIO"
# Encodes counts modulo 8 so the Hamming distance of two codes is the counts' circular distance.
_JOHNSON_CODE = [0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000]
_CODES_PER_LONG = 16
_HISTOGRAM_LONGS = len(_HISTOGRAM_CHARS) // _CODES_PER_LONG


def char_histogram(text: Column) -> Column:
    """Pack the counts of common characters into an array of longs for ``histogram_distance``."""

    def encode_count(char: str, slot: int) -> Column:
        count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))
        return F.shiftleft(F.get(codes, count % len(_JOHNSON_CODE)), 4 * slot)

    codes = F.lit(_JOHNSON_CODE).cast("array<long>")
    groups = (_HISTOGRAM_CHARS[i::_HISTOGRAM_LONGS] for i in range(_HISTOGRAM_LONGS))
    return F.array(
        *(
            _bitwise_or_all(*map(encode_count, group, range(_CODES_PER_LONG)))
            for group in groups
        )
    )


def histogram_distance(left: Column, right: Column) -> Column:
    """Return a lower bound on the L1 distance between two texts' character counts."""
    return sum(
        F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(_HISTOGRAM_LONGS)
    )


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance, in code points, is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"edits must be from 0 to {MAX_EDITS}")

    def compute_distance(trimmed: Column) -> Column:
        return let(
            F.transform(trimmed, _split_chars),
            lambda pair: _banded_distance(pair, max_edits),
        )

    # Stripping a common prefix or suffix, or reversing both strings, does not change the distance.
    trimmed = let(
        let(F.array(left, right), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    return (F.abs(F.length(left) - F.length(right)) <= max_edits) & (
        let(trimmed, compute_distance) <= max_edits
    )


def _banded_distance(pair: Column, band: int) -> Column:
    """Return the edit distance of two character arrays, or some value above ``band`` if it is.

    Uses the banded bit-parallel algorithm of Hyyrö (2003). Each column of the dynamic programming
    matrix is stored as two bit vectors marking vertical deltas of +1 (``vp``, field ``up``) and -1
    (``vn``, field ``down``). Bit 0 is ``band`` rows above the main diagonal. The score is tracked
    along the diagonal of the final cell, where it is non-decreasing.
    """
    row_chars, col_chars = pair[0], pair[1]
    length_diff = F.size(row_chars) - F.size(col_chars)
    band_mask = (1 << 2 * band + 1) - 1
    upper_mask = (1 << band) - 1

    def make_state(vp: Column, vn: Column, score: Column, col_idx: Column) -> Column:
        schema = "struct<up: long, down: long, score: int, column: int>"
        return F.struct(vp, vn, score, col_idx).cast(schema)

    def advance_column(state: Column, char: Column) -> Column:
        vp, vn = state["up"], state["down"]

        def match_bit(bit: int) -> Column:
            is_match = F.get(row_chars, state["column"] + (bit - band)) == char
            return F.when(is_match, 1 << bit).otherwise(0).cast("long")

        def zero_diagonal_deltas(matches: Column) -> Column:
            return _bitwise_or_all(
                (matches.bitwiseAND(vp) + vp).bitwiseXOR(vp), matches, vn
            )

        def update_state(d0: Column) -> Column:
            hp = _bitwise_or_all(vn, F.bitwise_not(_bitwise_or_all(d0, vp)))
            d0_shifted = F.shiftright(d0, 1)
            next_vp = _bitwise_or_all(
                d0.bitwiseAND(vp), F.bitwise_not(_bitwise_or_all(d0_shifted, hp))
            )
            score = state["score"] + 1 - F.bit_get(d0, band + length_diff)
            return make_state(
                next_vp.bitwiseAND(band_mask),
                d0_shifted.bitwiseAND(hp),
                score,
                state["column"] + 1,
            )

        d0 = let(
            _bitwise_or_all(*map(match_bit, range(2 * band + 1))), zero_diagonal_deltas
        )
        next_state = let(d0.bitwiseAND(band_mask), update_state)
        return F.when(state["score"] > band, state).otherwise(next_state)

    initial_state = make_state(
        F.lit(band_mask ^ upper_mask), F.lit(upper_mask), F.abs(length_diff), F.lit(0)
    )
    return F.aggregate(col_chars, initial_state, advance_column)["score"]


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, from both strings and reverse them."""

    def extend_prefix(prefix_len: Column, power: Column) -> Column:
        new_len = prefix_len + F.call_function("shiftleft", F.lit(1), power)
        return F.when(
            F.left(pair[0], new_len) == F.left(pair[1], new_len), new_len
        ).otherwise(prefix_len)

    powers = F.sequence(F.log2(F.octet_length(pair[0]) + 1).cast("int"), F.lit(0))
    return let(
        F.aggregate(powers, F.lit(0), extend_prefix),
        lambda prefix_len: F.transform(
            pair, lambda text: F.reverse(F.substr(text, prefix_len + 1))
        ),
    )


def _split_chars(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), masks)
