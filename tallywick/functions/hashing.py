"""Deterministic hashing for bucket assignment and random seeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# xxhash64 starts from seed 42 and seeds each argument with the running hash. This bigint hashes
# to 0, so the next argument is hashed with standard XXH64 and seed 0.
_ZERO_SEED_PREIMAGE = -365884300664092260

_ID_TYPES = {32: "int", 64: "bigint"}


def hash_bucket(id_col: Column, num_buckets: int = 50, bit_width: int = 64) -> Column:
    """Return the unsigned XXH64 hash (seed 0) of an id, modulo ``num_buckets``.

    The id is hashed as a little-endian integer of ``bit_width`` bits, so the result matches
    ``xxHash64(id) % n`` in other systems. Returns null for a null id.
    """
    if bit_width not in _ID_TYPES:
        raise ValueError(f"ids are 32 or 64 bits wide, not {bit_width}")
    signed_hash = F.xxhash64(
        F.lit(_ZERO_SEED_PREIMAGE), id_col.cast(_ID_TYPES[bit_width])
    )
    sign_correction = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    bucket = (F.pmod(signed_hash, F.lit(num_buckets)) + sign_correction) % num_buckets
    return F.when(id_col.isNotNull(), bucket.cast("int"))


def row_seed(seed: int, *key_cols: Column | str) -> Column:
    """Return a non-negative per-row seed that depends only on ``seed`` and ``key_cols``.

    Unlike ``rand``, values derived from it are stable across task retries and repartitioning.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), *key_cols), 1)
