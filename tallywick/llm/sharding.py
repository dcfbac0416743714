"""Shuffle a corpus of any size into shards, in two passes over its records.

The first pass uses a seeded hash to distribute the records into buckets that fit in memory. The
second shuffles and writes each bucket. Concatenated, the buckets form a uniform permutation of the
corpus (Sanders 1998), which is split into equal contiguous shards. Each bucket's permutation is
computed on record keys only, so the records stay in the JVM and are sorted only when written.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywick.llm.columns import (
    INPUT_ROW_COLUMN,
    explode_block_ids,
    null_to_empty,
    unpack_row,
    pack_row,
)
from tallywick.llm.offsets import compute_row_offsets
from tallywick.llm.staging import settle, materialize_as_parquet
from tallywick.session import repartition_across_cores

_BUCKETS_PER_RANGE = 1024
_MAX_BUCKETS_PER_TASK = 8
# Per-record memory overhead of shuffling a bucket: the record's hash and its position.
_RECORD_OVERHEAD_BYTES = 64
_RECORD_KEY = ("identity", "number")


def record_size(text: Column | str = "text") -> Column:
    """Return the text's size in UTF-8 bytes plus one for a separator. A null text has size 1."""
    return (F.octet_length(null_to_empty(text)) + 1).cast("long")


def fisher_yates_permutation(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(size)``."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, bucket_bytes: int = 16 << 20, seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive zero-based ``slot`` within it.

    Shard row counts differ by at most one. A task processes at most eight buckets of about
    ``bucket_bytes`` each. The hash covers all columns, any of which may be null, so rows that share
    only their text are distributed independently. Duplicate rows each get a slot; they share a
    bucket unless they would overflow it, in which case they are spread across buckets. The order
    depends only on the rows and arguments, not on the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records = _build_records(docs, seed)
    record_sizes = settle(records.drop(INPUT_ROW_COLUMN))
    total_rows, total_bytes = record_sizes.agg(F.count("*"), F.sum("bytes")).first()
    num_buckets = max(num_shards, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = F.pmod("draw", F.lit(num_buckets)).alias("bucket")
    duplicates = materialize_as_parquet(
        _find_duplicate_records(record_sizes, bucket_bytes), "repeats"
    )
    draws = _with_random_draws(
        record_sizes.withColumn(INPUT_ROW_COLUMN, F.lit(0)), duplicates
    ).select(*_RECORD_KEY, "draw", bucket)
    bucket_counts = draws.groupBy("bucket").agg(F.count("*").alias("rows"))
    counts_with_range = bucket_counts.withColumn(
        "range", F.floor(F.col("bucket") / _BUCKETS_PER_RANGE)
    )
    bucket_offsets = compute_row_offsets(counts_with_range, [], ["range", "bucket"])

    def shuffle_bucket(key, table):
        rng = np.random.default_rng([seed % (1 << 64), key[0].as_py()])
        order = pc.sort_indices(table["draw"]).take(
            fisher_yates_permutation(len(table), rng)
        )
        return table.take(order).append_column(
            "position", pa.array(np.arange(len(table)))
        )

    position_schema = StructType([*draws.schema]).add("position", "long")
    bucket_positions = draws.groupBy("bucket").applyInArrow(
        shuffle_bucket, position_schema
    )
    global_position = (F.col("before") + F.col("position")).alias("place")
    global_positions = bucket_positions.join(bucket_offsets, "bucket").select(
        *_RECORD_KEY, "bucket", global_position
    )
    bucketed = _with_random_draws(records, duplicates).select(
        INPUT_ROW_COLUMN, *_RECORD_KEY, bucket
    )
    shuffled = _repartition_by_bucket_range(bucketed, num_buckets).join(
        _repartition_by_bucket_range(global_positions, num_buckets).hint(
            "shuffle_hash"
        ),
        ["task", *_RECORD_KEY],
        "left",
    )
    shard = _integer_divide(F.col("place") * num_shards, max(total_rows, 1))
    shard_offset = _integer_divide(shard * total_rows + (num_shards - 1), num_shards)
    return unpack_row(
        shuffled, slot=F.col("place") - shard_offset, shard=shard.cast("int")
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    bucket_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to a new directory and read it back.

    Reading the Parquet files of a ``shard=N`` partition in filename order yields its rows in
    ``slot`` order. Fails if ``output_dir`` already exists. An empty corpus gives an empty table.
    """
    sharded = shuffle_into_shards(docs, num_shards, bucket_bytes, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _build_records(docs: DataFrame, seed: int) -> DataFrame:
    """Pack each row into a struct, with its seeded 128-bit hash ``identity`` and size ``bytes``."""
    text = F.col(INPUT_ROW_COLUMN)["text"]
    metadata_json = F.to_json(F.col(INPUT_ROW_COLUMN).withField("text", F.isnull(text)))
    hashes = [
        F.xxhash64(F.lit(seed), F.lit(salt), text, metadata_json).alias(salt)
        for salt in "ab"
    ]
    size = record_size(text) + F.octet_length(metadata_json) + _RECORD_OVERHEAD_BYTES
    row_hash = F.struct(*hashes).alias("identity")
    return docs.select(pack_row()).select(
        INPUT_ROW_COLUMN, row_hash, size.alias("bytes")
    )


def _find_duplicate_records(record_sizes: DataFrame, bucket_bytes: int) -> DataFrame:
    """Count each duplicated row's ``copies`` and the bucket-sized ``blocks`` they need."""
    num_blocks = F.least(F.count("*"), F.ceil(F.sum("bytes") / bucket_bytes)).alias(
        "blocks"
    )
    counts = record_sizes.groupBy("identity").agg(
        F.count("*").alias("copies"), num_blocks
    )
    return counts.filter(F.col("copies") > 1)


def _with_random_draws(records: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add each record's index among its duplicates (``number``) and a pseudorandom key (``draw``).

    Duplicate rows are collapsed to one and then replicated again. If they would overflow a bucket,
    the key is salted with the index so that they are distributed independently.
    """
    unique_records = records.join(duplicates, "identity", "left_anti")
    copy_index = F.explode(F.sequence("block", F.col("copies") - 1, "blocks")).alias(
        "number"
    )
    deduplicated = (
        records.join(duplicates, "identity")
        .groupBy(*duplicates.columns)
        .agg(F.first(INPUT_ROW_COLUMN).alias(INPUT_ROW_COLUMN))
    )
    blocks = deduplicated.withColumn("block", explode_block_ids(F.col("blocks")))
    copies = repartition_across_cores(blocks, "identity", "block").select(
        INPUT_ROW_COLUMN, "identity", "blocks", copy_index
    )
    numbered = unique_records.selectExpr(
        INPUT_ROW_COLUMN, "identity", "1 AS blocks", "0 AS number"
    ).union(copies)
    salt = F.when(F.col("blocks") > 1, F.col("number")).otherwise(0)
    return numbered.select(
        INPUT_ROW_COLUMN, *_RECORD_KEY, F.xxhash64("identity", salt).alias("draw")
    )


def _repartition_by_bucket_range(df: DataFrame, num_buckets: int) -> DataFrame:
    """Assign each ``task`` an equal, contiguous range of buckets. Hashing would cause skew.

    Each task writes its own files, so use only as many tasks as the data size or core count needs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_cores, num_buckets), math.ceil(num_buckets / _MAX_BUCKETS_PER_TASK)
    )
    with_task = df.withColumn(
        "task", _integer_divide(F.col("bucket") * num_tasks, num_buckets).cast("int")
    )
    return with_task.drop("bucket").repartitionById(num_tasks, "task")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
