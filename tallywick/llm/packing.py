"""Pack documents into training sequences by bounded-space best fit (Csirik and Johnson 2001).

Each task tokenizes and packs its documents in one streaming pass, with a bounded number of open
windows. Only the windows that are still open at the end are shuffled, to be merged with each other.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywick.llm.staging import materialize_as_parquet
from tallywick.llm.tokenizing import ID_TYPE, TextEncoder

WINDOWS_PER_MERGE = 256

# A sequence id is a partition or merge group id followed by a counter of this many bits.
# Merge groups use the upper half of the counter range to avoid collisions.
_SEQUENCE_BITS = 33
_SEQUENCES_PER_BATCH = 512
_CHUNK_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("leftover", pa.bool_()),
    ]
)


class DocumentChunk(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class PackingWindow:
    """A training sequence being packed: its remaining capacity and its chunks."""

    room: int
    pieces: list[DocumentChunk] = field(default_factory=list)


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``limit`` windows in ``open``, fullest first."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.open: list[PackingWindow] = []

    def pack(self, chunks: Iterable[DocumentChunk]) -> Iterator[PackingWindow]:
        """Add each chunk to the fullest window it fits in, and yield windows as they close.

        A window closes when it is full. The fullest window is also evicted when a new one would
        exceed ``limit``.
        """
        by_free_space = attrgetter("room")
        for chunk in chunks:
            index = bisect_left(self.open, chunk.length, key=by_free_space)
            window = (
                self.open.pop(index)
                if index < len(self.open)
                else PackingWindow(self.capacity)
            )
            window.pieces.append(chunk)
            window.room -= chunk.length
            if window.room == 0:
                yield window
                continue
            if len(self.open) == self.limit:
                yield self.open.pop(0)
            insort(self.open, window, key=by_free_space)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    open_windows: int = 128,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its position in a sequence.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total, and
    is split only at multiples of ``sequence_length``. A chunk holds ``length`` token ids beginning
    at ``start``, stored in ``ids`` as unsigned little-endian 32-bit integers, and is placed at
    ``offset`` in sequence ``sequence_id``. Sequences have no gaps; their ids are unique but not
    consecutive.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null ``doc_id``. Executors do not need access to ``tokenizer_path``. Which
    documents share a sequence depends on input order, so the packing is materialized to shared
    storage once and executor loss cannot change it partway through a read.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be positive")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches):
        packer = BestFitPacker(sequence_length, open_windows)
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
        chunks = _iter_document_chunks(
            batches, TextEncoder(tokenizer_bc.value), end_id, sequence_length
        )
        yield from _iter_record_batches(
            packer.pack(chunks), sequence_ids, leftover=False
        )
        yield from _iter_record_batches(iter(packer.open), sequence_ids, leftover=True)

    def merge_leftovers(key, table):
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        rows = table.sort_by(sort_keys).select(DocumentChunk._fields).to_pylist()
        packer = BestFitPacker(sequence_length, len(rows))
        closed_windows = list(packer.pack(DocumentChunk(**row) for row in rows))
        sequence_ids = count((2 * key[0].as_py() + 1) << _SEQUENCE_BITS - 1)
        batches = _iter_record_batches(
            iter(closed_windows + packer.open), sequence_ids, leftover=False
        )
        return pa.Table.from_batches(batches, _CHUNK_SCHEMA)

    schema = from_arrow_schema(_CHUNK_SCHEMA)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    packed = materialize_as_parquet(
        texts.mapInArrow(pack_partition, schema), "packed", partition_by=["leftover"]
    )
    leftovers = packed.where("leftover")
    num_groups = 1 + leftovers.where(F.col("offset") == 0).count() // WINDOWS_PER_MERGE
    bucketed = leftovers.withColumn(
        "merge", F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    )
    merged = bucketed.groupBy("merge").applyInArrow(merge_leftovers, schema)
    return packed.where(~F.col("leftover")).unionByName(merged).drop("leftover")


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, its unpadded length ``n_tokens``
    and the chunk start ``offsets``, which a trainer uses to build the attention mask.

    A sequence whose length is a power of two has its own batch shape and is not padded.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(
                token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
            ).alias("ids"),
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_document_chunks(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    max_length: int,
) -> Iterator[DocumentChunk]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = np.concatenate([text_ids, end_token], dtype=ID_TYPE)
            for start in range(0, len(ids), max_length):
                chunk_ids = ids[start : start + max_length]
                yield DocumentChunk(
                    doc_id, start, len(chunk_ids), len(ids), chunk_ids.tobytes()
                )


def _iter_record_batches(
    windows: Iterator[PackingWindow], sequence_ids: Iterator[int], leftover: bool
) -> Iterator[pa.RecordBatch]:
    while window_batch := list(islice(windows, _SEQUENCES_PER_BATCH)):
        rows = []
        for window, sequence_id in zip(window_batch, sequence_ids):
            offset = 0
            for chunk in window.pieces:
                rows.append((*chunk, sequence_id, offset, leftover))
                offset += chunk.length
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_CHUNK_SCHEMA
        )
