"""Unpack packed sequences and compare them with the reference tokenizer's token IDs."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywick.llm import packing, queries
from tallywick.llm.packing import (
    BestFitPacker,
    DocumentChunk,
    assemble_sequences,
    pack_documents,
)
from tallywick.llm.tokenizing import TextEncoder
from tests.helpers import group_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    query_corpus_tables,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*"  \naéя7.\x85\u00a0", "the", "'s", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=16
).map("".join)


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_token_ids(texts, name=queries.TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def check_contiguous_and_get_lengths(chunks):
    """Assert that the chunks in each sequence are contiguous and return the sequence lengths."""
    lengths = []
    for sequence in group_rows(chunks, "sequence_id", order="offset").values():
        *offsets, length = np.cumsum([0] + [chunk.length for chunk in sequence])
        assert [chunk.offset for chunk in sequence] == offsets
        lengths.append(length)
    return np.array(lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoder_fast_path_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.takes_shortcuts == (name == queries.TOKENIZER_NAME)

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(TEXT_STRATEGY, max_size=8))
    def assert_token_ids_match(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


def test_packer_uses_best_fit_and_evicts_fullest_bin():
    packer = BestFitPacker(capacity=10, limit=2)
    closed_bins = list(
        packer.pack(DocumentChunk(0, 0, n, n, b"") for n in (5, 7, 2, 6, 10, 4, 1))
    )

    def get_chunk_lengths(bins):
        return [[chunk.length for chunk in bin_.pieces] for bin_ in bins]

    assert (get_chunk_lengths(closed_bins), get_chunk_lengths(packer.open)) == (
        [[7, 2], [10], [6, 4]],
        [[5, 1]],
    )


def test_packing_round_trips_all_token_ids(spark, monkeypatch):
    monkeypatch.setattr(packing, "WINDOWS_PER_MERGE", 16)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 9000),
        " a" * 63,
        *(generate_prose(n, n % 37) for n in range(400)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, texts[20])]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows, partitions=7))
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(), end_id=1, sequence_length=64, open_windows=8
    )
    chunks = packed_df.collect()
    sequence_rows = assemble_sequences(
        packed_df, pad_id=99_999, sequence_length=64
    ).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    actual = Counter(
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            *sequences[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks
    )
    assert actual == Counter(
        (doc_id, start, len(ids) + 1, *[*ids, 1][start : start + 64])
        for (doc_id, _), ids in zip(
            rows, compute_reference_token_ids(text for _, text in rows)
        )
        for start in range(0, len(ids) + 1, 64)
    )
    assert check_contiguous_and_get_lengths(chunks).max() == 64
    for row in sequence_rows:
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert sequences[row.sequence_id][row.n_tokens :] == [99_999] * padding


def test_partial_sequences_are_merged_across_partitions(spark):
    docs_df = create_documents_df(spark, [(n, " a") for n in range(8)], partitions=8)
    (sequence,) = assemble_sequences(
        pack_documents(docs_df, get_tokenizer_path(), 1), pad_id=0
    ).collect()
    assert sequence.offsets == list(range(0, 16, 2)) and len(sequence.ids) == 16 * 4


def test_sample_corpus_packs_with_low_padding_overhead(spark, sample_dir):
    texts = dict(
        query_corpus_tables(sample_dir, "SELECT doc_id, text FROM documents")[1]
    )
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    chunks_by_doc = group_rows(chunks, "doc_id", order="start")
    for doc_id, ids in zip(texts, compute_reference_token_ids(texts.values())):
        expected_ids = np.array([*ids, 1], "<u4")
        position = 0
        for chunk in chunks_by_doc[doc_id]:
            checksum = zlib.crc32(
                expected_ids[position : position + chunk.length].tobytes()
            )
            assert (chunk.start, chunk.ids_crc32, chunk.doc_tokens) == (
                position,
                checksum,
                len(expected_ids),
            )
            position += chunk.length
        assert position == len(expected_ids)
    lengths = check_contiguous_and_get_lengths(chunks)
    assert lengths.max() <= 2048 and lengths.mean() > 0.98 * 2048


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), get_tokenizer_path(), end_id=1
        ).collect()
        == []
    )
