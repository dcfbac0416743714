"""Batch tokenization that produces exactly the token ids defined by a ``tokenizers`` file.

Two optimizations make a plain byte-level BPE several times faster without changing its output.
It never merges across a space that follows a visible character, so texts are split there and each
distinct word is encoded once. Simple words are encoded with ``tiktoken``, which applies the same
merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tallywick.llm.word_hashes import iter_byte_slices

ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization regex, and the bytes that its vocabulary maps to themselves.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Words matching this pattern still encode independently when concatenated. They are limited to
# long-established Unicode characters, which all regex engines classify the same way.
_SIMPLE_WORD_PATTERN = r"^ [\x00-\x{52F}]*[!-~\x{C0}-\x{52F}]$"
_MAX_SIMPLE_WORD_BYTES = 256
_SLICE_BYTES = 2 << 20
_ID_LIST_TYPE = pa.large_list(pa.uint32())


class TextEncoder:
    """Encode texts to token ids without adding the tokenizer template's special tokens.

    ``takes_shortcuts`` is true if the tokenizer supports the byte-level BPE fast path.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ranks = _extract_merge_ranks(json.loads(tokenizer_json), self._tokenizer)
        self.takes_shortcuts = ranks is not None
        if self.takes_shortcuts:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. A null text yields an empty array."""
        for data, text_offsets in iter_byte_slices(texts, _SLICE_BYTES):
            is_boundary = (
                _find_word_boundaries(data)
                if self.takes_shortcuts
                else np.zeros(len(data) + 1, bool)
            )
            is_boundary[text_offsets] = True
            segment_offsets = np.flatnonzero(is_boundary)
            segments = pa.LargeStringArray.from_buffers(
                len(segment_offsets) - 1,
                pa.py_buffer(segment_offsets),
                pa.py_buffer(data),
            )
            encoded = (
                self._encode_words if self.takes_shortcuts else self._encode_each
            )(segments)
            token_ids = encoded.values.to_numpy()
            token_offsets = encoded.offsets.to_numpy()
            for start, end in pairwise(
                token_offsets[np.searchsorted(segment_offsets, text_offsets)]
            ):
                yield token_ids[start:end]

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.tolist()
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        is_short = pc.less_equal(
            pc.binary_length(distinct_words), _MAX_SIMPLE_WORD_BYTES
        )
        is_simple = pc.and_(
            is_short, pc.match_substring_regex(distinct_words, _SIMPLE_WORD_PATTERN)
        )
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_simple = pc.and_not(
                is_simple, pc.match_substring(distinct_words, token.content)
            )
        fallback_ids = self._encode_each(distinct_words.filter(pc.invert(is_simple)))
        encoded = pa.concat_arrays(
            [fallback_ids, self._encode_together(distinct_words.filter(is_simple))]
        )
        positions = pc.rank(is_simple, tiebreaker="first").to_numpy() - 1
        return encoded.take(positions[dict_encoded.indices.to_numpy()])

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode simple words as one concatenated text, then split the ids by token byte length."""
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for data, word_offsets in iter_byte_slices(words):
            token_ids = self._merger.encode_to_numpy(
                data.tobytes().decode(), disallowed_special=()
            )
            token_offsets = np.searchsorted(
                np.cumsum(self._token_bytes[token_ids]), word_offsets, side="right"
            )
            chunks.append(pa.LargeListArray.from_arrays(token_offsets, token_ids))
        return pa.concat_arrays(chunks)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that follow visible ASCII or a two-byte character from U+00C0 up."""
    prev_byte, lead_byte = data[1:-1], data[:-2]
    follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (data[2:] == 0x20) & follows_visible
    return is_boundary


def _extract_merge_ranks(config: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return ``None`` if this is not a plain byte-level BPE.

    Merging by id is equivalent to applying the merge list if the ids follow that list's order and
    each token's bytes merge back into that token. Both conditions are checked.
    """
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        return None
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    tokenize = tokenizer.model.tokenize
    if (
        model.get("ignore_merges")
        or not char_to_byte.keys() <= vocab.keys()
        or any(
            vocab[token] >= vocab[next_token]
            for token, next_token in pairwise(merged_tokens)
        )
        or any(len(tokenize(token)) != 1 for token in merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
