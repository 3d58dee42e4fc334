"""Tokenize text columns with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from candlewick.llm.arrays import (
    to_byte_buffer,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
)
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization regex that the GPT-2 family of vocabularies applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that cannot start a whitespace character. The pattern always splits before a space followed by such a byte.
_NON_SPACE_MASK = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# The regex engine overflows on runs of a million characters, so words longer than this are encoded in parts.
MAX_WORD_BYTES = 1 << 18


class Vocabulary(NamedTuple):
    """A token-to-id mapping. The next unused id is reserved for end-of-text, so no input text can produce it."""

    ids: dict[bytes, int]

    @property
    def end_of_text(self) -> int:
        """The token id appended to each document."""
        return max(self.ids.values()) + 1

    @property
    def dtype(self) -> str:
        """The smallest little-endian dtype that fits every token id."""
        return "<u2" if self.end_of_text < 1 << 16 else "<u4"


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Read a tiktoken rank file. ``directory`` defaults to ``$TOKENIZER_DIR``; executors do not need access to it."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    return Vocabulary(
        {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
    )


class Encoder:
    """Batch encoder that runs BPE only once per distinct word in a batch."""

    def __init__(self, vocabulary: Vocabulary):
        self._end = vocabulary.end_of_text
        self._dtype = vocabulary.dtype
        self._bpe = tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ids,
            special_tokens={},
        )
        self._token_bytes = np.zeros(self._end, np.int32)
        self._token_bytes[list(vocabulary.ids.values())] = list(
            map(len, vocabulary.ids)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of valid UTF-8 ``texts``, with end-of-text after each text, and the text offsets."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = _NON_SPACE_MASK[data[spaces + 1]]
        is_boundary[offsets[1:] - 1] = False
        is_space_boundary = is_boundary.copy()
        is_boundary[offsets] = True
        boundaries = _split_long_words(data, np.flatnonzero(is_boundary))
        words = pack_binary(data, boundaries).cast(pa.string()).dictionary_encode()
        word_ids = words.indices.to_numpy()
        is_joinable = np.zeros(len(words.dictionary), bool)
        is_joinable[word_ids] = is_space_boundary[boundaries[:-1]]
        token_ids, starts, counts = self._encode_words(words.dictionary, is_joinable)
        counts = counts[word_ids]
        token_offsets = counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        return np.insert(
            token_ids[concat_ranges(starts[word_ids], counts)],
            token_offsets[1:],
            self._end,
        ), token_offsets + np.arange(len(token_offsets))

    def _encode_words(
        self, words: pa.Array, is_joinable: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each word's start index and token count.

        Joinable words start at a guaranteed split point, so they are concatenated and encoded in a single call.
        """
        order = np.argsort(~is_joinable, kind="stable")
        data, offsets = to_byte_buffer(words := words.take(order))
        n_joined = int(is_joinable.sum())
        parts = [
            data[: offsets[n_joined]].tobytes().decode(),
            *words[n_joined:].to_pylist(),
        ]
        token_ids = np.concatenate(
            [self._bpe.encode_to_numpy(part, disallowed_special=()) for part in parts]
        )
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[token_ids]), offsets
        )
        starts, counts = np.empty((2, len(words)), np.int64)
        starts[order], counts[order] = token_offsets[:-1], np.diff(token_offsets)
        return token_ids.astype(self._dtype), starts, counts


def _split_long_words(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    long_words = np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES)
    n_splits = (
        boundaries[long_words + 1] - boundaries[long_words] - 1
    ) // MAX_WORD_BYTES
    split_points = np.repeat(
        boundaries[long_words], n_splits
    ) + MAX_WORD_BYTES * concat_ranges(1, n_splits)
    while (is_continuation_byte := data[split_points] & 0xC0 == 0x80).any():
        split_points -= is_continuation_byte
    return np.insert(
        boundaries, np.searchsorted(boundaries, split_points), split_points
    )
