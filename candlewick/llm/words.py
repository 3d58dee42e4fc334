"""Vectorized word splitting, word hashing and n-gram hashing for Arrow text columns."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candlewick.llm.arrays import (
    GOLDEN,
    to_byte_buffer,
    sliding_uint64,
    counts_to_offsets,
    counts_to_segment_ids,
    pack_binary,
    concat_ranges,
    mix64,
)
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


class Words(NamedTuple):
    """The words of a batch of texts, as byte ranges of ``data``. Text ``i`` has ``counts[i]`` words."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        windows = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        hashes = mix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        if len(long_words := np.flatnonzero(lengths > 8)):
            n_tail_blocks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, n_tail_blocks)
            offsets = 8 * concat_ranges(1, n_tail_blocks)
            tail_blocks = (
                windows[self.starts[word_indices] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                mix64(mix64(tail_blocks) + offsets.view(np.uint64)),
                counts_to_offsets(n_tail_blocks)[:-1],
            )
        return mix64(hashes)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        return pack_binary(self.data, boundaries).take(
            np.arange(0, 2 * len(self.starts), 2)
        )


def split_words(texts: pa.Array, byte_classes: bytes) -> Words:
    """Split texts into words: maximal runs of bytes with the same nonzero class. A null text has no words."""
    data, offsets = to_byte_buffer(texts)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
    starts = boundaries[word_indices]
    return Words(
        data,
        starts,
        boundaries[word_indices + 1],
        np.diff(np.searchsorted(starts, offsets)),
    )


def ngram_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the hash of every n-gram of ``length`` words."""
    n_windows = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:n_windows].copy()
    for offset in range(1, length):
        hashes ^= hashes >> 29
        hashes *= GOLDEN
        hashes += word_hashes[offset : offset + n_windows]
    ngram_counts = np.maximum(word_counts - length + 1, 0)
    return (
        counts_to_segment_ids(ngram_counts),
        hashes[concat_ranges(counts_to_offsets(word_counts)[:-1], ngram_counts)],
    )
