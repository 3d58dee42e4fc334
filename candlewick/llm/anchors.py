"""Content-defined chunking, used to co-partition equal substrings without enumerating them all.

A *window* is a substring of ``length`` bytes. Its *anchor* is the substring of about a third of that length whose
first eight bytes have the minimum hash (winnowing: Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal
anchors, and consecutive windows usually share one. A *segment* is the text spanned by the windows that share an anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candlewick.llm.arrays import (
    GOLDEN,
    to_byte_buffer,
    sliding_uint64,
    run_start_mask,
    mix64,
)
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WINDOW_LENGTH = 8
# Sliding minima are computed in chunks small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class AnchoredSegments(NamedTuple):
    """Segment ``i`` has ``counts[i]`` windows from byte ``starts[i]`` of text ``rows[i]``, and anchor hash ``keys[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray


def anchor_length(length: int) -> int:
    """Return the anchor length in bytes for a window of ``length`` bytes."""
    return 8 * max(length // 24, 1)


def split_by_anchor(texts: pa.Array, length: int) -> AnchoredSegments:
    """Split texts into segments, in order. Every window within a text belongs to exactly one segment."""
    data, offsets = to_byte_buffer(texts)
    byte_ngrams = sliding_uint64(data)
    n_windows = max(len(data) - length + 1, 0)
    n_candidates = length - anchor_length(length) + 1
    anchors = np.empty(n_windows, np.uint32)
    for start in range(0, n_windows, _CHUNK_SIZE):
        stop = min(start + _CHUNK_SIZE, n_windows) + n_candidates - 1
        indexed_hashes = byte_ngrams[start:stop] * GOLDEN >> 32 << 32 | np.arange(
            start, stop, dtype=np.uint64
        )
        anchors[start : start + _CHUNK_SIZE] = _sliding_window_min(
            indexed_hashes, n_candidates
        )

    # Windows that cross a text boundary are split into separate segments, which are then dropped.
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[np.concatenate([offsets, ends]).clip(max=n_windows)] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    valid_indices = np.flatnonzero(boundaries[:-1] < ends[rows])
    rows = rows[valid_indices]
    starts = boundaries[valid_indices]
    keys = np.zeros(len(starts), np.uint64)
    for byte_offset in range(0, anchor_length(length), 8):
        keys = mix64(keys ^ byte_ngrams[anchors[starts] + byte_offset])
    return AnchoredSegments(
        rows, starts - offsets[rows], boundaries[valid_indices + 1] - starts, keys
    )


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
