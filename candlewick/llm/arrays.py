"""NumPy and Arrow utilities for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixer, in which every input bit affects every output bit."""
    mixed = values + GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Expand segment lengths into the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit hashes.

    Sorting values is several times faster than sorting indices, so the indices are packed into the low bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    presorted = hashes[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > stops[:-1]
    return starts[is_span_start], stops[np.roll(is_span_start, -1)]


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below ``target_weight``."""
    starts, _ = find_runs(counts_to_offsets(weights)[:-1] // target_weight)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` bytes. Texts are never split, so a long text produces a larger slice."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``target_bytes`` bytes of ``text``, preserving row order."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["text"], target_bytes)
        )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and their offsets. Nulls are treated as empty strings."""
    _, offsets, data = (
        binary_array := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset, including the end offset, as a zero-padded little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark transfers much faster than rows or arrays."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack a column produced by ``pack_binary`` into a flat array of ``dtype``."""
    return np.concatenate([to_byte_buffer(chunk)[0] for chunk in column.chunks]).view(
        dtype
    )
