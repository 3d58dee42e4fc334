"""NumPy routines to build the suffix and LCP arrays of a shard and merge sorted runs across shards."""

from __future__ import annotations

import numpy as np

from candlewick.llm.arrays import sliding_uint64, run_start_mask
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A rank, a secondary key with twice that range and a position pack into one 64-bit integer, which sorts fastest.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1
_INITIAL_DEPTH = 5
_LANE = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``data`` is limited to ``MAX_BYTES``.

    Uses prefix doubling from Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes with the same first
    ``depth`` bytes form a group, ranked by its position in the array. Each round sorts only the groups that
    still have ties, by the rank of the suffix ``depth`` bytes later, which doubles the depth.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    unsorted = np.arange(size, dtype=np.int32)
    keys = sliding_uint64(data)[
        :size
    ].byteswap() >> 64 - 8 * _INITIAL_DEPTH << _BITS | unsorted.astype(np.uint64)
    depth = _INITIAL_DEPTH
    while len(unsorted):
        keys.sort()
        suffixes = (keys & MAX_BYTES).astype(np.int32)
        is_group_start = run_start_mask(keys >> _BITS)
        group_ranks = np.maximum.accumulate(unsorted * is_group_start)
        suffix_array[unsorted], ranks[suffixes] = suffixes, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        group_ranks = group_ranks[tied]
        # Suffixes no longer than the current depth sort before the rest of their group, shortest first.
        next_pos = suffixes + depth
        second_keys = np.where(
            next_pos < size,
            min(depth, size) + ranks.take(next_pos, mode="clip"),
            size - 1 - suffixes,
        )
        keys = (
            group_ranks.astype(np.uint64) << _BITS + 1 | second_keys.astype(np.uint64)
        ) << _BITS | suffixes.astype(np.uint64)
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``max_length``.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP drops by at most one byte from one suffix
    to the next, so the comparison resumes from there. The text is split into lanes processed in lockstep.
    """
    size, windows = len(data), sliding_uint64(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int32)
    lane_lcp = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        positions = np.arange(step, size, _LANE)
        pred_positions = predecessors[step::_LANE].astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(positions, pred_positions), max_length)
        lane_lcp = (lane_lcp[: len(positions)] - 1).clip(0, max_lcp)
        active = np.flatnonzero(lane_lcp < max_lcp)
        while len(active):
            matched = lane_lcp[active]
            diff_bits = (
                windows[positions[active] + matched]
                ^ windows[pred_positions[active] + matched]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lane_lcp[active] = matched = np.minimum(
                matched + equal_bytes, max_lcp[active]
            )
            active = active[(equal_bytes == 8) & (matched < max_lcp[active])]
        lcp[step::_LANE] = lane_lcp
    return lcp[suffix_array]


def merge_sorted_runs(strings: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the row indices that sort a byte matrix made of sorted runs, numbered consecutively from 0.

    Runs are merged pairwise, bottom-up. A row's merged position is its position in its own run plus its rank in
    the other run, found by binary search. Prefixing each row with its pair id lets one search cover all pairs.
    """
    order = np.arange(len(strings))
    prefixed = np.empty((len(strings), 4 + strings.shape[1]), np.uint8)
    while len(order) and run_ids[-1]:
        is_right, run_ids = run_ids % 2 == 1, run_ids // 2
        prefixed[:, :4], prefixed[:, 4:] = (
            run_ids.astype(">u4")[:, None].view(np.uint8),
            strings[order],
        )
        keys = prefixed.view(f"S{prefixed.shape[1]}").ravel()
        ranks = np.searchsorted(keys[~is_right], keys[is_right], side="right")
        from_right = np.zeros(len(order), bool)
        from_right[ranks + np.arange(len(ranks))] = True
        order[from_right], order[~from_right] = order[is_right], order[~is_right]
    return order
