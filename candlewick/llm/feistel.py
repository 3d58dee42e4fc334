"""A keyed permutation of ``range(size)`` that any task can evaluate at any index without a lookup table.

A Feistel network permutes the smallest domain with an even bit width that covers the range. Out-of-range outputs
are fed back through the network until they are in range, which takes fewer than four passes on average
(cycle-walking: Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). This is intended for shuffling
and is not cryptographically secure.
"""

from __future__ import annotations

import numpy as np

from candlewick.llm.arrays import mix64
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_ROUNDS = 8


def permute(
    values: np.ndarray, size: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply the permutation defined by ``key`` to ``values``, or its inverse if ``inverse`` is set."""
    if len(values) and not 0 <= values.min() <= values.max() < size:
        raise ValueError(f"values must lie in range({size})")
    half_bits = ((size - 1).bit_length() + 1) // 2
    round_keys = mix64(
        mix64(np.array([key % (1 << 64)], np.uint64))
        + np.arange(_ROUNDS, dtype=np.uint64)
    )
    permuted = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & (1 << half_bits) - 1
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ mix64(right ^ round_key) & (1 << half_bits) - 1
        permuted[pending] = right << half_bits | left
        pending = pending[permuted[pending] >= size]
    return permuted.view(np.int64)
