"""The suffix array of a text's words, with common prefixes."""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the order of the passages that start there, and how
    many symbols each of these passages has in common with the next one.

    Passages are ranked by their first 1, 2, 4, ... symbols until all differ.
    Every second ranking is kept to find the common prefixes, so memory stays
    within a few bytes per symbol and ranking.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n), np.zeros(0, dtype=np.int64)
    ranks, width, kept = _ranks(symbols), 1, []
    while True:
        if width.bit_length() % 2:
            kept.append((width, np.append(ranks, np.int32(-1))))
        if ranks.max() == n - 1:
            break
        keys = ranks * np.int64(n + 1)
        keys[:-width] += ranks[width:] + 1
        ranks, width = _ranks(keys), 2 * width
    order = np.empty(n, dtype=np.int64)
    order[ranks] = np.arange(n)

    # Three steps at most of each kept width, from the widest down.
    left, right = order[:-1].copy(), order[1:].copy()
    for width, ranks in reversed(kept):
        for _ in range(3):
            same = ranks[left] == ranks[right]
            if not same.any():
                break
            left[same] += width
            right[same] += width
    return order, left - order[:-1]
