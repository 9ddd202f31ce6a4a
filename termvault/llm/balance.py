"""Karmarkar-Karp multiway differencing: windows of near-equal sums."""

from __future__ import annotations

import heapq

import numpy as np


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Deal ``sizes`` into at most ``windows`` sets of near-equal sums.

    Each size begins as a partial partition with one filled set. The two partitions with the
    largest imbalance are merged again and again, the fullest sets of one with the emptiest of
    the other. Returns the set of each size (any number below the count of sizes) and the
    largest sum. Equal input gives equal output.
    """
    joined = np.arange(len(sizes))
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, a, a_sets = heapq.heappop(heap)
        _, _, b, b_sets = heapq.heappop(heap)
        b, b_sets = b[::-1], b_sets[::-1]
        both = max(0, len(a) + len(b) - windows)  # sets that are filled on both sides
        alone = len(a) - both
        joined[b_sets[:both]] = a_sets[alone:]
        sums = np.concatenate([a[:alone], a[alone:] + b[:both], b[both:]])
        order = np.argsort(-sums, kind="stable")
        sums, sets = sums[order], np.concatenate([a_sets, b_sets[both:]])[order]
        spread = sums[0] - (sums[-1] if len(sums) == windows else 0)
        heapq.heappush(heap, (-int(spread), made, sums, sets))
        made += 1
    while (joined[joined] != joined).any():
        joined = joined[joined]
    return joined, int(heap[0][2][0]) if heap else 0


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, numbered from 0, with no window's sum above ``capacity``.

    Starts with as few windows as could hold all and adds windows while one is too full.
    """
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        sets, fullest = difference(sizes, windows)
        if fullest <= capacity:
            return np.unique(sets, return_inverse=True)[1]
        windows += max(1, windows // 200)
