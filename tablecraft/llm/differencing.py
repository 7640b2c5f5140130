"""Karmarkar-Karp multiway differencing of bounded item lists."""

from __future__ import annotations

import heapq
from bisect import insort
from itertools import count


def balance(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Spread items over `windows` windows so that their totals come close to each other.

    Each item starts as a partition of its own, with one filled window.  Again and
    again the two partitions with the largest imbalance are merged, the fullest
    windows of one onto the emptiest of the other.  Windows that are still empty
    are not stored.  Returns (total, item numbers) of the filled windows.
    """
    order = count()
    heap = [(-size, next(order), [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(left) < len(right):
            left, right = right, left
        # both ascend; right's fullest windows go onto left's emptiest ones, or into unused windows
        free = windows - len(left)
        stay = right[len(right) - free :] if 0 < free < len(right) else right if free >= len(right) else []
        onto = right[: len(right) - len(stay)]
        joined = [(a[0] + b[0], a[1] + b[1]) for a, b in zip(left, reversed(onto), strict=False)]
        rest = left[len(onto) :]
        if len(joined) + len(stay) <= 8:
            for window in joined + stay:
                insort(rest, window)
            merged = rest
        else:
            merged = sorted(rest + joined + stay)
        low = merged[0][0] if len(merged) == windows else 0
        heapq.heappush(heap, (low - merged[-1][0], next(order), merged))
    return heap[0][2] if heap else []


def fill(sizes: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Near-equal windows of at most `capacity`, using as few as differencing allows.

    The number of windows starts at the least possible one and rises, by one
    in 400, whenever a window is too full.  No item may exceed the
    capacity.
    """
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        filled = balance(sizes, windows)
        if not filled or filled[-1][0] <= capacity:
            return filled
        windows += max(1, windows // 400)
