"""Sorting suffixes by comparing hashes of their prefixes.

Prefix sums of a polynomial give the hash of any stretch of bytes at once, so a
binary search finds how far two suffixes agree in a logarithmic number of
steps. A merge sort uses that comparison for many pairs side by side, and the
common extensions it reports are verified on the bytes themselves.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class PrefixHashes:
    """Hashes of all stretches of a byte string."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers(_INVERSE, len(data) + 1)

    def of(self, at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[at + size] - self.sums[at]) * self.back[at]


class Suffixes:
    """Stretches of a byte string, each with a group; they sort by group, then by their bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, groups: np.ndarray):
        self.data, self.starts, self.sizes, self.groups = data, starts, sizes, groups
        self.hashes = PrefixHashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many leading bytes the suffixes ``a`` and ``b`` share, by binary search."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self.sizes[a], self.sizes[b])
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self.hashes.of(self.starts[a], middle) == self.hashes.of(self.starts[b], middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _below(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        below = self.groups[a] < self.groups[b]
        # Only suffixes of one group need a look at their bytes.
        own = np.flatnonzero(self.groups[a] == self.groups[b])
        a, b, or_equal = a[own], b[own], or_equal[own]
        shared = self.common(a, b)
        a_more, b_more = shared < self.sizes[a], shared < self.sizes[b]
        last = len(self.data) - 1
        next_a = np.where(a_more, self.data[np.minimum(self.starts[a] + shared, last)].astype(np.int64), -1)
        next_b = np.where(b_more, self.data[np.minimum(self.starts[b] + shared, last)].astype(np.int64), -1)
        below[own] = (next_a < next_b) | (or_equal & (next_a == next_b))
        return below

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """The order of the suffixes, and how many bytes each shares with the one before (-1: another group)."""
        n = len(self.starts)
        order = np.arange(n)
        width = 1
        while width < n:
            # Each suffix finds its rank in the neighbouring run; equal ones keep their order.
            place = np.arange(n)
            run = place // width
            right = run % 2 == 1
            other = np.minimum(np.where(right, run - 1, run + 1) * width, n)
            low, high = other.copy(), np.minimum(other + width, n)
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) >> 1
                below = self._below(order[middle], order[open_], right[open_])
                low[open_] = np.where(below, middle + 1, low[open_])
                high[open_] = np.where(below, high[open_], middle)
            target = place + low - other - np.where(right, width, 0)
            merged = np.empty_like(order)
            merged[target] = order
            order, width = merged, width * 2
        shared = np.full(n, -1)
        if n > 1:
            shared[1:] = np.where(self.groups[order[1:]] == self.groups[order[:-1]], self.common(order[1:], order[:-1]), -1)
            if not self._verified(order, shared):
                return self._sort_bytes()
        return order, shared

    def _verified(self, order: np.ndarray, shared: np.ndarray) -> bool:
        """Whether neighbours agree on just the bytes that their hashes say, and ascend."""
        last = len(self.data) - 1
        for step in range(int(shared.max()) + 1):
            at = np.flatnonzero(shared >= step)
            a, b = order[at - 1], order[at]
            inside = (step < self.sizes[a]) & (step < self.sizes[b])
            one, two = self.data[np.minimum(self.starts[a] + step, last)], self.data[np.minimum(self.starts[b] + step, last)]
            within = shared[at] > step
            if (inside & within & (one != two)).any() or (inside & ~within & (one >= two)).any():
                return False
        return True

    def _sort_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The same without hashes, for the rare case that two of them collide."""
        text = [self.data[s : s + n].tobytes() for s, n in zip(self.starts, self.sizes)]
        order = np.array(sorted(range(len(text)), key=lambda i: (self.groups[i], text[i])))
        shared = np.full(len(order), -1)
        for i in range(1, len(order)):
            a, b = order[i - 1], order[i]
            if self.groups[a] == self.groups[b]:
                shared[i] = next((k for k, (x, y) in enumerate(zip(text[a], text[b])) if x != y), min(len(text[a]), len(text[b])))
        return order, shared
