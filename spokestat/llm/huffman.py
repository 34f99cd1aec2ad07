"""Canonical, length-limited Huffman coding of token ids with NumPy.

Ids are coded in independent blocks that start on a 32-bit word; the word
offset of each block is its checkpoint, so a reader can start at any block, and
all blocks of a payload are decoded side by side.
"""

from __future__ import annotations

import numpy as np

#: Ids per block.
BLOCK = 1024
#: Ids coded at once, which bounds the memory of coding a very long document.
SLICE = BLOCK * 1024


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """Optimal code length of each symbol when no code may exceed ``limit`` bits.

    ``counts`` are the symbols' positive frequencies. The limit is raised when
    it leaves fewer codes than symbols. Package-merge: each level pairs up the
    cheapest entries of the level before and merges them with the symbols.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    limit = max(limit, int(np.ceil(np.log2(n))))
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    merged, is_symbol = weights, [np.ones(n, bool)]
    for _ in range(limit - 1):
        even = len(merged) // 2 * 2
        entries = np.concatenate([weights, merged[0:even:2] + merged[1:even:2]])
        rank = np.argsort(entries, kind="stable")
        merged = entries[rank]
        is_symbol.append(rank < n)
    lengths = np.zeros(n, np.uint8)
    taken = 2 * n - 2
    for level in reversed(is_symbol):
        symbols = int(level[:taken].sum())
        lengths[:symbols] += 1
        taken = 2 * (taken - symbols)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes: within a length, codes rise with the symbol."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        symbols, lengths = np.asarray(symbols, np.int64)[order], np.asarray(lengths, np.int64)[order]
        self.longest = int(lengths.max(initial=1))
        spans = np.left_shift(1, self.longest - lengths)  # table entries that begin with each code
        first = np.cumsum(spans) - spans
        self._length = np.zeros(int(symbols.max(initial=0)) + 1, np.int64)
        self._code = np.zeros(len(self._length), np.uint64)
        self._length[symbols] = lengths
        self._code[symbols] = (first >> (self.longest - lengths)).astype(np.uint64)
        self._symbol_at = np.zeros(1 << self.longest, np.uint32)
        self._length_at = np.ones(1 << self.longest, np.int64)
        self._symbol_at[: spans.sum()] = np.repeat(symbols, spans)
        self._length_at[: spans.sum()] = np.repeat(lengths, spans)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The 32-bit words of all blocks, and the word at which each block starts."""
        words, starts, base = [], [], 0
        for at in range(0, len(ids), SLICE):
            part, offsets = self._encode_slice(ids[at : at + SLICE])
            words.append(part)
            starts.append(offsets + base)
            base += len(part)
        return np.concatenate(words or [np.zeros(0, np.uint32)]), np.concatenate(starts or [np.zeros(0, np.int64)])

    def _encode_slice(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._length[ids]
        ends = np.cumsum(lengths)
        firsts = np.arange(0, len(ids), BLOCK)
        bits_before = ends[firsts] - lengths[firsts]
        block_words = (np.diff(np.append(bits_before, ends[-1])) + 31) // 32
        starts = np.cumsum(block_words) - block_words
        shift = np.repeat(starts * 32 - bits_before, BLOCK)[: len(ids)]
        at = ends - lengths + shift
        # Each code as it lies in two neighbouring words; the bits of different codes never overlap, so sums join them.
        spread = self._code[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
        word, size = at >> 5, int(block_words.sum()) + 1
        high = np.bincount(word, weights=(spread >> np.uint64(32)).astype(np.float64), minlength=size)
        low = np.bincount(word + 1, weights=(spread & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=size)
        return (high + low[:size])[:-1].astype(np.uint32), starts

    def decode(self, words: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a payload, all its blocks a step at a time."""
        out = np.empty(count, np.uint32)
        padded = np.append(words, np.zeros(2, words.dtype)).astype(np.uint64)
        pairs = padded[:-1] << np.uint64(32) | padded[1:]
        mask = np.uint64((1 << self.longest) - 1)
        for first in range(0, len(starts), SLICE // BLOCK):
            at = np.asarray(starts[first : first + SLICE // BLOCK], np.int64) * 32
            lanes = np.zeros((len(at), BLOCK), np.uint32)
            for step in range(min(BLOCK, count - first * BLOCK)):
                window = (pairs[at >> 5] >> (64 - self.longest - (at & 31)).astype(np.uint64)) & mask
                lanes[:, step] = self._symbol_at[window]
                at += self._length_at[window]
                np.minimum(at, len(words) * 32, out=at)  # a short last block runs on past its end
            done = lanes.reshape(-1)[: count - first * BLOCK]
            out[first * BLOCK : first * BLOCK + len(done)] = done
        return out
