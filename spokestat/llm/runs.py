"""Periodic runs of words: stretches of a text that repeat the same few words over and over.

A suffix automaton holds every stretch of words by where it ends. When its prefix that
ends at a word is accessed, the path from there to the root is recoloured with that
word's place. A colour found on the way tells where a suffix ended last before; if the
suffix is as long as the way back to there, the stretch repeats itself with that period.
The automaton is complete before the first access, so the paths of its link tree are cut
into heavy paths once, and each keeps the colours of its upper part on a stack. An access
then touches few of them: it takes what it covers off the stacks and puts its own colour on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose words are held at once, unless one text has more.
BLOCK = 4 << 20


class WordAutomaton:
    """Suffix automaton of a list of word numbers, with the heavy paths of its link tree."""

    def __init__(self, words: list[int]):
        self.words = words
        self.longest, self.link, self.ends = [0], [-1], []
        self._build()
        self.head = self._heavy_paths()

    def _build(self) -> None:
        longest, link, follow, last = self.longest, self.link, [{}], 0
        for n, word in enumerate(self.words, 1):
            state, at = len(longest), last
            longest.append(n)
            link.append(0)
            follow.append({})
            while at >= 0 and word not in follow[at]:
                follow[at][word] = state
                at = link[at]
            if at >= 0:
                target = follow[at][word]
                if longest[at] + 1 < longest[target]:  # its shorter stretches now end in more places than the longer ones
                    part = len(longest)
                    longest.append(longest[at] + 1)
                    link.append(link[target])
                    follow.append(follow[target].copy())
                    while at >= 0 and follow[at].get(word) == target:
                        follow[at][word] = part
                        at = link[at]
                    link[target] = target = part
                link[state] = target
            self.ends.append(state)
            last = state

    def _heavy_paths(self) -> list[int]:
        """The top state of each state's heavy path."""
        link, order = self.link, np.argsort(self.longest, kind="stable").tolist()[1:]
        below, heaviest = [1] * len(link), [0] * len(link)
        for state in reversed(order):
            below[link[state]] += below[state]
        for state in order:
            if below[state] > below[heaviest[link[state]]] or not heaviest[link[state]]:
                heaviest[link[state]] = state
        head = list(range(len(link)))
        for state in order:
            if link[state] and heaviest[link[state]] == state:
                head[state] = head[link[state]]
        return head

    def runs(self, least: int, times: int) -> list[tuple[int, int, int]]:
        """Start, length and period of each run with ``least`` words and ``times`` periods at least."""
        words, longest, link, head = self.words, self.longest, self.link, self.head
        colours: list[list[tuple[int, int]]] = [[] for _ in link]  # for each path: deepest length and last place, the top of the path last
        found: dict[tuple[int, int], int] = {}
        for place, state in enumerate(self.ends):
            following = words[place + 1] if place + 1 < len(words) else None
            while state:
                stack, depth = colours[head[state]], longest[state]
                while stack:
                    reach, before = stack[-1]
                    shared, period = min(reach, depth), place - before
                    # A run is told at its end: the next word doesn't continue the period.
                    if shared >= (times - 1) * period and shared + period >= least and words[before + 1] != following:
                        found[place, period] = max(shared, found.get((place, period), 0))
                    if reach <= depth:
                        stack.pop()
                    if reach >= depth:
                        break
                stack.append((depth, place))
                state = link[head[state]]
        return sorted((place + 1 - shared - period, shared + period, period) for (place, period), shared in found.items())


def _repeating_parts(words: np.ndarray, text_of: np.ndarray, least: int, times: int) -> list[tuple[int, int]]:
    """Parts that can hold runs: there, every word lies in a window of words that the same text has again nearby.

    A run of length n and period p has n - p words in a row that return p words later,
    and that is ``least * (times - 1) / times`` at least.
    """
    size = max(1, least * (times - 1) // times)
    starts = len(words) - size + 1
    if starts < 2:
        return []
    mixed, width = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    mixed ^= mixed >> np.uint64(29)
    while width < size:  # hashes of windows of twice the width, or of the last ones that fit
        step = min(width, size - width)
        mixed = (mixed[:-step] * np.uint64(0xBF58476D1CE4E5B9)) ^ ((mixed[step:] << np.uint64(7)) | (mixed[step:] >> np.uint64(57)))
        width += step
    keys = mixed + text_of[:starts].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    again = np.flatnonzero(pd.Series(keys).duplicated(keep=False).to_numpy() & (text_of[:starts] == text_of[size - 1 :]))
    if not len(again):
        return []
    order = np.lexsort((again, keys[again]))
    gap = np.full(len(again), len(words))
    gap[order[:-1]] = np.where(np.diff(keys[again][order]) == 0, np.diff(again[order]), len(words))
    apart = np.diff(again) > size  # else the windows touch
    apart |= np.diff(text_of[again]) != 0
    first = np.flatnonzero(np.r_[True, apart])
    begin, end = again[first], again[np.r_[first[1:], len(again)] - 1] + size
    near = np.minimum.reduceat(gap, first) * times <= end - begin
    return list(zip(begin[near].tolist(), end[near].tolist()))


def text_runs(texts: list[bytes], least: int, times: int) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """For each text its number of words, its runs and its words without the repeats in them."""
    split = [text.split() for text in texts]
    counts = np.array([len(words) for words in split])
    starts = np.r_[0, np.cumsum(counts)]
    numbers = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    text_of = np.repeat(np.arange(len(texts)), counts)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for begin, end in _repeating_parts(numbers, text_of, least, times):
        text = text_of[begin]
        runs[text] += [(int(begin - starts[text]) + a, n, p) for a, n, p in WordAutomaton(numbers[begin:end].tolist()).runs(least, times)]
    for words, own in zip(split, runs):
        own.sort(key=lambda run: (run[0], run[2]))
        kept, at = [], 0
        for begin, end in sorted((start + period, start + length) for start, length, period in own):
            kept += words[at:begin]
            at = max(at, end)
        yield len(words), own, b" ".join(kept + words[at:] if own else words)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """The periodic runs of each document, and its text without their repeats.

    A run is a stretch of consecutive words with smallest period p, of ``least`` words and
    ``times`` periods at least, that can't be extended with that period. Words are what
    stands between ASCII white space. Returns ``id_col``; ``n_words``; ``runs``, an array
    of ``start`` (number of the first word, from 0), ``length`` and ``period`` in order of
    start and period; and ``collapsed``, the words joined by single spaces without those
    that follow the first period of a run. There is a row for each row of ``docs``, whatever
    its id; a null text counts as empty, and other columns are ignored.
    """
    schema = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    kept = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)) // BLOCK
            for block in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(sizes)) + 1):
                if len(block):
                    part = batch.slice(block[0], len(block))
                    counts, own, left = zip(*text_runs(part.column(1).to_pylist(), least, times))
                    rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in own]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(rows, kind), pa.array(left, pa.binary()).cast(pa.string())],
                                                     [id_col, "n_words", "runs", "collapsed"])

    return kept.mapInArrow(runs, f"`{id_col}` {kept.schema[0].dataType.simpleString()}, {schema}")
