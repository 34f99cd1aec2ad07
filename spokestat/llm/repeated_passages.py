"""Removal of passages that occurred before, by sorting suffixes around anchors.

A passage counts as repeated if its ``WINDOW`` bytes start earlier too. Of every
window the 32-byte gram with the least hash is its anchor; equal windows have
equal anchors, so only windows whose anchor occurs twice need a look. Windows in
a row with the same anchor form one stretch of text. Stretches are first compared by
a digest of 128 bits, so that only hashes and positions travel. Where an anchor has several
different surroundings, one copy of each is fetched and they are sorted by what follows
the anchor and by what precedes it. Common extensions to both sides then tell which windows
are equal, and which of them comes first. Surroundings of a very common anchor are
too many for one task; they are dealt out window by window before they are sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestat.llm.suffixes import PrefixHashes, Suffixes
from spokestat.llm.worker_cache import forget

#: Bytes of a repeated passage, and of the anchor within it.
WINDOW, ANCHOR = 100, 32
#: Windows of a text that are looked at together; their number must fit 22 bits.
SLICE = 1 << 21
#: Different surroundings of an anchor that are sorted together at most; with more, each window is a stretch of its own.
MANY = 5000
#: Marks a packed run whose anchor is known to be repeated, and later one whose anchor has many surroundings.
MARKED = 1 << 62
#: Documents whose stretches travel in one batch.
BATCH = 200
#: Documents whose remaining bytes travel in one batch.
STRIPPED = 1000


def anchored_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of a text's windows with the same anchor: its hash, its place, the first window's start, and their number."""
    parts = [_runs(text[at : at + SLICE + WINDOW - 1], at) for at in range(0, max(0, len(text) - WINDOW + 1), SLICE)]
    if not parts:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*parts))


def _runs(text: bytes, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    grams = PrefixHashes(data).of(np.arange(len(data) - ANCHOR + 1), ANCHOR)
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    # The place in the low bits makes the leftmost of equal hashes the least.
    least = grams & ~np.uint64((1 << 22) - 1) | np.arange(len(grams), dtype=np.uint64)
    span, wanted = 1, WINDOW - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least & np.uint64((1 << 22) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    return grams[at[starts]].view(np.int64), at[starts] + base, starts + base, np.diff(np.append(starts, len(at)))


def first_windows(anchors: np.ndarray, texts: list[bytes], before: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the stretches occur in no stretch that comes earlier, and where each stretch begins in that list.

    The list has one more False after each stretch. ``before`` is the anchor's place in a stretch; ``order`` ranks the stretches.
    """
    sizes = np.array([len(t) for t in texts])
    bounds = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    classes = []
    for side, starts, lengths in (
        (data, bounds + before, sizes - before),  # with the anchor, whose hashes alone prove nothing
        (np.frombuffer(b"".join(t[::-1] for t in texts), np.uint8), bounds + sizes - before, before),
    ):
        classes.append(Suffixes(side, starts, lengths, anchors).sort())
    room = sizes - WINDOW + 2
    begin = np.cumsum(room) - room
    new = np.zeros(room.sum(), bool)
    reach = WINDOW - ANCHOR
    for left in range(reach + 1):  # bytes of the window before the anchor
        own = np.flatnonzero((before >= left) & (sizes - before - ANCHOR >= reach - left))
        if not len(own):
            continue
        same = []
        for (rank, shared), depth in zip(classes, (WINDOW - left, left)):
            number = np.empty(len(rank), np.int64)
            number[rank] = np.cumsum(shared < depth)
            same.append(number[own])
        key = same[0] * (len(texts) + 1) + same[1]
        by = np.lexsort((order[own], key))
        first = own[by[np.flatnonzero(np.diff(key[by], prepend=-1))]]
        new[begin[first] + before[first] - left] = True
    return new, begin


def _intervals(flags: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2)


def _unpacked(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of packed runs: start, place of the anchor after it, and number of windows."""
    run = run & ~MARKED
    return run >> 14, run >> 7 & 127, run & 127


def _hashes(text: bytes, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the grams of ``size`` bytes, a multiple of four, at some places of a text."""
    grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), size)[at]
    out = np.full(len(at), size, np.uint64)
    for word in np.ascontiguousarray(grams).view(np.uint32).T:
        out = (out ^ word) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text, under keys that two of them share if their anchor occurs in several batches.

    Within a batch, one run of each anchor speaks for all. The others are marked as
    repeated and get keys of their own, so a common anchor doesn't fill one task.
    Rows arrive sorted, so a task that runs again gives the same keys.
    """
    forget()
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            first = zip(*(part.column(i).to_pylist() for i in (0, 2, 3)))
            runs = [anchored_runs(t if key is not None and copy == 1 else b"") for key, t, copy in first]
            owner = pa.array(np.repeat(np.arange(len(runs)), [len(r[0]) for r in runs]))
            ids, marks = (part.column(i).take(owner) for i in (0, 1))
            anchor, place, start, n = (np.concatenate([r[i] for r in runs]) for i in range(4))
            _, speaker, group, times = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
            others = np.ones(len(anchor), bool)
            others[speaker] = False
            anchor[others] ^= (np.flatnonzero(others).astype(np.uint64) + np.uint64(1)).view(np.int64) * 0x1E3779B97F4A7C15
            # A run's start, its anchor's place after that and its number of windows travel as one number; the last two are below 128.
            run = start << 14 | (place - start) << 7 | n | np.where(times[group] > 1, MARKED, 0)
            # 48 bits of a key will do, since later steps sort out false finds; zeros side by side pack well.
            yield pa.RecordBatch.from_arrays([ids, marks, pa.array(run), pa.array(anchor & ~0xFFFF)], ["id", "mark", "run", "key"])


def _cut(batches: Iterable[pa.RecordBatch], digest: bool) -> Iterator[pa.RecordBatch]:
    """The stretches of text behind packed runs, or digests of them, each with a hash of its anchor.

    Marked runs are cut into their windows, which have a hash of all their bytes instead.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            part, out = batch.slice(at, BATCH), []
            for i in range(part.num_rows):
                if not part.column(4)[i].is_valid or part.column(3)[i].as_py() > 1:
                    continue
                key, mark, text = (part.column(k)[i].as_py() for k in range(3))
                run = part.column(4)[i].values.to_numpy()
                often = run >= MARKED
                start, before, n = _unpacked(run)
                anchor = _hashes(text, (start + before)[~often], ANCHOR)
                if often.any():
                    step = np.concatenate([np.arange(k) for k in n[often]])
                    single, place = np.repeat(start[often], n[often]) + step, np.repeat(before[often], n[often]) - step
                    anchor = np.concatenate([anchor, _hashes(text, single, WINDOW)])
                    start, before = np.concatenate([start[~often], single]), np.concatenate([before[~often], place])
                    n = np.concatenate([n[~often], np.ones(len(single), np.int64)])
                pieces = [text[a : a + k + WINDOW - 1] for a, k in zip(start.tolist(), n.tolist())]
                if digest:
                    pieces = [blake2b(t, digest_size=16, salt=b"%d" % b).digest() for t, b in zip(pieces, before.tolist())]
                out.append((np.full(len(n), key), np.full(len(n), mark), anchor, start << 14 | before << 7 | n, pieces))
            if out:
                columns = [pa.array(np.concatenate(c)) for c in list(zip(*out))[:4]]
                pieces = pa.array([t for own in out for t in own[4]], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, pieces], ["id", "mark", "anchor", "run", "stretch"])


def _sort(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows that occur in no earlier stretch, as packed runs. Rows arrive in the order of their anchors."""

    def found(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["anchor", "id", "mark", "run"], ignore_index=True)
        new, begin = first_windows(own["anchor"].to_numpy(), own["stretch"].to_list(), own["before"].to_numpy(), np.arange(len(own)))
        spans = _intervals(new)
        owner = np.searchsorted(begin, spans[:, 0], side="right") - 1
        start = (own["run"].to_numpy() >> 14)[owner] + spans[:, 0] - begin[owner]
        run = start << 14 | spans[:, 1] - spans[:, 0]
        return pd.DataFrame({"id": own["id"].to_numpy()[owner], "mark": own["mark"].to_numpy()[owner], "run": run})

    rest = None
    for batch in batches:
        own = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        anchors = own["anchor"].to_numpy()
        done = int(np.searchsorted(anchors, anchors[-1])) if len(own) else 0
        if done:
            yield found(own[:done])
        rest = own[done:]
    if rest is not None and len(rest):
        yield found(rest)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = (), whole_characters: bool = False
) -> DataFrame:
    """Every document without the passages that occurred before.

    Each byte goes that lies in a 100-byte string which also starts earlier: in a
    document with a smaller id, or further up in its own. Strings are compared in
    the original texts, as UTF-8, and never span documents. Returns the id (a
    long), ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept`` (the remaining bytes), one row per input row. A null text counts as
    empty, texts under 100 bytes stay whole, and so do rows without an id. Rows
    that share an id are documents of their own, in the order of a hash of their
    texts; of equal ones the first counts as the earlier. The columns ``keep`` are returned
    as they are, other ones are ignored. With ``whole_characters``, ``kept`` has no parts of
    characters left at a cut, so it can be cast to text.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    others = F.struct(F.lit(0).alias("none"), *keep).alias("others")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), others).withColumn("mark", F.xxhash64("text"))
    # Id and mark name a text; only its first copy needs a look, as the others have nothing new.
    # All steps below read the texts from this one shuffle.
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("id", "mark").orderBy("others")))

    runs = rows.select("id", "mark", "text", "copy").mapInArrow(_find, "id long, mark long, run long, key long")
    repeated = runs.withColumn("times", F.count("*").over(Window.partitionBy("key"))).where((F.col("times") > 1) | (F.col("run") >= MARKED))
    doubtful = repeated.groupBy("id", "mark").agg(F.collect_list(F.col("run").bitwiseAND(F.lit(~MARKED))).alias("runs"))

    # Left joins without filters leave the texts' side as it is, so its shuffle is used each time.
    texts = rows.join(doubtful, ["id", "mark"], "left")
    cut = "id long, mark long, anchor long, run long, stretch binary"
    digests = texts.select("id", "mark", "text", "copy", "runs").mapInArrow(partial(_cut, digest=True), cut)
    kinds = digests.groupBy("anchor", "stretch").agg(F.min(F.struct("id", "mark", "run")).alias("first"))
    kinds = kinds.select("first", F.count("*").over(Window.partitionBy("anchor")).alias("kinds")).select("first.*", "kinds")

    # With one kind of surroundings, all windows of its first copy are new; others are compared by their bytes.
    def fetched(kind: Column, run: Column) -> DataFrame:
        wanted = kinds.where(kind).groupBy("id", "mark").agg(F.collect_list(run).alias("runs"))
        both = rows.join(wanted, ["id", "mark"], "left")
        own = both.select("id", "mark", F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), "copy", "runs")
        before = F.shiftright("run", 7).bitwiseAND(F.lit(127)).alias("before")
        return own.mapInArrow(partial(_cut, digest=False), cut).select("anchor", before, "stretch", "id", "mark", "run")

    few = fetched(F.col("kinds").between(2, MANY), F.col("run"))
    # Windows of common anchors recur in many stretches, so they are merged before they meet.
    windows = fetched(F.col("kinds") > MANY, F.col("run").bitwiseOR(F.lit(MARKED)))
    windows = windows.groupBy("anchor", "before", "stretch").agg(F.min(F.struct("id", "mark", "run")).alias("first"))
    dealt = few.unionByName(windows.select("anchor", "before", "stretch", "first.*")).repartition("anchor").sortWithinPartitions("anchor")
    firsts = kinds.where("kinds = 1").select("id", "mark", "run").unionByName(dealt.mapInPandas(_sort, "id long, mark long, run long"))
    firsts = firsts.groupBy("id", "mark").agg(F.collect_list("run").alias("firsts"))

    def stripped(batch: pa.RecordBatch) -> pa.RecordBatch:
        done = []
        for i in range(batch.num_rows):
            whole, copy, own, new = batch.column(1)[i].as_py(), batch.column(2)[i].as_py(), batch.column(3)[i], batch.column(4)[i]
            if copy > 1 and len(whole) >= WINDOW and batch.column(0)[i].is_valid:
                done.append((len(whole), len(whole), 1, b""))
                continue
            if not own.is_valid:
                done.append((len(whole), 0, 0, whole))
                continue
            again = np.zeros(len(whole) + 1, np.int32)
            start, _, n = _unpacked(own.values.to_numpy())
            np.add.at(again, start, 1)
            np.add.at(again, start + n, -1)
            if new.is_valid:
                start, _, n = _unpacked(new.values.to_numpy())
                np.add.at(again, start, -1)
                np.add.at(again, start + n, 1)
            windows = np.cumsum(again)[:-1] > 0
            edge = np.zeros(len(whole) + 1, np.int32)
            for a, b in _intervals(windows):
                edge[a] += 1
                edge[b + WINDOW - 1] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            kept = np.frombuffer(whole, np.uint8)[~gone].tobytes()
            done.append((len(whole), int(gone.sum()), len(_intervals(gone)), kept))
        if whole_characters:
            done = [(*counts, kept.decode("utf-8", "ignore").encode()) for *counts, kept in done]
        columns = [pa.array(x, t) for x, t in zip(zip(*done), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(5)], ["id", "n_bytes", "n_removed", "n_spans", "kept", "others"])

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STRIPPED):
                yield stripped(batch.slice(at, STRIPPED))
            del batch
        forget()  # the worker may stay idle while others need the memory

    both = texts.join(firsts, ["id", "mark"], "left").select("id", "text", "copy", "runs", "firsts", "others")
    result = both.mapInArrow(strip, f"id long, n_bytes long, n_removed long, n_spans long, kept binary, others {rows.schema['others'].dataType.simpleString()}")
    return result.select(F.col("id").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept", *(F.col("others")[name].alias(name) for name in keep))
