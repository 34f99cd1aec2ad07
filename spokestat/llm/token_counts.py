"""Token counts by byte-pair merging, without producing token ids.

A word starts as a list of symbols. The adjacent pair with the lowest merge
rank is taken from a heap again and again and its two symbols become one, with
a linked list giving each symbol its neighbours. The count is the number of
initial symbols minus the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.llm.vocabulary import Vocabulary
from spokestat.llm.worker_cache import Memo, held_alone


class MergeCounter:
    """Counts the tokens of texts under a byte-pair vocabulary's merge rules."""

    def __init__(self, spec: str):
        self._vocabulary = Vocabulary(spec)
        model = self._vocabulary.model
        self._word_end = model.get("end_of_word_suffix") or ""
        self._ids = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: left symbol and right symbol as one number -> rank of their merge
        self._ranks = {self._ids[a] << 32 | self._ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self._merged = [self._ids[a + b] for a, b in pairs]
        self._words = Memo(self._merge_count)
        self._chunks = Memo(self._count_chunk)

    def count(self, text: bytes) -> int:
        """Number of tokens of a UTF-8 text."""
        if self._vocabulary.drops_space:
            return sum(map(self._chunks.__getitem__, text.split()))
        return self._count_chunk(text)

    def _count_chunk(self, chunk: bytes) -> int:
        pieces = self._vocabulary.pieces(chunk.decode("utf-8"))
        return sum(1 if isinstance(piece, int) else self._words[piece] for piece in pieces)

    def _merge_count(self, word: str) -> int:
        ids, ranks = self._ids, self._ranks
        symbols = [ids[s] for s in (*word[:-1], word[-1:] + self._word_end) if s in ids]
        size = count = len(symbols)
        # A heap entry is a merge's rank, then the position of its left symbol.
        heap = [ranks[pair] << 32 | at for at in range(size - 1) if (pair := symbols[at] << 32 | symbols[at + 1]) in ranks]
        heapify(heap)
        after = [*range(1, size), -1]
        before = list(range(-1, size - 1))
        while heap:
            entry = heappop(heap)
            at = entry & 0xFFFFFFFF
            right = after[at]
            if right < 0 or ranks.get(symbols[at] << 32 | symbols[right]) != entry >> 32:
                continue  # one of the two symbols has changed since
            count -= 1
            merged = symbols[at] = self._merged[entry >> 32]
            follower = after[at] = after[right]
            after[right] = -1
            if follower >= 0:
                before[follower] = at
                if (rank := ranks.get(merged << 32 | symbols[follower])) is not None:
                    heappush(heap, rank << 32 | at)
            leader = before[at]
            if leader >= 0 and (rank := ranks.get(symbols[leader] << 32 | merged)) is not None:
                heappush(heap, rank << 32 | leader)
        return count


@held_alone
def _counter(spec: str) -> MergeCounter:
    """One counter per vocabulary and worker process, shared by its tasks."""
    return MergeCounter(spec)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every document, and whether it has over ``limit`` tokens.

    ``tokenizer_file`` is a byte-pair vocabulary in the ``tokenizers`` JSON
    layout, readable where the job is submitted; it reaches the executors as a
    broadcast of a few megabytes. Returns the id, ``n_bytes``, ``n_tokens`` and
    ``over_limit``, one row per input row. A null text counts as empty: no
    bytes, no tokens. Other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for batch in batches:
            counts = pa.array([counter.count(text) for text in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
