"""SentencePiece encoding by a parallel max-plus scan, and decoding.

In a byte-pair encoding each two neighbouring pieces are what their joint text
alone would be encoded as, and only one sequence of pieces has that property.
So encoding is a best path: a step from piece to piece weighs 0 if the two fit
and minus infinity if not, and the path with weight 0 is the encoding.

Very long documents are cut into chunks anywhere. For each chunk a matrix tells
which pieces reaching across its start lead to which pieces reaching across its
end. The matrices are multiplied in the max-plus sense, which yields the pieces
at all cuts, and then each chunk traces its own part of the path.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from spokestat.llm.worker_cache import Memo, held_alone

SPACE = "▁"
#: Characters of a chunk.
CHUNK = 200_000
#: A piece that reaches across or up to a cut: characters before the cut, after it, and the piece's number.
Crossing = tuple[int, int, int]
START: Crossing = (0, 0, -1)


class Pieces:
    """A byte-pair SentencePiece model. Characters it lacks are numbered -2 - code point."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("a byte-pair model that keeps the text as it is and adds a leading space is needed")
        library = SentencePieceProcessor(model_proto=model)
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(len(spec.pieces))]
        self.text = [p.piece for p in spec.pieces]
        self.number = {p.piece: i for i, p in enumerate(spec.pieces) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) for p in self.number):
            raise ValueError("no piece may reach into the next word")
        self.byte = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if library.is_byte(i)}
        self.unknown = library.unk_id()
        self._bytes = [p.replace(SPACE, " ").encode("utf-8") for p in self.text]
        for value, i in self.byte.items():
            self._bytes[i] = bytes([value])
        self.longest = max(map(len, self.number))
        self._beginnings = {piece[:size] for piece in self.number for size in range(len(piece) + 1)}
        self._endings = Memo(self._ending, limit=200_000)
        self._score = [p.score for p in spec.pieces]
        self._alone = Memo(lambda a: self._merged(self.text[a]) == [self.text[a]])
        self._fit = Memo(self._pair_fits)  # by one number for both pieces, which is found faster than a tuple
        self.words = Memo(self._encode_word, limit=400_000)

    def _merged(self, text: str) -> list[str]:
        """What a short text is encoded as: the best pair merges, the leftmost of equals, until none can."""
        parts = list(text)
        while True:
            ranks = [(-self._score[self.number[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.number]
            if not ranks:
                return parts
            at = min(ranks)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _pair_fits(self, pair: int) -> bool:
        parts = [self.text[i] for i in divmod(pair, len(self.text))]
        return self._merged("".join(parts)) == parts

    def fits(self, a: int, b: int) -> bool:
        """Whether piece ``b`` may follow piece ``a`` (-1: the start of a word)."""
        if b < 0:
            return True
        return self._alone[b] if a < 0 else self._fit[a * len(self.text) + b]

    def _at(self, text: str, at: int) -> Iterator[tuple[int, int]]:
        """Number and length of the pieces that the text has at a position."""
        known = False
        for size in range(1, min(self.longest, len(text) - at) + 1):
            if (piece := self.number.get(text[at : at + size])) is not None:
                known = known or size == 1
                yield piece, size
        if not known:
            yield -2 - ord(text[at]), 1

    def reach(self, text: str, begin: int, stop: int, entries: dict[tuple[int, int], int]) -> list[dict[int, int]]:
        """By end position and piece, the entries (as bits) from which a path of fitting pieces leads there.

        ``entries`` are end position and piece of what lies before. Pieces start
        from ``begin`` and before ``stop``. A space after another character starts a word anew.
        """
        ends: list[dict[int, int]] = [{} for _ in range(len(text) + 1)]
        for (end, piece), bit in entries.items():
            ends[end][piece] = ends[end].get(piece, 0) | bit
        for at in range(begin, stop):
            before = ends[at]
            if not before:
                continue
            if text[at] == SPACE and at and text[at - 1] != SPACE:
                before = {-1: _union(before)}
            for piece, size in self._at(text, at):
                bits = 0
                for last, mask in before.items():
                    if mask & ~bits and self.fits(last, piece):
                        bits |= mask
                if bits:
                    ends[at + size][piece] = ends[at + size].get(piece, 0) | bits
        return ends

    def trace(self, text: str, ends: list[dict[int, int]], begin: int, end: int, piece: int, bit: int) -> list[int]:
        """The pieces from ``begin`` on that lead from an entry to ``piece`` at ``end``."""
        path = []
        while True:
            start = end - (1 if piece < 0 else len(self.text[piece]))
            if piece == -1 or start < begin:
                return path[::-1]
            path.append(piece)
            new_word = text[start] == SPACE and start > 0 and text[start - 1] != SPACE
            end, piece = start, next(p for p, mask in ends[start].items() if mask & bit and (new_word or self.fits(p, piece)))

    def _ending(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """The longest end of a text that a piece begins with, and size and number of the pieces that the text ends with, largest first.

        All of these lie within that end, so it is all that a scan has to remember of the text.
        """
        while text not in self._beginnings:
            text = text[1:]
        return text, [(len(text) - at, self.number[text[at:]]) for at in range(len(text)) if text[at:] in self.number]

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word. One path of fitting pieces leads to each position, so its last piece is all there is to keep."""
        endings, fits, alone, count, last, ending = self._endings, self._fit, self._alone, len(self.text), [-1], ""
        for character in word:
            ending, found = endings[ending + character]
            for size, piece in found:
                if fits[before * count + piece] if (before := last[-size]) >= 0 else alone[piece]:
                    break
            else:
                piece = -2 - ord(character)
            last.append(piece)
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= 1 if last[end] < 0 else len(self.text[last[end]])
        return self.pack(path[::-1])

    def pack(self, path: list[int]) -> bytes:
        """Ids of a path; characters that the model lacks become their bytes."""
        ids: list[int] = []
        for piece in path:
            if piece >= 0:
                ids.append(piece)
            elif self.byte:
                ids += [self.byte[b] for b in chr(-2 - piece).encode("utf-8")]
            else:
                ids.append(self.unknown)
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, packed as 32-bit numbers."""
        if not text:
            return b""
        spaced = SPACE + text.replace(" ", SPACE)
        if SPACE + SPACE not in spaced:
            return b"".join([self.words[SPACE + w] for w in spaced[1:].split(SPACE)])
        return b"".join([self.words[w] for w in _words(spaced)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the leading space that encoding added."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def _union(masks: dict[int, int]) -> int:
    bits = 0
    for mask in masks.values():
        bits |= mask
    return bits


def _words(spaced: str) -> list[str]:
    """Runs of spaces, each with the word after it."""
    starts = [i for i, c in enumerate(spaced) if c == SPACE and (not i or spaced[i - 1] != SPACE)]
    return [spaced[a:b] for a, b in zip([0, *starts[1:]] if starts else [0], [*starts[1:], len(spaced)])]


@held_alone
def _pieces(model: bytes) -> Pieces:
    """One model per worker process, shared by its tasks."""
    return Pieces(model)


class Chunk:
    """Part ``[begin, stop)`` of a text, with as much around it as a piece can reach."""

    def __init__(self, pieces: Pieces, text: str, begin: int, stop: int, first: bool):
        self.pieces, self.text, self.begin, self.stop = pieces, text, begin, stop
        self.entries = [START] if first else self._crossings(begin)
        bits = {(begin + after, piece): 1 << i for i, (_, after, piece) in enumerate(self.entries)}
        self.ends = pieces.reach(text, begin, stop, bits)

    def _crossings(self, cut: int) -> list[Crossing]:
        """All pieces in the text that start before a cut and end at it or later, in a fixed order."""
        found = []
        for at in range(max(0, cut - self.pieces.longest), cut):
            found += [(cut - at, at + size - cut, p) for p, size in self.pieces._at(self.text, at) if at + size >= cut]
        return sorted(found)

    def matrix(self) -> list[tuple[Crossing, list[Crossing]]]:
        """Of each piece across the end: the pieces across the start that lead to it (weight 0; all others minus infinity)."""
        out = []
        for before, after, piece in self._crossings(self.stop):
            mask = self.ends[self.stop + after].get(piece, 0)
            if sources := [e for i, e in enumerate(self.entries) if mask >> i & 1]:
                out.append(((before, after, piece), sources))
        return out

    def path(self, entry: Crossing, leave: Crossing) -> list[int]:
        bit = 1 << self.entries.index(entry)
        return self.pieces.trace(self.text, self.ends, self.begin, self.stop + leave[1], leave[2], bit)


def _cuts(rows: pd.DataFrame) -> pd.DataFrame:
    """Multiply a document's matrices from its start on, then read the pieces at all cuts from its end."""
    rows = rows.sort_values("chunk")
    reached = {START}
    steps = []
    for matrix in rows["matrix"]:
        step = {tuple(m["leave"]): next((s for s in map(tuple, m["sources"]) if s in reached), None) for m in matrix}
        steps.append({leave: source for leave, source in step.items() if source is not None})
        reached = set(steps[-1])
    leave = next(c for c in reached if c[1] == 0)
    found = []
    for step in reversed(steps):
        found.append((list(step[leave]), list(leave)))
        leave = step[leave]
    found.reverse()
    return pd.DataFrame({"row": rows["row"], "chunk": rows["chunk"], "entry": [e for e, _ in found], "leave": [x for _, x in found]})


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (array of int: the ids that the SentencePiece library gives) and
    ``restored`` (whether decoding them returns the text), one row per input row.

    ``model_file`` is a byte-pair model, readable where the job is submitted. A
    null or empty text has no ids. Texts with U+2581, which stands for a space,
    aren't restored. Documents of over ``CHUNK`` characters are encoded by
    several tasks. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model.value)
        for batch in _parts(batches):
            texts = batch.column(1).to_pylist()
            yield _encoded(pieces, batch.column(0), texts, map(pieces.encode, texts))

    short = rows.where(F.char_length("text") <= CHUNK).mapInArrow(encode, f"id {kind}, ids array<int>, restored boolean")

    # Spaced as the model sees it, and cut where a chunk is full.
    long = rows.where(F.char_length("text") > CHUNK).withColumn("row", F.monotonically_increasing_id())
    spaced = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    longest = _pieces(model.value).longest
    numbered = long.select("row", spaced.alias("text"), F.explode(F.sequence(F.lit(0), F.floor(F.char_length("text") / CHUNK).cast("int"))).alias("chunk"))
    start = F.greatest(F.col("chunk") * CHUNK - longest - 1, F.lit(0))
    part = F.substring(F.col("text"), start + 1, F.lit(CHUNK + 2 * longest + 2))
    begin = F.col("chunk") * CHUNK - start
    left = F.char_length("text") - F.col("chunk") * CHUNK
    chunks = numbered.select("row", "chunk", part.alias("text"), begin.alias("begin"), (begin + F.least(left, F.lit(CHUNK))).alias("stop"))
    chunks = chunks.repartition("row", "chunk")
    crossing = "array<int>"

    def multiply(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(model.value)
        for frame in frames:
            matrices = [Chunk(pieces, c.text, c.begin, c.stop, c.chunk == 0).matrix() for c in frame.itertuples()]
            yield frame[["row", "chunk"]].assign(matrix=[[{"leave": list(x), "sources": [list(s) for s in m]} for x, m in one] for one in matrices])

    def trace(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(model.value)
        for frame in frames:
            paths = [Chunk(pieces, c.text, c.begin, c.stop, c.chunk == 0).path(tuple(c.entry), tuple(c.leave)) for c in frame.itertuples()]
            yield frame[["row", "chunk"]].assign(ids=[np.frombuffer(pieces.pack(p), np.int32) for p in paths])

    matrices = chunks.mapInPandas(multiply, f"row long, chunk int, matrix array<struct<leave:{crossing},sources:array<{crossing}>>>")
    cuts = matrices.groupBy("row").applyInPandas(_cuts, f"row long, chunk int, entry {crossing}, leave {crossing}")
    traced = chunks.join(cuts, ["row", "chunk"]).mapInPandas(trace, "row long, chunk int, ids array<int>")
    joined = traced.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias("ids"))

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model.value)
        for batch in _parts(batches):
            packed = (np.array(ids, np.int32).tobytes() for ids in batch.column(2).to_pylist())
            yield _encoded(pieces, batch.column(0), batch.column(1).to_pylist(), packed)

    whole = long.join(joined, "row").select("id", "text", "ids").mapInArrow(check, f"id {kind}, ids array<int>, restored boolean")
    return short.unionByName(whole).withColumnRenamed("id", id_col)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At most 200 rows at a time, as the ids of a text take several times its memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            yield batch.slice(at, 200)


def _encoded(pieces: Pieces, keys: pa.Array, texts: list[str], packed: Iterable[bytes]) -> pa.RecordBatch:
    packed = list(packed)
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
    ids = np.frombuffer(b"".join(packed), np.int32)
    restored = [pieces.decode(ids[a:b]) == text for a, b, text in zip(ends, ends[1:], texts)]
    return pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(restored, pa.bool_())], ["id", "ids", "restored"])
