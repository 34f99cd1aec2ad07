"""Which tokens of two vocabularies end together, document by document and over the corpus.

The tokens of a block of documents are flat Arrow columns with their parent documents. A
running sum over token sizes, started anew for each document, gives the bytes at which
tokens end, and a hash join on document and end finds the places where tokens of both
vocabularies end. Pairs of ids are counted block by block, and Spark adds up the counts.
A worker holds one block at a time, and the vocabularies only as long as texts are encoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokestat.llm.vocabulary import Vocabulary
from spokestat.llm.worker_cache import Memo, forget, held_alone
from spokestat.session import materialize

#: Bytes of text, or of links, that are worked on at once, unless one text has more.
BLOCK = 1 << 18
#: Words whose byte-level tokens are remembered.
WORDS = 400_000


@dataclass
class Side:
    """One vocabulary: the ids of a text that follows a space, as 32-bit numbers, and the bytes of its tokens."""

    ids: Callable[[str], bytes]
    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.bytes = pa.array(self.tokens, pa.binary())
        self.sizes = pc.cast(pc.binary_length(self.bytes), pa.int64())


def _word_by_word(encode: Callable[[str], bytes]) -> Callable[[str], bytes]:
    """Encode each word once, which saves time where no token reaches from a word into the space after it."""
    words = Memo(encode, limit=WORDS)

    def ids(text: str) -> bytes:
        if text[:1] == " " or text[-1:] == " " or "  " in text:
            return encode(text)
        return b"".join(map(words.__getitem__, text.split(" ")))

    return ids


def _byte_level(spec: str) -> Side:
    library = Tokenizer.from_str(spec)
    library.encode_special_tokens = True  # their strings in a text are ordinary text
    letters = {letter: byte for byte, letter in Vocabulary(spec)._letters.items()}
    tokens = [library.id_to_token(i) or "" for i in range(library.get_vocab_size(with_added_tokens=True))]
    return Side(_word_by_word(lambda text: np.array(library.encode(" " + text, add_special_tokens=False).ids, np.int32).tobytes()),
                [bytes(letters[c] for c in t) if letters.keys() >= set(t) else t.encode() for t in tokens])


def _pieces(model: bytes) -> Side:
    library = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode()
              for i in range(library.get_piece_size()) for p in [library.id_to_piece(i)]]
    return Side(lambda text: np.array(library.encode(text), np.int32).tobytes(), tokens)  # whole texts are as fast as remembered words


@held_alone
def _sides(spec: str, model: bytes) -> tuple[Side, Side, pa.Array]:
    """Both vocabularies and how their ids are spelt in a text of groups: first those within a group's half, then its last one."""
    sides = _byte_level(spec), _pieces(model)
    spelt = [f"{i}{end}" for side, last in zip(sides, "|;") for i in range(len(side.tokens)) for end in (",", last)]
    return *sides, pa.array(spelt, pa.binary())


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _joined(side: Side, lists: pa.ListArray) -> list[bytes]:
    """The bytes of each document's tokens."""
    joined = side.bytes.take(pc.list_flatten(lists))  # lies in one piece of memory
    at, whole = np.frombuffer(joined.buffers()[1], np.int32), memoryview(joined.buffers()[2] or b"")
    ends = at[lists.offsets.to_numpy()] if len(joined) else np.zeros(len(lists) + 1, int)
    return [bytes(whole[a:b]) for a, b in zip(ends, ends[1:])]


def _ends(side: Side, lists: pa.ListArray, name: str) -> pa.Table:
    """Each token with its document and the byte at which it ends there."""
    tokens, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    total = pc.cumulative_sum(side.sizes.take(tokens))
    before = np.r_[0, total.to_numpy(zero_copy_only=False)][lists.offsets.to_numpy()[:-1]]
    return pa.table({"document": parent, "end": pc.subtract(total, pa.array(before).take(parent)), name: tokens,
                     f"{name}_at": np.arange(len(tokens))})


def _spelt(spelling: pa.Array, tokens: list[np.ndarray], lasts: list[np.ndarray], sizes: tuple[int, int], bounds: np.ndarray) -> list[str]:
    """Check sums of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    order = np.empty(len(tokens[0]) + len(tokens[1]), np.int64)
    closes = [np.bincount(last, minlength=len(t)).astype(np.int64) for last, t in zip(lasts, tokens)]
    group = [np.cumsum(c) - c for c in closes]
    order[np.arange(len(tokens[0])) + np.r_[0, lasts[1] + 1][group[0]]] = tokens[0] * 2 + closes[0]
    order[np.arange(len(tokens[1])) + (lasts[0] + 1)[group[1]]] = 2 * sizes[0] + tokens[1] * 2 + closes[1]
    text = spelling.take(pa.array(order))
    at, data = np.frombuffer(text.buffers()[1], np.int32)[: len(text) + 1], memoryview(text.buffers()[2] or b"")
    return [hashlib.sha256(data[at[a] : at[b] - 1]).hexdigest() if a < b else "" for a, b in zip(bounds, bounds[1:])]


def align_block(texts: list[str], sides: tuple[Side, Side, pa.Array]) -> pa.Table:
    """For each text its numbers of tokens and groups, the check sum of its groups, and its links.

    A link is two tokens that end together, as the number ``first id * size of the second vocabulary + second id``.
    """
    first, second, spelling = sides
    lists = [_lists([side.ids(t) if t else b"" for t in texts]) for side in (first, second)]
    # A text that its tokens don't spell, such as one with characters that a vocabulary replaces, has no tokens.
    wrong = {i for side, own in zip(sides, lists) for i, (t, got) in enumerate(zip(texts, _joined(side, own))) if t and got != b" " + t.encode()}
    if wrong:
        return align_block(["" if i in wrong else t for i, t in enumerate(texts)], sides)
    ends = [_ends(side, own, name) for side, own, name in zip(sides, lists, "ab")]
    links = ends[0].join(ends[1], ["document", "end"], join_type="inner", use_threads=False).sort_by("a_at")
    column = {name: links[name].to_numpy() for name in ("document", "a", "b", "a_at", "b_at")}
    offsets = [own.offsets.to_numpy() for own in lists]
    groups = np.bincount(column["document"], minlength=len(texts))
    sums = _spelt(spelling, [e[n].to_numpy().astype(np.int64) for e, n in zip(ends, "ab")], [column["a_at"], column["b_at"]],
                  (len(first.tokens), len(second.tokens)), offsets[0] + offsets[1])
    pairs = (column["a"].astype(np.int64) * len(second.tokens) + column["b"]).astype("<u4").tobytes()
    at = np.r_[0, np.cumsum(groups)] * 4
    return pa.table({"n_a": np.diff(offsets[0]).astype(np.int64), "n_b": np.diff(offsets[1]).astype(np.int64), "n_groups": groups.astype(np.int64),
                     "groups_sha256": sums, "links": pa.array([pairs[a:b] for a, b in zip(at, at[1:])], pa.binary())})


def _blocks(batches: Iterable[pa.RecordBatch], column: int | str) -> Iterator[pa.RecordBatch]:
    """Rows in turn that have ``BLOCK`` bytes together in a column, or one row of more."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK)) + 1
        yield from (batch.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, len(sizes)]) if a < b)


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair occurs in all batches of links."""
    forget()  # the vocabularies are not needed any more
    counts = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    for block in _blocks(batches, "links"):
        pairs, n = np.unique(np.frombuffer(b"".join(block.column("links").to_pylist()), "<u4"), return_counts=True)
        both = pa.concat_tables([counts, pa.table({"pair": pairs.astype(np.int64), "n": n})])
        counts = both.group_by("pair", use_threads=False).aggregate([("n", "sum")]).select(["pair", "n_sum"]).rename_columns(["pair", "n"])
    yield from counts.to_batches()


def _rated(batches: Iterable[pa.RecordBatch], pairs: np.ndarray, totals: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of links, of those that are ``best``, and the sum of their pairs' ``totals``."""
    forget()
    for block in _blocks(batches, "links"):
        links = block.column("links")
        ends = np.r_[0, np.cumsum(pc.binary_length(links).to_numpy(zero_copy_only=False), dtype=np.int64)] // 4
        at = np.searchsorted(pairs, np.frombuffer(b"".join(links.to_pylist()), "<u4"))
        sums = [np.diff(np.r_[0, np.cumsum(values[at], dtype=np.int64)][ends]) for values in (best, totals)]
        columns = [block.column(i) for i in range(4)] + [pa.array(np.diff(ends)), *map(pa.array, sums), block.column(4)]
        yield pa.RecordBatch.from_arrays(columns, [*block.schema.names[:4], "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model line up in each document.

    Texts are encoded after a space, without special tokens. Returns ``id_col``; ``n_a`` and
    ``n_b`` tokens; ``n_groups``, the parts between places where tokens of both end;
    ``n_links``, the pairs of tokens that end together; ``n_best``, links whose pair of ids
    is the second id's most frequent one in the whole corpus, ties included;
    ``count_sum``, the corpus counts of all its links; and ``groups_sha256``. A null or
    empty text, or one that its tokens don't spell, has no tokens: zeros and an empty check
    sum. There is a row for each row of ``docs``, whatever its id; other columns are ignored.

    Of two tokens that end together one is the end of the other, so there are never more
    different pairs than bytes in both vocabularies. That bounds the table of counts,
    which every task gets.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((Path(byte_level_file).read_text("utf-8"), Path(piece_file).read_bytes()))
    first, second, _ = _sides(*files.value)
    size, bound = len(second.tokens), sum(map(len, first.tokens + second.tokens))
    if len(first.tokens) * size > 1 << 32:
        raise ValueError("pairs of ids must fit into 32 bits")
    kept = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    name = StructType([kept.schema[0]])

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(*files.value)
        for block in _blocks(batches, 1):
            yield from align_block(block.column(1).to_pylist(), sides).add_column(0, id_col, block.column(0)).combine_chunks().to_batches()

    schema = StructType([*name, *StructType.fromDDL("n_a long, n_b long, n_groups long, groups_sha256 string, links binary")])
    aligned = materialize(kept.mapInArrow(align, schema), "aligned-tokens")
    counts = aligned.select("links").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    if len(counts) > bound:
        raise RuntimeError("more pairs than two vocabularies can have")
    counts = counts.sort_by("pair")
    pairs, totals = counts["pair"].to_numpy(), counts["n"].to_numpy()
    most = np.zeros(size, np.int64)
    np.maximum.at(most, pairs % size, totals)
    known = spark.sparkContext.broadcast((pairs.astype("<u4"), totals, totals == most[pairs % size]))

    longs = [StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return aligned.mapInArrow(lambda batches: _rated(batches, *known.value), StructType([*name, *longs, schema["groups_sha256"]]))
