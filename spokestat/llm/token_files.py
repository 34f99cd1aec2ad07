"""Token ids of a corpus as Huffman-coded files, in document order.

A folder of token files holds two Parquet tables. ``codebook`` has the code
length of every id that occurs; canonical codes follow from the lengths.
``blocks`` has runs of whole documents: their ids and token counts, the number
of tokens before the first one, the coded payload and its block checkpoints.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.llm.huffman import SLICE, Codebook, code_lengths
from spokestat.llm.vocabulary import Vocabulary
from spokestat.llm.worker_cache import Memo, held_alone
from spokestat.session import temporary_table


class Encoder:
    """Encodes texts with the ``tokenizers`` library, each different word once."""

    def __init__(self, spec: str):
        self._vocabulary = Vocabulary(spec)
        size = self._vocabulary.library.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        self._code = self.dtype.char  # of the array module too, which is faster for a few numbers
        self._model = self._vocabulary.library.model
        self._words = Memo(lambda word: self._packed([t.id for t in self._model.tokenize(word)]))
        self._chunks = Memo(self._encode_chunk)

    def _packed(self, ids: list[int]) -> bytes:
        return array(self._code, ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, packed as ``dtype``, without special tokens."""
        if self._vocabulary.drops_space:
            return b"".join(map(self._chunks.__getitem__, text.split()))
        return self._encode_chunk(text)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        pieces = self._vocabulary.pieces(chunk.decode("utf-8"))
        return b"".join([self._packed([p]) if isinstance(p, int) else self._words[p] for p in pieces])


@held_alone
def _encoder(spec: str) -> Encoder:
    """One encoder per vocabulary and worker process, shared by its tasks."""
    return Encoder(spec)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every document, end it with ``end_id`` and write token files to the new folder ``path``.

    Documents are dealt out by id range and sorted, so blocks ascend by id
    within a file and from file to file (null ids first; rows that repeat an id
    stay apart, in any order). A null text counts as empty and leaves the end id
    alone. Other columns are ignored.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    dtype = _encoder(spec.value).dtype
    end = np.array([end_id], dtype).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(spec.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encoder.encode(text) + end for text in batch.column(1).to_pylist()]
            counts = np.array([len(x) // dtype.itemsize for x in ids], np.int64)
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(ids, pa.binary())],
                ["id", "part", "start", "ids"],
            )

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).repartitionByRange(parts, "id").sortWithinPartitions("id")
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"id {kind}, part int, start long, ids binary")
    with temporary_table(encoded, "token-ids", compression="zstd") as ids:
        symbols, lengths = _fit_codebook(ids, dtype)
        codebook = spark.createDataFrame(zip(symbols.tolist(), lengths.tolist()), "id long, length int")
        codebook.coalesce(1).write.parquet(f"{path}/codebook")
        _code_blocks(ids, symbols, lengths, dtype, kind).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _add_counts(total: np.ndarray, packed: list[bytes], dtype: np.dtype) -> np.ndarray:
    """``total``, which has a count for each id, with the ids of these documents.

    They are counted together, as each count is as long as the vocabulary.
    """
    ids = np.frombuffer(b"".join(packed), dtype)
    for at in range(0, len(ids), SLICE):
        found = np.bincount(ids[at : at + SLICE])
        if len(found) > len(total):
            total = np.pad(total, (0, len(found) - len(total)))
        total[: len(found)] += found
    return total


def _fit_codebook(ids: DataFrame, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Code lengths from the counts of all ids; what reaches the driver is as long as the vocabulary."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            total = _add_counts(total, batch.column(0).to_pylist(), dtype)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    return counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))


def _code_blocks(ids: DataFrame, symbols: np.ndarray, lengths: np.ndarray, dtype: np.dtype, kind: str) -> DataFrame:
    """Runs of whole documents with their coded ids, about a million ids each."""
    totals = ids.groupBy("part").agg(F.max(F.col("start") + F.octet_length("ids") / dtype.itemsize).cast("long").alias("n"))
    before, total = {}, 0
    for part, n in sorted(map(tuple, totals.collect())):  # one row for each partition
        before[part] = total
        total += n
    shared = ids.sparkSession.sparkContext.broadcast((symbols, lengths, before))
    names = ["start", "doc_ids", "n_tokens", "checkpoints", "payload"]

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, lengths, before = shared.value
        book = Codebook(symbols, lengths)
        for batch in batches:
            packed = batch.column(3).to_pylist()
            counts = np.array([len(x) // dtype.itemsize for x in packed], np.int64)
            parts, starts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            run = np.cumsum(counts) // SLICE
            # A run also ends where the next row doesn't follow on, as between two files.
            cuts = [i for i in range(1, len(packed)) if run[i] != run[i - 1] or parts[i] != parts[i - 1] or starts[i] != starts[i - 1] + counts[i - 1]]
            for a, b in zip([0, *cuts], [*cuts, len(packed)]):
                if a == b:
                    continue
                words, checkpoints = book.encode(np.frombuffer(b"".join(packed[a:b]), dtype))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([before[parts[a]] + starts[a]], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch.column(0).slice(a, b - a)),
                        pa.array([counts[a:b]], pa.list_(pa.int64())),
                        pa.array([checkpoints.astype("<u4").tobytes()], pa.binary()),
                        pa.array([words.astype("<u4").tobytes()], pa.binary()),
                    ],
                    names,
                )

    return ids.mapInArrow(code, f"start long, doc_ids array<{kind}>, n_tokens array<long>, checkpoints binary, payload binary")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of a folder of token files: its id, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit numbers)."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()  # as long as the vocabulary
    shared = spark.sparkContext.broadcast((book["id"].to_numpy(), book["length"].to_numpy()))
    blocks = spark.read.parquet(f"{path}/blocks").select("start", "doc_ids", "n_tokens", "checkpoints", "payload")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(*shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                counts = np.array(batch.column(2)[i].as_py(), np.int64)
                words = np.frombuffer(batch.column(4)[i].as_py(), "<u4")
                checkpoints = np.frombuffer(batch.column(3)[i].as_py(), "<u4")
                ids = codes.decode(words, checkpoints, int(counts.sum())).astype("<u4", copy=False)
                ends = np.cumsum(counts)
                packed = [ids[a:b].tobytes() for a, b in zip(ends - counts, ends)]
                starts = batch.column(0)[i].as_py() + ends - counts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, pa.array(starts), pa.array(counts), pa.array(packed, pa.binary())],
                    ["id", "start", "n_tokens", "ids"],
                )

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)
