"""Document quality by nearest-neighbour voting in a latent semantic space.

A text is counted as byte pairs and words that repeat the one before. Singular value decomposition of labelled texts gives a small space;
each document's cosines with all labelled texts are computed in blocks, and the
nearest ones vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.llm.worker_cache import forget

#: Labelled documents that vote, at most; the model's size and the broadcast follow from it.
MOST_LABELLED = 6000
#: Byte pairs are counted in so many cells; one more has the share of words that repeat the one before.
CELLS = 2048
DIMENSIONS, NEIGHBOURS = 64, 15
#: Bytes counted at once, and documents compared at once.
SLICE, BLOCK = 1 << 22, 1024


def _pair_cells() -> np.ndarray:
    pairs = np.arange(1 << 16, dtype=np.uint32) * np.uint32(0x9E3779B1)
    return (pairs >> np.uint32(32 - CELLS.bit_length() + 1)).astype(np.int64)


_CELL_OF = _pair_cells()


def features(texts: list[bytes]) -> np.ndarray:
    """One row for each text: damped shares of byte pairs and of repeated words."""
    out = np.zeros((len(texts), CELLS + 1), np.float32)
    for row, text in zip(out, texts):
        for at in range(0, len(text) - 1, SLICE):
            codes = np.frombuffer(text[at : at + SLICE + 1], np.uint8).astype(np.uint16)
            row[:CELLS] += np.bincount(_CELL_OF[codes[:-1] << 8 | codes[1:]], minlength=CELLS)
        if words := text.split():
            row[:CELLS] /= max(1.0, row[:CELLS].sum())
            row[CELLS] = sum(map(eq, words, words[1:])) / len(words)
    return np.sqrt(out)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def collect_features(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the labelled documents, held twice at most while they arrive."""
    found = counted.toArrow()
    rows, at = np.empty((found.num_rows, CELLS + 1), np.float32), 0
    for batch in found.to_batches(max_chunksize=BLOCK):
        rows[at : at + batch.num_rows] = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, CELLS + 1)
        at += batch.num_rows
    return rows, found.column(0).to_numpy()


@dataclass
class Voters:
    """Labelled documents in the latent space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Voters:
        """Voters from features, which are weighted in place to save memory."""
        labels = labels.astype(np.float32)
        prior = float(labels.mean()) if len(labels) else 0.5
        seen = (rows > 0).sum(axis=0)
        weights = np.log((1 + len(rows)) / (1 + seen)).astype(np.float32) + 1
        rows *= weights
        values, axes = np.linalg.eigh(rows.T @ rows)
        axes = axes[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
        return cls(weights, axes, _unit(rows @ axes), labels, prior)

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; texts without features stay at 0."""
        return _unit((rows * self.weights) @ self.axes)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Share of the nearest neighbours' votes for label 1."""
        out = np.full(len(rows), self.prior)
        if not len(self.labels):
            return out
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(rows), BLOCK):
            block = self.place(rows[at : at + BLOCK])
            cosines = block @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(np.float64) ** 8
            total = votes.sum(axis=1)
            known = total > 0
            out[at : at + BLOCK][known] = (votes * self.labels[near]).sum(axis=1)[known] / total[known]
        return np.clip(out, 0.0, 1.0)


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most: int = MOST_LABELLED, id_col: str = "doc_id", text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Quality of every document: ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 from ``threshold`` on).

    ``labels`` has ``id_col`` and ``label`` (0 or 1; others and nulls are left
    out). ``most`` bounds how many labelled documents are used, taken in the
    order of a hash of their ids; every document is scored whole. Returns the id
    and the two columns, then the columns ``keep`` as they are, one row per input row. Null and empty texts, and all
    texts when nothing is labelled, get the labels' mean (0.5 without any).
    """
    spark = docs.sparkSession
    known = labels.where(F.col("label").isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label"))
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    # Labels can name documents that aren't here, so the bound comes after the join; only ids move in it.
    sample = known.join(rows.select("id"), "id", "left_semi").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most)
    kind = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            counted = [row.tobytes() for row in features(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counted, pa.binary())], ["label", "features"])

    chosen = rows.join(F.broadcast(sample), "id").select("label", "text").mapInArrow(count, "label int, features binary")
    voters = spark.sparkContext.broadcast(Voters.fit(*collect_features(chosen)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                texts = [t or b"" for t in pc.struct_field(part.column(1), "text").cast(pa.binary()).to_pylist()]
                scores = voters.value.score(features(texts))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores.astype(np.float64)), part.column(1)], ["id", "score", "others"])

    # The text goes to Python once, whether it is kept or not.
    others = F.struct(F.col(text_col).alias("text"), *[name for name in keep if name != text_col]).alias("others")
    given = docs.select(F.col(id_col).alias("id"), others)
    scored = given.mapInArrow(score, f"id {kind}, score double, others {given.schema['others'].dataType.simpleString()}")
    kept = (F.col("others")["text" if name == text_col else name].alias(name) for name in keep)
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *kept)
