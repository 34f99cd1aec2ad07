"""Document fingerprints by consistent weighted sampling.

A document is a bag of words weighted by how often they occur. For each of a
fixed number of samples, every word draws gamma-distributed variates that depend
only on the word, and the word that minimises a function of them and of its
weight is the sample. Two documents draw the same sample with a probability
equal to their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Samples in a fingerprint, and hexadecimal digits of each.
SAMPLES, DIGITS = 64, 4
#: Word and weight pairs whose variates are held at once.
PAIRS = 100_000


class _Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def _uniform(seeds: np.ndarray, stream: int) -> tuple[np.ndarray, np.ndarray]:
    """Two uniform numbers in (0, 1) for each seed and sample, from mixed bits."""
    steps = np.arange(1, SAMPLES + 1, dtype=np.uint64) + np.uint64(stream * SAMPLES)
    x = seeds[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    halves = x.view(np.uint32).reshape(len(seeds), SAMPLES, 2) >> np.uint32(8)
    unit = (halves.astype(np.float32) + np.float32(0.5)) * np.float32(2**-24)
    return unit[..., 0], unit[..., 1]


def _draws(seeds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each word, weight and sample the value whose minimum makes the sample.

    It is a function of the word and of the step that its weight reaches on a
    random grid, so equal minima mean an equal word and step.
    """
    a, b = _uniform(seeds, 0)
    r = -np.log(a * b)  # gamma(2, 1)
    a, b = _uniform(seeds, 1)
    log_c = np.log(-np.log(a * b))
    shift, _ = _uniform(seeds, 2)
    step = np.floor(np.log(weights.astype(np.float32))[:, None] / r + shift)
    return log_c - r * (step - shift + 1)


def signatures(texts: list[str]) -> np.ndarray:
    """One row of ``SAMPLES`` minima for each text; texts without words have infinite ones."""
    known = _Numbers()
    words, sizes = [], []
    for text in texts:
        own = text.split()
        sizes.append(len(own))
        words.append(np.fromiter(map(known.__getitem__, own), np.int64, len(own)))
    seeds = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
    in_text, weights = np.unique(owner * max(1, len(known)) + np.concatenate([*words, np.zeros(0, np.int64)]), return_counts=True)
    owner, word = np.divmod(in_text, max(1, len(known)))
    # The same word often has the same weight in many texts; its variates are drawn once.
    most = int(weights.max(initial=0)) + 1
    pairs, pair = np.unique(word * most + weights, return_inverse=True)
    out = np.full((len(texts), SAMPLES), np.inf, np.float32)
    order = np.arange(len(owner)) if len(pairs) <= PAIRS else np.argsort(pair // PAIRS, kind="stable")
    owner, pair = owner[order], pair[order]
    ends = np.searchsorted(pair // PAIRS, np.arange(len(pairs) // PAIRS + 1), side="right")
    for chunk, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
        first = chunk * PAIRS
        own = pairs[first : first + PAIRS]
        if not len(own):
            continue
        draws = _draws(seeds[own // most], own % most)
        for at in range(a, b, PAIRS):
            who, which = owner[at : min(b, at + PAIRS)], pair[at : min(b, at + PAIRS)] - first
            starts = np.flatnonzero(np.diff(who, prepend=-1))
            np.minimum.at(out, who[starts], np.minimum.reduceat(draws[which], starts, axis=0))
    return out


def _pack(minima: np.ndarray) -> np.ndarray:
    """Each minimum as 16 mixed bits."""
    bits = minima.view(np.uint32) * np.uint32(0x9E3779B1)
    return (bits >> np.uint32(16)).astype(">u2")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edit replaces the last half of the code points (rounded down) by as many
    from the start of the next document in id order, or all it has; the last
    document is followed by the first. Returns the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``: the share of samples that a document has in common with
    its edited text and with the next document. Null texts count as empty; two
    texts without words are alike. Null ids come first, rows that repeat an id
    follow each other by text. Other columns are ignored.

    Rows move once, dealt out by ranges of ids. Each range also gets the first
    document of the next one, so every pair of neighbours meets in a task.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ids that occur, so that a range's first document is the one with the range's bound; null ids go to the first range.
    wanted = [i / parts for i in range(parts)]
    found = rows.agg(F.min("id").alias("least"), F.percentile_approx("id", wanted, 10_000).alias("cuts"), F.count_if(F.col("id").isNull()) > 0).first()
    cuts = sorted({found["least"], *(found["cuts"] or [])} - {None})
    if found[2] or not cuts:
        cuts = [None, *cuts]
    bounds = F.array(*(F.lit(c) for c in cuts[1:])) if len(cuts) > 1 else F.array().cast("array<long>")
    bucket = F.when(F.col("id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col("id"))))
    first = F.col("id").eqNullSafe(F.lit(cuts[0])) | F.array_contains(bounds, F.col("id")) if cuts[0] is not None else (
        F.col("id").isNull() | F.coalesce(F.array_contains(bounds, F.col("id")), F.lit(False))
    )
    before = F.pmod(F.col("bucket") - 1, F.lit(len(cuts)))
    placed = rows.withColumn("bucket", bucket).select(
        "id", "text", F.explode(F.when(first, F.array(F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("guest")), F.struct(before.alias("bucket"), F.lit(True).alias("guest"))))
        .otherwise(F.array(F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("guest"))))).alias("at"),
    )
    dealt = placed.select("at.bucket", "at.guest", "id", "text").repartitionById(len(cuts), F.col("bucket"))
    ordered = dealt.sortWithinPartitions("bucket", "guest", "id", "text")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row of the batch before: its id and text
        for batch in batches:
            ids, texts, guest, bucket = batch.column(2), batch.column(3).to_pylist(), batch.column(1).to_pylist(), batch.column(0).to_pylist()
            if held is not None:
                ids = pa.concat_arrays([held[0], ids])
                texts, guest, bucket = [held[1], *texts], [held[2], *guest], [held[3], *bucket]
            last = len(texts) - 1
            held = (ids.slice(last, 1), texts[last], guest[last], bucket[last])
            at = [i for i in range(last) if not guest[i] and bucket[i] == bucket[i + 1]]
            if at:
                yield _compared(ids.take(pa.array(at)), [texts[i] for i in at], [texts[i + 1] for i in at])

    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    return ordered.mapInArrow(compare, schema).withColumnRenamed("id", id_col)


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    sizes = [len(t) for t in texts]
    edited = [t[: n - n // 2] + f[: n // 2] for t, n, f in zip(texts, sizes, following)]
    # Most texts are also the next one of their neighbour.
    place: dict[str, int] = {}
    at = [place.setdefault(t, len(place)) for t in [*texts, *following]]
    packed = _pack(signatures([*place, *edited]))
    own, after, changed = packed[at[: len(texts)]], packed[at[len(texts) :]], packed[len(place) :]
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(sizes, pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited]),
            pa.array([row.tobytes().hex() for row in own]),
            pa.array([row.tobytes().hex() for row in changed]),
            pa.array((own == changed).mean(axis=1)),
            pa.array((own == after).mean(axis=1)),
        ],
        ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
