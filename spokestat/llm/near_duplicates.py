"""Near-duplicate documents by SuperMinHash signatures and confirmed links.

A signature has one slot for each place of a permutation. Every shingle of a
document walks through its own random permutation, one place a step, and offers
the step plus a random fraction to the slot it stands at; a slot keeps the
least offer. Since a shingle never visits a slot twice, signatures vary less
than independent minima, and the walk ends as soon as no slot can improve.

Documents whose signatures agree in a band are candidates; links between them
are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestat.llm.components import connected_components, join_groups
from spokestat.llm.worker_cache import Memo, held_alone
from spokestat.session import materialize

#: Slots of a signature and of a band. Pairs of similarity 0.8 share no band once in 300,000.
SLOTS, BAND = 96, 4
#: Slots whose low 4 bits make a sketch of ``SKETCH`` / 16 longs, to rule out pairs before their sets are compared.
SKETCH = 64
#: Shingles of the documents that are packed into one block, to be compared with another block.
BLOCK = 1 << 16
#: Shingles whose permutations are held at once.
WALKERS = 200_000
#: Documents that are signed at once.
SIGNED = 1000
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


@held_alone
def _word_hashes() -> Memo:
    """Hashes of words, kept for a worker's next tasks."""
    return Memo(xxhash.xxh3_64_intdigest, limit=250_000)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Hashes of a text's distinct runs of ``size`` words, in order of value.

    Words stand between ASCII white space; A-Z count as a-z. With fewer words
    all of them are one shingle; without words there is none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        runs = runs * _MIX[2] + hashes[at : at + len(runs)]
        runs ^= runs >> np.uint64(29)
    return np.unique(_mixed(runs))


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``SLOTS`` values for each set: the step and fraction of each slot's best offer."""
    out = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    sizes = np.array([len(s) for s in sets])
    bounds = np.searchsorted(np.cumsum(sizes), np.arange(WALKERS, sizes.sum() + WALKERS, WALKERS), side="right")
    for a, b in zip([0, *bounds], [*bounds, len(sets)]):
        if a < b:
            for at in range(a, b) if b == a + 1 else [a]:
                _walk(np.concatenate(sets[at:b]), np.repeat(np.arange(b - at), sizes[at:b]), out[at:b])
    return out


def _walk(elements: np.ndarray, owner: np.ndarray, best: np.ndarray) -> None:
    places, strides = None, np.arange(1, SLOTS + 1, dtype=np.uint64) * _MIX[2]
    flat = best.reshape(-1)
    for step in range(SLOTS):
        if not len(elements):
            return
        luck = _mixed(elements + strides[step])
        other = step + ((luck & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - step) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            slot = other  # the permutation starts as 0, 1, 2, ...
        else:
            row = np.arange(len(elements))
            slot = places[row, other].astype(np.int64)
            places[row, other] = places[:, step]
        np.minimum.at(flat, owner * SLOTS + slot, np.uint64(step) << np.uint64(32) | luck >> np.uint64(32))
        # A later offer is at least the next step; only documents with a worse slot go on.
        going = (best.max(axis=1) >> np.uint64(32) > step)[owner]
        if step == 0:
            elements, owner, first = elements[going], owner[going], other[going]
            places = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(elements), 1))
            places[np.arange(len(elements)), first] = 0
        elif not going.all():
            elements, owner, places = elements[going], owner[going], places[going]


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """Of each document: its set's size and two check sums, band keys and sketch."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, SIGNED) for whole in batches for at in range(0, whole.num_rows, SIGNED)):
            sets = [shingles(text, size) for text in batch.column(1).to_pylist()]
            slots = _mixed(super_minhash(sets))
            bands = np.zeros((len(sets), SLOTS // BAND), np.uint64) + np.arange(SLOTS // BAND, dtype=np.uint64)
            for at in range(BAND):
                bands = _mixed(bands * _MIX[2] + slots[:, at::BAND])
            nibbles = (slots[:, :SKETCH] & np.uint64(15)).reshape(len(sets), -1, 16) << np.arange(0, 64, 4, dtype=np.uint64)
            sums = np.array([(s.sum(dtype=np.uint64), _mixed(s).sum(dtype=np.uint64)) for s in sets], np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(list(sums.view(np.int64)), pa.list_(pa.int64())),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    pa.array(list(np.bitwise_or.reduce(nibbles, axis=2).view(np.int64)), pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "sums", "bands", "sketch"],
            )

    return docs.mapInArrow(sign, "id long, n_shingles long, sums array<long>, bands array<long>, sketch array<long>")


def _agreeing(a: str, b: str) -> Column:
    """Slots in which two sketches agree."""
    total = F.lit(SKETCH)
    for at in range(SKETCH // 16):
        x = F.col(a)[at].bitwiseXOR(F.col(b)[at])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        total = total - F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    one = sets.select(F.col("id").alias("a"), F.col("hashes").alias("a_hashes"))
    two = sets.select(F.col("id").alias("b"), F.col("hashes").alias("b_hashes"))
    joined = pairs.join(two, "b").join(one, "a").select("a", "b", "a_hashes", "b_hashes")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                one, two = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(compare, "a long, b long")


def _linked(one: pa.Scalar, two: pa.Scalar, percent: int) -> Iterator[tuple[int, int]]:
    """Links between two blocks' documents that join components not joined by the links before them."""
    ids, groups = (two.values.field(name).to_numpy() for name in ("id", "component"))
    sets = [np.frombuffer(h.as_buffer(), np.uint64) for h in two.values.field("hashes")]
    sizes = np.array([len(s) for s in sets])
    known, places = np.unique(np.concatenate(sets), return_inverse=True)
    parent: dict[int, int] = {}
    for key, group, hashes in zip(*(one.values.field(name) for name in ("id", "component", "hashes"))):
        key, group, own = key.as_py(), group.as_py(), np.frombuffer(hashes.as_buffer(), np.uint64)
        shared = np.add.reduceat(np.isin(known, own, assume_unique=True)[places].astype(np.int64), np.cumsum(sizes) - sizes)
        near = np.flatnonzero((groups != group) & (100 * shared >= percent * (len(own) + sizes - shared)))
        for other, first in zip(*np.unique(groups[near], return_index=True)):
            if join_groups(parent, group, int(other)):
                yield key, int(ids[near[first]])


def _links_across(known: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of a band that belong to different components.

    ``known`` has the columns band, id, component and n_shingles. A band's documents
    join the region of its most frequent component. Of each region, the documents
    outside that component are compared with all, a block of them with another, so
    a large region is many small tasks and only links leave them.
    """
    sizes = known.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", -F.col("component"))).alias("region"), F.count("*").alias("parts"))
    regions = known.join(largest.where(F.col("parts") > 1), "band").select("region", "id", "component", "n_shingles").distinct()
    regions = regions.withColumn("outside", F.col("component") != F.col("region"))
    blocks = regions.groupBy("region", "outside").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    placed = regions.join(blocks, ["region", "outside"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = F.collect_list(F.struct("id", "component", "hashes"))
    packed = materialize(placed.join(sets, "id").groupBy("region", "outside", "block").agg(members.alias("members")), "blocks")

    outer = packed.where("outside").select("region", F.col("block").alias("own"), F.col("members").alias("one"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    met = outer.join(blocks, "region").select("region", "outside", "own", "one", other).where(~F.col("outside") | (F.col("own") <= F.col("block")))
    joined = met.join(packed, ["region", "outside", "block"]).select("one", F.col("members").alias("two"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for one, two in zip(batch.column(0), batch.column(1)) for link in _linked(one, two, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return joined.mapInArrow(compare, "a long, b long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Components of documents linked by the similarity of their shingle sets.

    Two documents are linked if they share at least ``percent`` of the union of
    their ``shingle_words``-word shingles (see :func:`shingles`). Returns the id
    (a long), ``n_shingles``, ``component_id`` (the least id that links lead to,
    the document's own included) and ``kept`` (whether that is its own), one row
    per input row. Null, empty and blank texts have no shingles and no links.
    Rows without an id take no part: their component is null and they are kept.

    Documents with equal sets are one class, and only its least id is compared. In
    each band's group the least id first meets all others, which joins most copies.
    Then those still outside the group's main component are compared with the rest,
    in blocks (see :func:`_links_across`), so every candidate pair whose documents
    aren't yet known to be connected is looked at.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    signed = materialize(_signed(rows, shingle_words), "signatures")
    filled = signed.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    classes = filled.groupBy("sums", "n_shingles").agg(F.min("id").alias("class_id"))
    members = signed.select("id", "n_shingles", "sums").join(classes, ["sums", "n_shingles"], "left").drop("sums")

    single = filled.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    banded = single.select("id", "n_shingles", "sketch", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("band")
    active = materialize(banded.join(shared, "band", "left_semi"), "candidates")
    wanted = active.select("id").distinct()

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingles(text, shingle_words).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "hashes"])

    texts = rows.join(wanted, "id", "left_semi")
    sets = materialize(texts.mapInArrow(collect, "id long, hashes binary").dropDuplicates(["id"]), "shingle-sets")

    # Agreement of a sketch slot by a real match or by chance, less five standard deviations.
    likely = percent / 100 + (1 - percent / 100) / 16
    least = int(SKETCH * likely - 5 * (SKETCH * likely * (1 - likely)) ** 0.5)
    leads = active.groupBy("band").agg(F.min_by(F.struct("id", "sketch"), "id").alias("lead"), F.count("*").alias("n"))
    met = active.join(leads.select("band", "n", F.col("lead.id").alias("a"), F.col("lead.sketch").alias("a_sketch")), "band").where(F.col("id") != F.col("a"))
    pairs = met.where(_agreeing("sketch", "a_sketch") >= least).select("a", F.col("id").alias("b")).distinct()
    links = materialize(_confirmed(pairs, sets, percent), "links")
    components = connected_components(links)

    # The least id has met all others, so a band of two is done.
    known = met.where(F.col("n") > 2).select("band", "id", "n_shingles").join(components, "id", "left")
    known = materialize(known.withColumn("component", F.coalesce("component", "id")), "candidates")
    more = materialize(_links_across(known, sets, percent), "links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    grouped = members.join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id", "id")
    return grouped.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
