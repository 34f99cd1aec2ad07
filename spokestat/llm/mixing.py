"""Mixing sources to target sizes by repeating and leaving out whole documents.

Every document of a source should appear ``target / source size`` times. The
whole part of that is certain. The fraction is a probability that pivotal
rounding settles: two undecided documents meet and one hands probability to the
other, at random but with the right odds, until one of them stands at 0 or 1.
Their sum never changes. Large documents meet small ones first, those of middling
size meet last, and a draw that would take a source's words further from their
target is turned round; so ever smaller steps bring them near it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.session import materialize

#: Probabilities are whole multiples of 1 / ONE, so that sums stay exact.
ONE = 1 << 40
#: Documents that one task settles at the first level, and undecided shards that meet at each level above.
SHARD_ROWS, FAN_IN = 100_000, 64


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Target size of each source.

    Sources in code point order (null last) weigh ``weights``, repeating, and
    share ``share`` times the total size. A target stops at ``most`` times its
    source's size; the excess is shared again by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = share * sum(sizes.values()), names
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if unit * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_names}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_names = [s for s in open_names if s not in targets]
    return targets


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle one shard's undecided documents; at most one of each source stays undecided."""
    rows = rows.sort_values(["source_no", "size", "doc_key"], ignore_index=True)
    place = rows.groupby("source_no").cumcount()
    middle = rows.groupby("source_no")["size"].transform("size") / 2
    rows = rows.assign(far=(place + 0.25 - middle).abs()).sort_values(["source_no", "far"], ascending=[True, False], ignore_index=True)
    chance, keys, sizes = rows["chance"].to_list(), rows["doc_key"].to_list(), rows["size"].to_list()
    held, source, drift = -1, None, 0
    for i, (now, mass) in enumerate(zip(rows["source_no"].to_list(), chance)):
        if now != source:
            held, source, drift = -1, now, 0
        if not 0 < mass < ONE:
            continue
        if held < 0:
            held = i
            continue
        first = chance[held]
        both = first + mass
        luck = zlib.crc32(f"{keys[held]}|{keys[i]}".encode()) / 2**32
        if both <= ONE:  # one takes all of it, the other drops to 0
            high, low, to_held = both, 0, luck * both < first
        else:  # one is filled up to 1, the other keeps the rest
            high, low, to_held = ONE, both - ONE, luck * (2 * ONE - both) < ONE - mass
        # Words gained so far in this source; a draw that would take it further off than its own step is turned round.
        step = ((high if to_held else low) - first) * (sizes[held] - sizes[i])
        if drift * step > 0 and abs(drift) >= abs(step):
            to_held = not to_held
            step = ((high if to_held else low) - first) * (sizes[held] - sizes[i])
        drift += step
        chance[held], chance[i] = (high, low) if to_held else (low, high)
        held = next((k for k in (held, i) if 0 < chance[k] < ONE), -1)
    return rows.drop(columns="far").assign(chance=chance)


def _last(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle what is left of each source by one draw."""
    rows = _meet(rows)
    luck = [zlib.crc32(f"last|{k}".encode()) / 2**32 * ONE for k in rows["doc_key"]]
    return rows.assign(chance=[c if c in (0, ONE) else ONE * (draw < c) for c, draw in zip(rows["chance"], luck)])


def mix_sources(
    docs: DataFrame,
    size: str,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """How often each document appears in a mix in which sources have target sizes.

    ``size`` is a column with whole sizes, 0 at least (null: 0). Returns the id,
    ``size``, ``source_size``, ``target`` (see :func:`source_targets`),
    ``copies`` and ``taken`` (copies times size), one row per input row. Null
    sources form a source of their own. ``row_col``, a long, is returned too if given.
    Documents of size 0 are never taken.
    The result depends only on the rows, not on how they are spread over files.

    Shards of documents settle in parallel; the few undecided ones, at most one
    for each source and shard, meet level by level in a tree. The driver keeps
    one number per source.
    """
    spark = docs.sparkSession
    row = [F.col(row_col).alias("row")] if row_col else []
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), *row)
    stats = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # one row per source
    sizes = {r["source"]: r["size"] for r in stats}
    targets = source_targets(sizes, weights, share, most)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    plan = [(no, s, sizes[s], float(targets[s]), *divmod(round(ONE * targets[s] / sizes[s]) if sizes[s] else 0, ONE)) for no, s in enumerate(names)]
    sources = spark.createDataFrame(plan, "source_no int, source string, source_size long, target double, base long, part long")

    shards = max(1, math.ceil(sum(r["n"] for r in stats) / SHARD_ROWS))
    # Rows that repeat an id are told apart by nothing but their order, so they get the same luck.
    key = F.coalesce(F.col("id").cast("string"), F.lit("null"))
    joined = rows.join(F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
    undecided = joined.select(
        "id", "source_no", "size", "source_size", "target", "base", key.alias("doc_key"),
        F.when(F.col("size") > 0, F.col("part")).otherwise(0).alias("chance"),
        F.pmod(F.xxhash64(key, "size"), F.lit(shards)).cast("int").alias("shard"),
        *(["row"] if row_col else []),
    )
    schema = undecided.schema
    done = []
    while True:
        step = _last if shards == 1 else _meet
        settled = undecided.groupBy("shard").applyInPandas(step, schema)
        if shards == 1:
            done.append(settled)
            break
        settled = materialize(settled, "mix-level")
        is_open = (F.col("chance") > 0) & (F.col("chance") < ONE)
        done.append(settled.where(~is_open))
        undecided = settled.where(is_open).withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
        shards = math.ceil(shards / FAN_IN)
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    copies = F.when(F.col("size") > 0, F.col("base") + (F.col("chance") / ONE).cast("long")).otherwise(0)
    return every.select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"),
        *([F.col("row").alias(row_col)] if row_col else []),
    )
