"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spokestat.session import materialize


def join_groups(parent: dict[int, int], a: int, b: int) -> bool:
    """Union-find: put the groups of two nodes under the least of them; False if they were one group already."""

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    a, b = root(a), root(b)
    parent[max(a, b)] = min(a, b)
    return a != b


def _forest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over each batch of links: every node but the least of its group links to that one."""
    for links in batches:
        parent: dict[int, int] = {}
        for a, b in zip(links["high"], links["low"]):
            join_groups(parent, a, b)
        pairs = []
        for node in sorted(parent):  # a parent is less than its node, so it points to its root by now
            parent[node] = parent[parent[node]]
            pairs.append((node, parent[node]))
        yield pd.DataFrame([(n, r) for n, r in pairs if n != r], columns=["high", "low"], dtype="int64")


def _state(links: DataFrame) -> Row:
    """Count and check sum of a set of links; they stay the same once nothing moves."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The least id that each linked id can reach.

    ``links`` has the long columns ``a`` and ``b``; links to itself or with a
    null are ignored. Returns ``id`` and ``component``, one row for each id that
    has a link to another.

    Tasks first thin out their links with union-find. Then, in turns, each id
    passes the least id that it knows to its larger and to its smaller
    neighbours, until all links point to the least id of their component. A hub
    with very many links is an ordinary join key, which adaptive execution splits.
    """
    ordered = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    now = materialize(ordered.mapInPandas(_forest, "high long, low long").distinct(), "links")
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        larger = now.join(least.withColumnRenamed("high", "low"), "low").select("high", F.col("least").alias("low"))
        # An id whose neighbours are all larger is already what they link to.
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        merged = least.withColumnRenamed("least", "low").unionByName(smaller).where(F.col("high") != F.col("low")).distinct()
        now = materialize(merged, "links")
        before, state = state, _state(now)
        if state == before:
            return now.select(F.col("high").alias("id"), F.col("low").alias("component"))
