"""Exact top-k search by inner product with ball trees and branch and bound.

Vectors are dealt out to shards, each with a ball tree. A block of queries goes
down a tree together: each query visits the child with the larger upper bound
first, and skips a ball whose bound is below its current k-th score. That score
starts from what the query has already found in a first shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, and queries broadcast at once. Both bound a task's memory.
SHARD_ROWS, BLOCK_QUERIES = 50_000, 10_000
LEAF = 128


@dataclass
class Ball:
    """The rows of a subtree, and a ball that holds them."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def ball_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Split at the median of the direction between two far apart vectors until leaves are small."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    apart = np.linalg.norm(own - centre, axis=1)
    ball = Ball(rows, centre, float(apart.max()))
    if len(rows) > LEAF and ball.radius > 0:
        far = own[apart.argmax()]
        other = own[np.linalg.norm(own - far, axis=1).argmax()]
        order = np.argsort(own @ (other - far), kind="stable")
        half = len(rows) // 2
        ball.children = [ball_tree(vectors, rows[part]) for part in (order[:half], order[half:])]
    return ball


class Search:
    """Best ``k`` of one shard for a block of queries; ids ascend with the rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.vectors, self.query_ids, self.queries, self.k = ids, vectors, query_ids, queries, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.least = least  # of each query: a score that k vectors reach
        self.scores = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), len(ids))

    def run(self) -> pd.DataFrame:
        if len(self.ids):
            self._visit(ball_tree(self.vectors), np.arange(len(self.queries)))
        query, place = np.nonzero(self.rows < len(self.ids))
        found = self.ids[self.rows[query, place]]
        return pd.DataFrame({"query_id": self.query_ids[query], "vec_id": found, "score": self.scores[query, place].astype(np.int64)})

    def _bound(self, ball: Ball, who: np.ndarray) -> np.ndarray:
        # Sums of floats may come out a little low; ties must be visited too.
        bound = self.queries[who] @ ball.centre + self.norms[who] * ball.radius
        return bound + 1e-9 * (np.abs(bound) + self.norms[who] * (np.linalg.norm(ball.centre) + ball.radius)) + 1e-6

    def _visit(self, ball: Ball, who: np.ndarray) -> None:
        if not len(who):
            return
        if not ball.children:
            self._leaf(ball, who)
            return
        left, right = ball.children
        bounds = self._bound(left, who), self._bound(right, who)
        left_first = bounds[0] >= bounds[1]
        for child, bound, now in ((left, bounds[0], left_first), (right, bounds[1], np.full(len(who), True)), (left, bounds[0], ~left_first)):
            reach = np.maximum(self.least[who], self.scores[who, -1])
            self._visit(child, who[now & (bound >= reach)])

    def _leaf(self, ball: Ball, who: np.ndarray) -> None:
        scores = self.queries[who] @ self.vectors[ball.rows].T
        scores[self.query_ids[who][:, None] == self.ids[ball.rows][None, :]] = -np.inf
        rows = np.where(np.isfinite(scores), ball.rows, len(self.ids))
        scores, rows = np.hstack([self.scores[who], scores]), np.hstack([self.rows[who], rows])
        best = np.lexsort((rows, -scores), axis=1)[:, : self.k]
        self.scores[who], self.rows[who] = np.take_along_axis(scores, best, 1), np.take_along_axis(rows, best, 1)


def whole_vectors(vectors: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors with each component x turned into ``floor(scale * x)``; those that are
    null or hold a null or non-finite component are left out."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("double"))
    return vectors.where(x.isNotNull() & finite & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))


def top_inner_products(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query vector.

    ``vectors`` has ``id`` (long) and ``vector`` (whole numbers; products must
    stay below 2^53, within which they are exact); ``is_query`` is a condition
    on ``id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id, a query never finds its own id, and with fewer
    candidates there are fewer rows. Vectors of another length than the query's
    don't take part for it. Rows that repeat an id count once, with the least of their
    vectors (of each length). No queries, no rows.

    Each block of queries is broadcast, so blocks, not their number, bound the
    memory; a task holds one shard.
    """
    spark = vectors.sparkSession
    sized = vectors.withColumn("length", F.size("vector"))
    counts = sized.groupBy().agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries")).first()
    shards = max(1, math.ceil(counts["n"] / SHARD_ROWS))
    blocks = max(1, math.ceil(counts["queries"] / BLOCK_QUERIES))
    dealt = sized.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    result = None
    for block in range(blocks):
        own = sized.where(is_query & (F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)) == block)).toPandas()
        found = _search_shards(dealt.where(F.col("shard") == 0), own, {}, k)
        if shards > 1:
            first = found.toPandas()  # k rows at most for each query of the block
            full = first.groupby("query_id")["score"].agg(["min", "size"])
            least = full.loc[full["size"] >= k, "min"].to_dict()
            found = spark.createDataFrame(first, found.schema).unionByName(_search_shards(dealt.where(F.col("shard") > 0), own, least, k))
        result = found if result is None else result.unionByName(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _one_each(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows in order of id; of several with one id, that with the least vector."""
    again = rows["id"].duplicated(keep=False)
    if again.any():
        least = rows[again].assign(order=rows["vector"][again].map(tuple)).sort_values(["id", "order"]).drop(columns="order")
        rows = pd.concat([rows[~again], least.drop_duplicates("id")])
    return rows.sort_values("id")


def _search_shards(dealt: DataFrame, queries: pd.DataFrame, least: dict[int, int], k: int) -> DataFrame:
    """Each shard's best ``k`` for each query, leaving out what can't beat ``least``."""
    by_length = {
        length: (own["id"].to_numpy(), np.stack(own["vector"].to_numpy()), np.array([least.get(i, -np.inf) for i in own["id"]], float))
        for length, own in ((length, _one_each(own)) for length, own in queries.groupby("length"))
    }
    shared = dealt.sparkSession.sparkContext.broadcast(by_length)

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[1] not in shared.value:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        rows = _one_each(rows)
        return Search(rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()), *shared.value[key[1]], k).run()

    return dealt.groupBy("shard", "length").applyInPandas(search, "query_id long, vec_id long, score long")
