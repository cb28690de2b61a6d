"""Exact search for the vectors with the highest inner products.

Every vector's distances to a few pivots are known. By the triangle inequality
they bound how near a query can be to a vector, and so their inner product.
Vectors are looked at in the order of these bounds, and a query stops as soon
as no bound left reaches its results so far: nothing can be missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.vectors import LOWEST, inner_products, pack_blocks, size_of, visit_all, whole_vector

RESULT = "query_id long, rank int, vec_id long, score long"


def choose_pivots(vectors: DataFrame, n: int, width: int) -> np.ndarray:
    """Up to ``n`` distinct vectors out of 4 ``n``, picked by a hash of their components."""
    picked = vectors.orderBy(F.xxhash64("vector", "vec_id")).limit(4 * n).select("vector").collect()
    return np.unique([r.vector + [0.0] * (width - len(r.vector)) for r in picked], axis=0)[:n]


class Shard:
    """A part of all vectors, in leaves of rows that lie alike to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        low, high = self.distances(vectors, pivots)
        order = np.lexsort((low.min(axis=1), low.argmin(axis=1)))
        self.ids, self.vectors, self.pivots = ids[order], vectors[order], pivots
        self.heads = np.arange(0, len(ids), max(64, len(ids) // 256))
        self.ends = np.append(self.heads[1:], len(ids))
        self.low = np.minimum.reduceat(low[order], self.heads)
        self.high = np.maximum.reduceat(high[order], self.heads)
        self.norm = np.maximum.reduceat(np.square(self.vectors).sum(axis=1), self.heads)

    @staticmethod
    def distances(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest that each distance can be, given how it is rounded."""
        squares = np.square(vectors).sum(axis=1)[:, None] + np.square(pivots).sum(axis=1)
        apart, error = squares - 2 * vectors @ pivots.T, 1e-15 * (vectors.shape[1] + 8) * squares
        return np.sqrt(np.maximum(apart - error, 0)), np.sqrt(np.maximum(apart + error, 0))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have in each leaf."""
        low, high = self.distances(queries, self.pivots)
        apart = np.zeros((len(queries), len(self.heads)))
        for p in range(len(self.pivots)):
            np.maximum(apart, self.low[:, p] - high[:, p, None], out=apart)
            np.maximum(apart, low[:, p, None] - self.high[:, p], out=apart)
        squares = np.square(queries).sum(axis=1)[:, None] + self.norm
        return np.maximum((squares - np.square(apart)) / 2 + 1 + 1e-9 * squares, LOWEST)  # room for rounding

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's best ``k`` rows; a score of ``LOWEST`` fills up."""
        upper = self.bounds(queries)
        most = np.sqrt(np.square(queries).sum(axis=1).max() * self.norm)
        order = np.argsort(-upper, axis=1)
        best = np.full((len(queries), k), LOWEST)
        named = np.full((len(queries), k), np.iinfo(np.int64).max)
        open_ = np.arange(len(queries))
        for turn in range(len(self.heads)):
            leaf = order[open_, turn]
            going = upper[open_, leaf] >= best[open_, -1]
            open_, leaf = open_[going], leaf[going]
            if not len(open_):
                break
            for x in np.unique(leaf):
                rows, own = slice(self.heads[x], self.ends[x]), open_[leaf == x]
                score = inner_products(queries[own], self.vectors[rows], most[x])
                score[ids[own, None] == self.ids[rows]] = LOWEST
                better = score.max(axis=1) >= best[own, -1]
                own, score = own[better], score[better]
                every = np.concatenate([best[own], score], axis=1)
                name = np.concatenate([named[own], np.broadcast_to(self.ids[rows], score.shape)], axis=1)
                first = np.lexsort((name, ~every), axis=1)[:, :k]
                best[own] = np.take_along_axis(every, first, 1)
                named[own] = np.take_along_axis(name, first, 1)
        return named, best


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, n_pivots: int = 32, scale: int = 256
) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    Takes ``vec_id`` and ``embedding``; ``is_query`` picks the queries by them.
    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score``. Vectors that are null or hold null or non-finite
    components take no part. A shorter vector counts as continued with zeros, an
    empty one as all zeros. Scores beyond 64 bits are given as the nearest 64-bit
    number. A query never finds a row with its own id. An id on several rows is one
    query, with the smallest of its vectors. Fewer rows than ``k`` give fewer
    results, an empty table none.

    Vectors are dealt over shards that fit in memory; blocks of queries visit every
    shard and take the best of what they find.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), whole_vector("embedding", scale).alias("vector"), is_query.alias("asks"))
    rows = rows.where("vec_id is not null and vector is not null")
    width, shards = size_of(rows)
    if not width:
        width = 1
    pivots = choose_pivots(rows, n_pivots, width)
    if not len(pivots):
        return rows.sparkSession.createDataFrame([], RESULT)

    def content(block: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(block["vec_id"], np.int64), np.frombuffer(block["vector"]).reshape(-1, width)

    def build(blocks: list[dict]) -> Shard:
        return Shard(*(np.concatenate(x) for x in zip(*map(content, blocks))), pivots)

    def ask(shard: Shard, block: dict) -> pa.RecordBatch:
        ids, own = content(block)
        named, best = shard.search(ids, own, k)
        found = best > LOWEST
        query = np.broadcast_to(ids[:, None], best.shape)[found]
        return pa.RecordBatch.from_pydict({"query_id": query, "vec_id": named[found], "score": best[found]})

    queries = rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = [pack_blocks(part.select("vec_id", "vector"), vector=(width, 0.0)) for part in (rows, queries)]
    found = visit_all(*blocks, shards, build, ask, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
