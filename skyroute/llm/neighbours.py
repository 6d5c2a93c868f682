"""Nearest neighbours by inner product with vantage-point trees, one per shard of the vectors.

Inner products are no distances, so each tree adds one coordinate that gives all its vectors the
same length; among those, the nearest in Euclidean distance has the largest inner product with a
query. Distances only rule vectors out; what is kept is decided by the inner products themselves. A tree splits the vectors of a shard by their distance to a vantage point. The triangle
inequality tells which half cannot hold a neighbour nearer than those found; ``factor`` shrinks the
margin it leaves. With 1 the search is exact, and smaller factors skip more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAF = 512


class Best:
    """The ``k`` best rows of ``vectors`` found so far for each query: largest inner product, then smallest row."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.queries, self.vectors, self.k = queries, vectors, k
        self.score = np.full((len(queries), k), -np.inf)
        self.row = np.full((len(queries), k), len(vectors))

    def offer(self, q: np.ndarray, rows: np.ndarray) -> None:
        """Let the queries ``q`` choose among ``rows`` too."""
        score = np.concatenate((self.score[q], self.queries[q] @ self.vectors[rows].T), axis=1)
        row = np.concatenate((self.row[q], np.broadcast_to(rows, (len(q), len(rows)))), axis=1)
        pick = np.argpartition(-score, self.k - 1, axis=1)[:, : self.k]
        last = np.take_along_axis(score, pick, 1).min(axis=1, keepdims=True)
        # Where more rows tie at the last place than have room, their order decides.
        tied = np.flatnonzero((score >= last).sum(axis=1) > self.k)
        pick[tied] = np.lexsort((row[tied], -score[tied]), axis=1)[:, : self.k]
        self.score[q], self.row[q] = np.take_along_axis(score, pick, 1), np.take_along_axis(row, pick, 1)


class VantageTree:
    """Search tree over ``rows`` of the vectors, at ``points`` of the unit sphere."""

    def __init__(self, rows: np.ndarray, points: np.ndarray, leaf: int = LEAF) -> None:
        self.rows, self.points, self.leaf = rows, points, leaf
        self.root = self.build(np.arange(len(points)))

    def build(self, at: np.ndarray) -> tuple:
        if len(at) <= self.leaf:
            return (at,)
        spread = self.points[at] - self.points[at].mean(axis=0)
        vantage = at[np.argmax(np.einsum("ij,ij->i", spread, spread))]
        away = np.sqrt(np.sum((self.points[at] - self.points[vantage]) ** 2, axis=1))
        order = np.argsort(away, kind="stable")
        half = len(at) // 2
        return vantage, away[order[half]], self.build(at[order[:half]]), self.build(at[order[half:]])

    def search(self, best: Best, queries: np.ndarray, lengths: np.ndarray, factor: float) -> None:
        """Improve ``best``. ``queries`` are points, ``lengths`` turn the cosine of an angle into a score."""

        def visit(node: tuple, q: np.ndarray) -> None:
            if not len(q):
                return
            if len(node) == 1:
                best.offer(q, self.rows[node[0]])
                return
            vantage, border, near, far = node
            margin = np.sqrt(np.sum((queries[q] - self.points[vantage]) ** 2, axis=1)) - border
            inside = margin < 0
            visit(near, q[inside])
            visit(far, q[~inside])
            # As far as a row may lie to match the worst one kept, with room for rounding.
            reach = np.sqrt(np.maximum(0, 2 - 2 * best.score[q].min(axis=1) / lengths[q]) + 1e-12)
            open_ = np.abs(margin) * (1 - 1e-9) <= factor * reach
            visit(far, q[inside & open_])
            visit(near, q[~inside & open_])

        visit(self.root, np.arange(len(queries)))


def lengths_of(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, also of vectors whose squares are beyond the range of numbers."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    return np.sqrt(np.sum((vectors / largest) ** 2, axis=1)) * largest[:, 0]


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple:
    """(query position, id, inner product) of up to ``k`` best rows of the shard for each query.

    Vectors within a factor of two in length share a tree, the longest first. So a single very long one
    neither blurs the distances of the others nor keeps their trees from being pruned.
    """
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    group = group.reshape(-1)
    # Equal vectors become one row; rows are numbered by their smallest id, which decides ties.
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    by_id = np.argsort(least)
    distinct, group = distinct[by_id], np.argsort(by_id)[group]
    order = np.lexsort((ids, group))
    first = np.searchsorted(group[order], np.arange(len(distinct) + 1))
    lengths, asked = lengths_of(distinct), lengths_of(queries)
    directions = np.column_stack((queries / asked[:, None], np.zeros(len(queries))))
    # One more than asked for, as a query may meet its own vector.
    best = Best(queries, distinct, k + 1)
    band = np.frexp(lengths)[1]
    for n in np.unique(band)[::-1]:
        rows = np.flatnonzero(band == n)
        longest = lengths[rows].max()
        points = distinct[rows] / longest
        points = np.column_stack((points, np.sqrt(np.maximum(0, 1 - np.sum(points**2, axis=1)))))
        VantageTree(rows, points).search(best, directions, asked * longest, factor)
    q, at = np.nonzero(best.row < len(distinct))
    row = best.row[q, at]
    copies = np.minimum(first[row + 1] - first[row], k + 1)
    score = np.sum(queries[q] * distinct[row], axis=1)
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    q, score, found = np.repeat(q, copies), np.repeat(score, copies), ids[order[np.repeat(first[row], copies) + nth]]
    keep = found != query_ids[q]
    q, score, found = q[keep], score[keep], found[keep]
    order = np.lexsort((found, -score, q))
    q, score, found = q[order], score[order], found[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], found[best], score[best]


def nearest(
    table: DataFrame, is_query, *, k: int = 20, factor: float = 1.0, key: str = "vec_id", vector: str = "embedding",
    shard_rows: int = 16_384, block_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` rows of largest inner product for each row of ``table`` where ``is_query`` holds.

    Returns (query_id, rank, key, score), nearest first, ties to the smaller key; a row is never its
    own neighbour. Scores are inner products of the given vectors in double precision. Vectors that
    are NULL, zero, of another length than most, or with NULL or non-finite parts take no part. Of
    rows that repeat a key, the one with the smallest vector counts. Shards and blocks of queries are
    dealt by a hash and hold about ``shard_rows`` and ``block_rows`` rows; every block meets every shard.
    """
    parts = F.col("_v")
    rows = table.select(F.col(key).cast("long").alias("_id"), F.col(vector).cast("array<double>").alias("_v"), is_query.alias("_q"))
    rows = rows.where(
        F.col("_id").isNotNull() & parts.isNotNull()
        & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(parts, lambda x: x != 0)
    )
    rows = rows.groupBy("_id").agg(F.min("_v").alias("_v"), F.max("_q").alias("_q"))
    widths = rows.groupBy(F.size("_v").alias("w")).agg(F.count("*").alias("n"), F.count_if("_q").alias("q")).orderBy(F.desc("n"), "w").limit(1).collect()
    width, n, asked = widths[0] if widths else (0, 0, 0)
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-asked // block_rows))
    rows = rows.where(F.size("_v") == width)
    deal = lambda count: F.pmod(F.xxhash64("_id"), F.lit(count)).cast("int")
    everywhere = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    indexed = rows.select(deal(shards).alias("shard"), everywhere(blocks).alias("block"), "_id", "_v")
    queries = rows.where("_q").select(everywhere(shards).alias("shard"), deal(blocks).alias("block"), "_id", "_v")

    def matrix(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return side.column("_id").to_numpy(), side.column("_v").combine_chunks().flatten().to_numpy().reshape(-1, width)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        asking = matrix(block) if len(block) else None
        q, found, score = search_shard(*matrix(shard), *asking, k, factor) if asking and len(shard) else empty
        return pa.table({"query_id": asking[0][q] if asking else empty[0], key: found, "score": score})

    found = indexed.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(
        search, T.StructType([T.StructField("query_id", T.LongType()), T.StructField(key, T.LongType()), T.StructField("score", T.DoubleType())]))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", key, "score")
