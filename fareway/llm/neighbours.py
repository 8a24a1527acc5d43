"""Approximate nearest neighbours by inner product, by counting hash collisions.

Each random projection keeps a sorted array of all vectors' values. A query opens a
window around its own value in every array. A vector inside a window collides with the
query there, and one that collides in at least ``THRESHOLD`` of the arrays is a candidate.
As long as fewer than ``SHARE`` of the vectors (or 20 for each neighbour asked for) are candidates, all windows grow by the
same factor, which stands for a coarser hash without hashing anew. Exact inner products
of the candidates decide.

Vectors get one more component that makes all equally long, which turns the largest
inner product into the smallest distance. Blocks of vectors meet blocks of queries, so a
task's memory has a bound whatever the table's size; only the nearest of each block are
gathered. Vectors that are null, zero, or hold null or non-finite components take no part,
nor do vectors whose length is not the most common one. Ties go to the smaller id. A
repeated id is reported as often as it occurs, but asked for once, with its least vector.
An empty table has no neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS, THRESHOLD, SHARE = 160, 0.9, 0.03
BLOCK, QUERY_BLOCK = 16384, 4096
_FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of vectors that take part."""
    cast = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    good = cast.where(F.col("embedding").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    common = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (common["n"] if common else 0))


class Index:
    """Sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        norms = (self.vectors**2).sum(1)
        rng = np.random.default_rng(seed)
        self.axes = rng.standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        values = np.column_stack([self.vectors, np.sqrt(norms.max() - norms)]) @ self.axes
        self.order = np.argsort(values, axis=0).T.copy()
        self.values = np.take_along_axis(values.T, self.order, 1)
        self.unit = np.sqrt(norms.max())

    def windows(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where the windows of all queries begin and end in each sorted array, ever wider."""
        norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        centres = (queries / norms * self.unit @ self.axes[:-1]).T
        width = 0.0
        while True:
            yield tuple(np.array([v.searchsorted(c + shift) for v, c in zip(self.values, centres, strict=True)]).T for shift in (-width, width))
            width = width * 1.15 or 0.75 * self.unit

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the vectors that collide often enough in the narrowest windows that give ``wanted``, or all there are.

        Most queries need windows of about the same width. So each starts from the width
        of the one before, where fewer vectors are outside the windows than inside, and
        then widens or narrows them.
        """
        wanted, allowed = min(wanted, len(self.ids)), PROJECTIONS - THRESHOLD * PROJECTIONS
        wider, reached, level = self.windows(queries), [], 1

        def count(q: int, outer: int | None, inner: int) -> np.ndarray:
            """In how many arrays each vector is inside the outer windows, or anywhere, but outside the inner ones."""
            while len(reached) <= max(inner, outer or 0):
                reached.append(next(wider))
            low, high = (x[q].tolist() for x in reached[inner])
            first, last = ([0] * PROJECTIONS, [len(self.ids)] * PROJECTIONS) if outer is None else (x[q].tolist() for x in reached[outer])
            parts = [part for o, a, b, c, d in zip(self.order, first, low, high, last, strict=True) for part in (o[a:b], o[c:d])]
            return np.bincount(np.concatenate(parts), minlength=len(self.ids))

        for q in range(len(queries)):
            misses = count(q, None, level)
            found = np.flatnonzero(misses <= allowed)
            widen = len(found) < wanted
            while len(found) < wanted:
                misses -= count(q, level + 1, level)
                found, level = np.flatnonzero(misses <= allowed), level + 1
            while not widen and level > 1:
                misses += count(q, level, level - 1)
                fewer = np.flatnonzero(misses <= allowed)
                if len(fewer) < wanted:
                    break
                found, level = fewer, level - 1
            yield found

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and inner products of the ``k`` best candidates other than itself."""
        found = self.candidates(queries, max(int(SHARE * len(self.ids)), 20 * k))
        for query_id, query, at in zip(query_ids, queries, found, strict=True):
            at = at[self.ids[at] != query_id]
            scores = (self.vectors[at] * query).sum(1)
            best = np.lexsort((self.ids[at], -scores))[:k]
            yield self.ids[at][best], scores[best]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    return ids, table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` (vec_id, embedding) to each row that ``is_query`` picks."""
    known = usable(vectors).where("vec_id is not null")
    queries = known.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    total, asked = known.count(), queries.count()
    blocks, asking = -(-total // BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count).cast("long"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    rows = known.withColumn("block", place(blocks)).withColumn("asking", every(asking))
    asks = queries.withColumn("asking", place(asking)).withColumn("block", every(blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            index = Index(*_matrix(left))
            query_ids, queries = _matrix(right)
            for query_id, (ids, scores) in zip(query_ids, index.nearest(query_ids, queries, k), strict=True):
                found.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    found = rows.groupBy("block", "asking").cogroup(asks.groupBy("block", "asking")).applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
