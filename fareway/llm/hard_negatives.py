"""Hard negatives for contrastive training, from candidate lists that clustered anchors share.

Anchors are clustered by direction. For each cluster the candidates are sorted once, by the
largest inner product that any vector within the cluster's angle can have with them. Every
member walks this list from the top. It stops where the bound falls below the least score it
still wants, so its result is exact, and the rest of the list is never looked at.

An anchor's positives are the rows of its label with the highest scores. Its negatives for a
positive are the best rows of other labels with a score within a stated range of the positive's.
Components become integers first, so scores are exact and ties are real: they go to the smaller id.

Candidates lie in blocks and anchors in parts, so a task's memory has a bound; only the best
rows of each block are gathered. Rows take no part if id, label or vector is null, if a
component is null or not finite, or if the vector's length is not the most common one. Of rows
with the same id one counts. Scores must fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.session import scratch_path

BLOCK, PART, TOGETHER = 16384, 4096, 64
#: Clusters are learned from at most so many anchors.
SAMPLE, CLUSTERS = 4096, 64


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector of integers) of the rows that take part."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("vector"))
    good = rows.where("vec_id is not null and label is not null and vector is not null").where(~F.exists("vector", bad))
    common = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (good.where(F.size("vector") == (common["n"] if common else 0))
            .select("vec_id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def directions(anchors: np.ndarray, seed: int = 3) -> np.ndarray:
    """Centres of clusters of anchors, as unit vectors."""
    units = _units(anchors.astype(float))
    count = min(CLUSTERS, max(1, int(np.sqrt(len(units) / 2))))
    centres = units[np.random.default_rng(seed).permutation(len(units))[:count]]
    for _ in range(8):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _units(sums), centres)
    return centres


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; floating point is used where it is exact."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64) if largest < 2**53 else left @ right.T


def walked(anchors: np.ndarray, candidates: np.ndarray, centres: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], float]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the candidates it met and their scores.

    ``wanted(anchor, met, scores)`` gives the least score that could still change the anchor's result.
    """
    units, lengths = _units(anchors.astype(float)), np.linalg.norm(anchors.astype(float), axis=1)
    sizes, cosines = np.linalg.norm(candidates.astype(float), axis=1), _units(candidates.astype(float)) @ centres.T
    cluster = (units @ centres.T).argmax(1)
    for number in np.unique(cluster):
        members = np.flatnonzero(cluster == number)
        widest = np.arccos(np.clip((units[members] @ centres[number]).min(), -1, 1))
        apart = np.arccos(np.clip(cosines[:, number], -1, 1))
        # Rounding errors of the angles are far below the margin.
        bound = sizes * np.minimum(np.cos(np.maximum(apart - widest, 0)) + 1e-6, 1)
        order = np.argsort(-bound)
        bound = np.append(bound[order], -np.inf)
        for begin in range(0, len(members), TOGETHER):
            live = members[begin:begin + TOGETHER]
            place, scores, end, step = np.arange(len(live)), np.empty((len(live), len(order)), np.int64), 0, 256
            while len(live):
                to = min(end + step, len(order))
                scores[place, end:to] = _products(anchors[live], candidates[order[end:to]])
                end, step = to, 2 * step
                done = np.zeros(len(live), bool)
                for i, anchor in enumerate(live):
                    row = scores[place[i], :end]
                    done[i] = end == len(order) or lengths[anchor] * bound[end] + 1 < wanted(anchor, order[:end], row)
                    if done[i]:
                        yield anchor, order[:end], row
                live, place = live[~done], place[~done]


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _least_of_best(scores: np.ndarray, count: int) -> float:
    return np.partition(scores, len(scores) - count)[len(scores) - count] if len(scores) >= count else -np.inf


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), vectors.reshape(len(table), -1)


def _same_label(anchors: pa.Table, rows: pa.Table) -> np.ndarray:
    """A number for each label, first those of the anchors and then those of the rows."""
    return pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks], pa.string()).combine_chunks().dictionary_encode().indices.to_numpy()


def _find_positives(centres: np.ndarray, count: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            (ids, vectors), (anchor_ids, anchor_vectors) = _columns(rows), _columns(anchors)
            labels = _same_label(anchors, rows)
            own, labels = labels[:len(anchors)], labels[len(anchors):]
            fits = lambda a, met: (labels[met] == own[a]) & (ids[met] != anchor_ids[a])
            wanted = lambda a, met, scores: _least_of_best(scores[fits(a, met)], count)
            for a, met, scores in walked(anchor_vectors, vectors, centres, wanted):
                at = np.flatnonzero(fits(a, met))
                at = at[_best(ids[met[at]], scores[at], count)]
                found += zip([anchor_ids[a]] * len(at), ids[met[at]], scores[at], strict=True)
        return pa.table([pa.array([r[i] for r in found], pa.int64()) for i in range(3)], ["anchor_id", "positive_id", "positive_score"])
    return search


def _find_negatives(centres: np.ndarray, count: int, low: int, high: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            (ids, vectors), (anchor_ids, anchor_vectors) = _columns(rows), _columns(anchors)
            labels = _same_label(anchors, rows)
            own, labels, positives = labels[:len(anchors)], labels[len(anchors):], anchors["positives"].to_pylist()
            fits = lambda scores, p: (low * p["positive_score"] <= 100 * scores) & (100 * scores <= high * p["positive_score"])

            def wanted(a: int, met: np.ndarray, scores: np.ndarray) -> float:
                others = scores[labels[met] != own[a]]
                return min(max(low * p["positive_score"] / 100, _least_of_best(others[fits(others, p)], count)) for p in positives[a])

            for a, met, scores in walked(anchor_vectors, vectors, centres, wanted):
                other = labels[met] != own[a]
                for p in positives[a]:
                    at = np.flatnonzero(other & fits(scores, p))
                    at = at[_best(ids[met[at]], scores[at], count)]
                    found += [(anchor_ids[a], p["positive_id"], i, p["positive_score"], s) for i, s in zip(ids[met[at]], scores[at], strict=True)]
        return pa.table([pa.array([r[i] for r in found], pa.int64()) for i in range(5)],
                        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return search


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vectors`` (vec_id, embedding, label).

    ``is_anchor`` picks the anchors by ``vec_id``. A negative's score lies between ``low`` and ``high``
    percent of the positive's. Components are multiplied by ``scale`` and rounded down.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "negatives")
    usable(vectors, scale).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    anchors = rows.where(is_anchor)
    sample = anchors.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()["vector"].to_pylist()
    centres = directions(np.array(sample)) if sample else np.zeros((1, 1))

    blocks, parts = (max(1, -(-x.count() // size)) for x, size in ((rows, BLOCK), (anchors, PART)))
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count).cast("long"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    listed = rows.withColumn("block", place(blocks)).withColumn("part", every(parts)).groupBy("block", "part")
    asked = lambda x: x.withColumn("part", place(parts)).withColumn("block", every(blocks)).groupBy("block", "part")

    found = listed.cogroup(asked(anchors)).applyInArrow(_find_positives(centres, positives), "anchor_id long, positive_id long, positive_score long")
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = (found.withColumn("n", best).where(F.col("n") <= positives)
              .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    anchors.join(chosen, "vec_id").write.parquet(f"{folder}/anchors")

    found = (listed.cogroup(asked(spark.read.parquet(f"{folder}/anchors")))
             .applyInArrow(_find_negatives(centres, negatives, low, high), "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
