"""Links between all sets that share a band and are alike, without listing all pairs.

The sets of a band are compared with one of them, its hub, and those that are alike are
linked to it. That would miss a set that is not like the hub, but like one that is. Two
such sets differ from the hub in the same shingles: if ``u`` is like ``v`` but not like
the hub, then the shingles in which ``u`` and the hub differ and those in which ``v`` and
the hub differ have more than a known number in common. So the first few of them, in an
order that is the same for all sets of a hub, hold a common one, and a join on these finds
every such pair.

Few other pairs meet if the hub is the text that others were copied from, and if the first
shingles are those that few sets have or lack. Both follow from a table of ``CELLS`` counts,
which tells roughly how many sets hold a shingle. It decides the work, but never the result.
The join also compares 128 bits of each pair: a set's shingles each flip one, so two sets
differ in at least as many shingles as bits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fareway.llm.components import connected_components

CELLS = 1 << 16


@F.arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact Jaccard similarity of two sets kept as sorted unsigned 32-bit integers."""
    def of(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        common = len(np.intersect1d(x, y, assume_unique=True))
        return common / max(1, len(x) + len(y) - common)

    return pa.array([of(a.as_py(), b.as_py()) for a, b in zip(left, right, strict=True)], pa.float64())


def _count_cells(batches):
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        counts += np.bincount(np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.uint32) % CELLS, minlength=CELLS)
    cells = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """About how many of ``sets`` hold a shingle, by the shingle's cell."""
    found = sets.select("shingles").mapInArrow(_count_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def _commonness(counts: np.ndarray):
    """How common each set's shingles are; a text has the most common ones if others were copied from it."""
    weights = np.log1p(counts)

    def of(batches):
        for batch in batches:
            sizes = [len(s) // 4 for s in batch["shingles"].to_pylist()]
            shingles = np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.uint32)
            total = np.append(0, np.cumsum(weights[shingles % CELLS]))[np.append(0, np.cumsum(sizes))]
            yield pa.record_batch([batch["node"], pa.array(np.diff(total) / np.maximum(sizes, 1))], ["node", "common"])
    return of


def against_hub(own: np.ndarray, hub: np.ndarray, threshold: float, counts: np.ndarray) -> tuple[bool, np.ndarray, int]:
    """Whether a set is like its hub, the shingles by which sets like it are found, and how many of them do for a partner unlike the hub."""
    new, gone = np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)
    alike = (len(own) - len(new)) / max(1, len(hub) + len(new)) >= threshold
    new, gone = new[np.argsort(counts[new % CELLS], kind="stable")], gone[np.argsort(-counts[gone % CELLS], kind="stable")]
    # Sets like this one differ from it in fewer shingles than this.
    every = math.floor(len(own) * (1 - threshold) / threshold + 1e-6) + 1
    # A partner that is not like the hub shares over half of the differences, but for their sizes.
    differ, longer = len(new) + len(gone), len(hub) - len(own)
    some = min(every, max(0, differ - math.floor((differ + longer * (1 - threshold) / (1 + threshold) - 1e-6 * abs(longer)) / 2)))
    return alike, np.concatenate([new, gone])[:some if alike else every], some


def flipped(shingles: np.ndarray) -> np.ndarray:
    """128 bits as two integers, each shingle flipping one."""
    odd = np.bincount(shingles % 128, minlength=128) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


_COMPARED = "node long, hub long, alike boolean, marks array<long>, some int, size int, low long, high long"


def _against_hubs(threshold: float, counts: np.ndarray):
    def compare(batches):
        for batch in batches:
            sets = [(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)) for x, y in zip(batch["x"], batch["y"], strict=True)]
            found = [against_hub(own, hub, threshold, counts) for own, hub in sets]
            bits = np.array([flipped(own) for own, _ in sets], np.int64).reshape(-1, 2)
            yield pa.record_batch([batch["a"], batch["b"], pa.array([alike for alike, _, _ in found], pa.bool_()),
                                   pa.array([marks.astype(np.int64) for _, marks, _ in found], pa.list_(pa.int64())), pa.array([some for _, _, some in found], pa.int32()),
                                   pa.array([len(own) for own, _ in sets], pa.int32()), pa.array(bits[:, 0]), pa.array(bits[:, 1])],
                                  ["node", "hub", "alike", "marks", "some", "size", "low", "high"])
    return compare


#: Whether two sets ``one`` and ``other`` with these sizes and bits can reach the similarity.
_MAY_BE_ALIKE = """
bit_count(one.low ^ other.low) + bit_count(one.high ^ other.high) <= (one.size + other.size) * {differ} + 1e-6
and least(one.size, other.size) >= greatest(one.size, other.size) * {threshold} - 1e-6
"""


def shared_bands(members: DataFrame, path: str) -> DataFrame:
    """The rows of ``members`` (node, band) whose band has several nodes, written once."""
    several = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members.join(several.select("band"), "band").write.parquet(path)
    return members.sparkSession.read.parquet(path)


def similar_groups(shared: DataFrame, sets: DataFrame, threshold: float, folder: str) -> DataFrame:
    """(node, component) for the nodes linked to others.

    ``shared`` comes from ``shared_bands``, and ``sets`` (node, shingles) holds the set of
    each of its nodes. Nodes that share a band are linked if their sets have at least the
    Jaccard similarity ``threshold``.
    """
    spark, counts = shared.sparkSession, shingle_counts(sets)
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    common = sets.mapInArrow(_commonness(counts), "node long, common double")
    hubs = shared.join(common, "node").groupBy("band").agg(F.max_by("node", F.struct("common", "node")).alias("hub"))
    pairs = shared.join(hubs, "band").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    pairs.join(left, "a").join(right, "b").mapInArrow(_against_hubs(threshold, counts), _COMPARED).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    marked = compared.select("node", "hub", "alike", "some", "size", "low", "high", F.posexplode("marks").alias("place", "mark"))
    one, other = marked.where("not alike").alias("one"), marked.where("place < some").alias("other")
    meet = "one.hub = other.hub and one.mark = other.mark and (other.alike or (one.place < one.some and one.node < other.node)) and"
    found = one.join(other, F.expr(meet + _MAY_BE_ALIKE.format(threshold=threshold, differ=(1 - threshold) / (1 + threshold))))
    others = found.select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct()
    others.join(left, "a").join(right, "b").where(jaccard("x", "y") >= threshold).select("a", "b").write.parquet(f"{folder}/others")
    return connected_components(compared.where("alike").select(F.col("node").alias("a"), F.col("hub").alias("b")).union(spark.read.parquet(f"{folder}/others")))
