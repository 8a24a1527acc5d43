"""Near-duplicate documents, by ProbMinHash signatures of weighted word shingles.

A document's shingles are its runs of five words, weighted by one plus the logarithm
of their count. Every shingle sends arrivals of a Poisson process, whose rate is its
weight, to random registers, and a register keeps its first arrival. Two documents
agree in a register with the probability Jaccard similarity of their weights. As only
first arrivals count, a document's processes stop at a time by which all its registers
are most likely filled, and go on only if they are not.

Documents with equal words form one class at once, whatever their number. Classes that
share a band of registers are linked if the exact Jaccard similarity of their distinct
shingles reaches the threshold; ``similar`` finds all these links without comparing all
pairs. Groups are the connected components.

A document with fewer than five words has one shingle. One without words (null or empty
text) or with a null id is a group of its own. Repeated rows get the same group. Different
texts under one id count as parts of one document, which links all that is like any of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.similar import shared_bands, similar_groups
from fareway.llm.words import Words, mix, shingles_of, slices, words_of
from fareway.session import scratch_path

SHINGLE = 5
BANDS, ROWS = 28, 7
REGISTERS = BANDS * ROWS


def weighted(shingles: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and weight of every distinct shingle of every text."""
    text = shingles.text
    order = np.lexsort((shingles.hashes, text))
    text, hashes = text[order], shingles.hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])[:len(text)])
    return text[new], hashes[new], 1 + np.log(np.diff(np.append(new, len(text))))


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int, until: float = 1.0) -> np.ndarray:
    """The shingle that arrives first in each register of each text; 0 for a text without shingles."""
    total = np.bincount(text, weights, texts)
    horizon = until * REGISTERS * (np.log(REGISTERS) + 4) / np.maximum(total, 1e-9)
    first = np.full(texts * REGISTERS, np.inf)
    arrivals, live, time, made, block = [], np.arange(len(text)), np.zeros(len(text)), 0, 1
    while len(live):
        step = np.arange(made, made + block, dtype=np.uint64) * np.uint64(2)
        drawn = mix(hashes[live, None] + (step + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weights[live, None]
        at = time[:, None] + np.cumsum(gaps, 1)
        row, column = np.nonzero(at <= horizon[text[live], None])
        register = mix(drawn[row, column] ^ np.uint64(0xA5A5A5A5A5A5A5A5)) % np.uint64(REGISTERS)
        place = text[live[row]] * REGISTERS + register.astype(np.int64)
        np.minimum.at(first, place, at[row, column])
        arrivals.append((place, at[row, column], hashes[live[row]]))
        going = at[:, -1] <= horizon[text[live]]
        live, time, made, block = live[going], at[going, -1], made + block, min(2 * block, 256)
    found = np.zeros(texts * REGISTERS, np.uint64)
    for place, at, shingle in arrivals:
        won = first[place] == at
        found[place[won]] = shingle[won]
    found = found.reshape(texts, REGISTERS)
    late = np.isinf(first).reshape(texts, REGISTERS).any(1) & (total > 0)
    if late.any():
        again = late[text]
        number = np.cumsum(late) - 1
        found[late] = signatures(number[text[again]], hashes[again], weights[again], int(late.sum()), 2 * until)
    return found


def bands_of(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    grouped = signature.reshape(len(signature), BANDS, ROWS)
    hashed = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), grouped.shape[:2])
    for row in range(ROWS):
        hashed = mix(hashed * np.uint64(3) + grouped[:, :, row])
    return hashed.astype(np.int64)


def _sign(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part["text"])
            bands = bands_of(signatures(*weighted(shingles_of(words, SHINGLE)), part.num_rows))
            keys = [hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
                    for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            full = np.array([k is not None for k in keys])
            yield pa.record_batch([part["doc_id"], pa.array(keys, pa.binary()),
                                   pa.ListArray.from_arrays(np.append(0, np.cumsum(full * BANDS)).astype(np.int32), bands[full].ravel())],
                                  ["doc_id", "key", "bands"])


def _shingle_sets(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            shingles = shingles_of(words_of(part["text"]), SHINGLE)
            sets = [np.unique(shingles.hashes[a:b].astype(np.uint32)).tobytes()
                    for a, b in zip(shingles.first[:-1], shingles.first[1:], strict=True)]
            yield pa.record_batch([part["doc_id"], pa.array(sets, pa.binary())], ["node", "shingles"])


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, group_id, group_size) for every row of ``docs`` (doc_id, text).

    ``group_id`` is the least ``doc_id`` of the group.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "near-duplicates")
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sign, "doc_id long, key binary, bands array<long>")
     .write.parquet(f"{folder}/signatures"))
    signed = spark.read.parquet(f"{folder}/signatures")
    classes = signed.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    members = classes.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = shared_bands(members, f"{folder}/bands")
    # Always by a shuffle, as the texts to compare grow with the corpus.
    (docs.select(F.col("doc_id").cast("long"), "text").join(shared.select(F.col("node").alias("doc_id")).distinct().hint("merge"), "doc_id")
     .mapInArrow(_shingle_sets, "node long, shingles binary").write.parquet(f"{folder}/sets"))
    groups = similar_groups(shared, spark.read.parquet(f"{folder}/sets"), threshold, folder)

    named = (classes.select("key", "node").join(groups, "node", "left")
             .select("key", F.coalesce("component", "node").alias("group_id")))
    placed = signed.select("doc_id", "key").join(named, "key", "left").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("group_id"))
    sizes = placed.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return placed.join(sizes, "group_id", "left").select("doc_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size"))
