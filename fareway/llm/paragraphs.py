"""Passages that repeat across documents, also when embedded in other text.

Texts are cut into paragraphs at ends of sentences and lines; shorter pieces join the
next until a paragraph has ``LEAST_WORDS`` words. Cuts depend on nearby text only, so a
passage gets the same paragraphs wherever it stands, but for its edges. Paragraphs with
equal words are one class. Each class keeps the least hash of its five-word shingles
under each of ``BANDS`` hash functions as bands of one row, which joins almost all pairs
of similarity 0.8. Classes that share a band are linked if their exact Jaccard similarity
reaches the threshold; ``similar`` finds all these links without comparing all pairs.
Groups are the connected components.

A passage copied from the middle of a sentence, or without marks, has other paragraphs
than its source. So texts are also cut into shorter pieces, at the places whose score is
the least within ``REACH`` words. The score follows from the two words at the place, and
ends of sentences come first, so pieces inside a passage depend on its own words alone.
Pieces are classes only by equal words, together with the paragraphs.

Neighbouring repeated paragraphs and pieces of a document make a run; runs with fewer than
``least_run`` words, such as common headings and licence lines, are left alone. Null and
empty texts have no paragraphs, and a repetition within one document does not count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fareway.llm.near_duplicates import SHINGLE
from fareway.llm.similar import shared_bands, similar_groups
from fareway.llm.words import Words, hash_runs, mix, shingles_of, slices, text_bytes, words_of
from fareway.session import scratch_path

LEAST_WORDS = 10
BANDS = 3
REACH = 5
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def sentence_ends(texts: pa.Array, words: Words) -> np.ndarray:
    """Whether a sentence or line ends before each word, and after the last, over all texts on end."""
    ended = np.append(0, np.cumsum(_ENDS[text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))[0]]))
    breaks = np.zeros(len(words.hashes) + 1, bool)
    breaks[1:-1] = ended[words.starts[1:]] > ended[words.ends[:-1]]
    return breaks


def cut(breaks: np.ndarray, words: Words) -> np.ndarray:
    """The word positions at which paragraphs end, over all texts on end."""
    last = np.zeros(len(breaks), bool)
    last[words.first[1:]] = True
    places, ends, before = np.flatnonzero(breaks | last), [0], 0
    for place, final in zip(places.tolist(), last[places].tolist(), strict=True):
        if final or place - before >= LEAST_WORDS:
            ends.append(place)
            before = place
    return np.unique(ends)


def cut_by_words(breaks: np.ndarray, words: Words) -> np.ndarray:
    """The word positions at which pieces end, over all texts on end."""
    text, score = words.text, mix(np.append(np.uint64(0), words.hashes[:-1]) * np.uint64(3) + words.hashes) >> np.uint64(1)
    score[~breaks[:-1]] |= np.uint64(1 << 63)
    score[words.first[:-1][np.diff(words.first) > 0]] = np.uint64(2**64 - 1)
    least = np.ones(len(score), bool)
    for step in range(1, REACH + 1):
        apart = text[step:] != text[:-step]
        least[step:] &= apart | (score[step:] < score[:-step])
        least[:-step] &= apart | (score[:-step] <= score[step:])
    place = np.arange(len(score))
    least &= (place - words.first[text] >= SHINGLE) & (words.first[text + 1] - place >= SHINGLE)
    return np.unique(np.concatenate([np.flatnonzero(least), words.first]))


def _rows(part: pa.RecordBatch, words: Words, begin: np.ndarray, end: np.ndarray, bands: pa.Array, sets: pa.Array) -> pa.RecordBatch:
    text = words.text[begin]
    return pa.record_batch([part["doc_id"].take(pa.array(text)), pa.array(begin - words.first[text]), pa.array(end - words.first[text]),
                            pa.array(hash_runs(words.hashes, begin, end).astype(np.int64)), bands, sets],
                           ["doc_id", "first_word", "end_word", "key", "bands", "shingles"])


def _nothing(count: int) -> tuple[pa.Array, pa.Array]:
    """No bands and no shingles, for rows that need none."""
    return pa.nulls(count, pa.list_(pa.int64())), pa.nulls(count, pa.binary())


def _paragraphs(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part["text"])
            if not len(words.hashes):
                continue
            breaks = sentence_ends(part["text"], words)
            ends, others = cut(breaks, words), cut_by_words(breaks, words)
            begin, end = ends[:-1], ends[1:]
            # A piece that is a paragraph is there already.
            new = ~np.isin(others[:-1] * len(breaks) + others[1:], begin * len(breaks) + end) & (np.diff(others) >= SHINGLE)
            if new.any():
                yield _rows(part, words, others[:-1][new], others[1:][new], *_nothing(int(new.sum())))
            long = end - begin >= SHINGLE
            begin, end = begin[long], end[long]
            if not len(begin):
                continue
            # Equal paragraphs of a slice need their bands and shingles only once.
            first = np.zeros(len(begin), bool)
            first[np.unique(hash_runs(words.hashes, begin, end), return_index=True)[1]] = True
            if not first.all():
                yield _rows(part, words, begin[~first], end[~first], *_nothing(int((~first).sum())))
            begin, end = begin[first], end[first]
            text, grams = words.text[begin], shingles_of(words, SHINGLE)
            low = grams.first[text] + begin - words.first[text]
            high = low + end - begin - SHINGLE + 1
            edges = np.column_stack([low, high]).ravel()
            bands = [np.minimum.reduceat(np.append(mix(grams.hashes + np.uint64(band << 40)), np.uint64(0)), edges)[::2] + np.uint64(band)
                     for band in range(1, BANDS + 1)]
            short = grams.hashes.astype(np.uint32)
            sets = [short[a:b].tobytes() for a, b in zip(low.tolist(), high.tolist(), strict=True)]
            bands = pa.ListArray.from_arrays(np.arange(0, BANDS * len(begin) + 1, BANDS, dtype=np.int32), np.column_stack(bands).astype(np.int64).ravel())
            yield _rows(part, words, begin, end, bands, pa.array(sets, pa.binary()))


@F.arrow_udf(BinaryType())
def _as_set(shingles: pa.Array) -> pa.Array:
    return pa.array([np.unique(np.frombuffer(s.as_py(), np.uint32)).tobytes() for s in shingles], pa.binary())


def repeated_passages(docs: DataFrame, threshold: float = 0.8, least_run: int = 16) -> DataFrame:
    """One row per paragraph or piece of ``docs`` (doc_id, text) that other documents repeat.

    Gives doc_id, the words it covers (``first_word`` to ``end_word``, exclusive), its
    ``group_id``, the words of its run, and ``removed``: false in the least document of
    the group, which keeps the passage.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "passages")
    schema = "doc_id long, first_word long, end_word long, key long, bands array<long>, shingles binary"
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    docs.mapInArrow(_paragraphs, schema).write.option("compression", "zstd").parquet(f"{folder}/paragraphs")
    paragraphs = spark.read.parquet(f"{folder}/paragraphs")

    (paragraphs.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), *[F.min(F.col("bands")[i]).alias(f"b{i}") for i in range(BANDS)])
     .where("b0 is not null or low <> high").write.option("compression", "zstd").parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    members = classes.select(F.col("key").alias("node"), F.explode(F.array(*[f"b{i}" for i in range(BANDS)])).alias("band")).where("band is not null")
    shared = shared_bands(members, f"{folder}/bands")
    (paragraphs.where("shingles is not null").select(F.col("key").alias("node"), "shingles").join(shared.select("node").distinct(), "node")
     .groupBy("node").agg(F.min("shingles").alias("shingles")).withColumn("shingles", _as_set("shingles"))
     .write.option("compression", "zstd").parquet(f"{folder}/sets"))
    groups = similar_groups(shared, spark.read.parquet(f"{folder}/sets"), threshold, folder)

    named = (classes.select("key", "low", "high").join(groups.withColumnRenamed("node", "key"), "key", "left")
             .select("key", "low", "high", F.coalesce("component", "key").alias("group_id")))
    alone = named.where("low <> high or group_id <> key")
    edited = groups.select(F.col("component").alias("key")).distinct()
    wanted = alone.union(named.where("low = high and group_id = key").join(edited, "key", "left_semi").select(alone.columns))
    spread = wanted.groupBy("group_id").agg(F.min("low").alias("kept_in"), F.max("high").alias("high")).where("kept_in <> high").drop("high")
    repeated = wanted.select("key", "group_id").join(spread, "group_id")

    # Where a paragraph and a piece overlap, the words count for the one that begins first.
    order = Window.partitionBy("doc_id").orderBy("first_word", F.desc("end_word"))
    covered = F.coalesce(F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    found = (paragraphs.select("doc_id", "first_word", "end_word", "key").join(repeated, "key")
             .withColumn("covered", covered).where("end_word > covered")
             .withColumn("run", F.sum((F.col("first_word") > F.col("covered")).cast("long")).over(order))
             .withColumn("first_word", F.greatest("first_word", "covered")))
    return (found.withColumn("run_words", F.sum(F.col("end_word") - F.col("first_word")).over(Window.partitionBy("doc_id", "run")))
            .where(F.col("run_words") >= least_run)
            .select("doc_id", "first_word", "end_word", "group_id", "run_words", (F.col("doc_id") != F.col("kept_in")).alias("removed")))
