"""Repeating stretches and hard negatives, compared with plain versions of the same question."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareway.llm import hard_negatives, repetitions


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch with its smallest period, tried period by period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating_text(rng: random.Random) -> str:
    """A text made up for the test, with stretches repeated whole, in part, and within each other."""
    words = []
    for _ in range(rng.randint(0, 12)):
        part = rng.choices("ab" if rng.random() < 0.5 else ["a", "b", "é", "d", "e", "f", "g,"], k=rng.randint(1, 12))
        part *= rng.choice([1, 1, 2, 5])
        words += (part * rng.randint(1, 7))[:rng.randint(1, 90)]
    return "".join(w + rng.choice([" ", " ", "\n", "\t ", "\x0b"]) for w in words)


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(11)
    texts = [repeating_text(rng) for _ in range(400)] + [None, "", " \n", "x", "x " * 3000, "x x " * 8, "same line here now ok\n" * 40, "a b " * 3 + "a"]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (3, texts[3])], "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = repetitions.repetitions(docs).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id or 0] or "")
        runs = plain_runs(words)
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (len(words), runs, collapsed(words, runs))
    assert repetitions.repetitions(docs.limit(0)).count() == 0


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    good = {i: (label, np.floor(np.array(v, float) * 256).astype(np.int64)) for i, v, label in rows
            if i is not None and label is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()}
    found = set()
    for anchor, (label, vector) in good.items():
        if anchor % every:
            continue
        ranked = sorted((-int((v * vector).sum()), i, other) for i, (other, v) in good.items() if i != anchor)
        for best, positive, _ in [x for x in ranked if x[2] == label][:5]:
            fits = [(i, -s) for s, i, other in ranked if other != label and 30 * -best <= 100 * -s <= 90 * -best]
            found |= {(anchor, positive, rank, i, -best, s) for rank, (i, s) in enumerate(fits[:10], 1)}
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_negatives_equal_a_plain_search(spark, monkeypatch, seed):
    monkeypatch.setattr(hard_negatives, "BLOCK", 500)
    monkeypatch.setattr(hard_negatives, "PART", 30)
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + rng.standard_normal(16) * 0.8).round(1).tolist(), int(rng.integers(4))) for i in range(1500)]
    odd = [(3000, None, 1), (3010, [0.0] * 16, 1), (3020, [float("nan")] + [1.0] * 15, 1), (3030, [None] + [1.0] * 15, 1), (3040, [1.0] * 16, None),
           (3050, rows[0][1], rows[0][2]), (3051, rows[0][1], 3), (None, [1.0] * 16, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    with_repeats = vectors.union(vectors.where("vec_id in (20, 3050)")).withColumn("part", F.lit("clash"))
    found = [tuple(r) for r in hard_negatives.hard_negatives(with_repeats, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows + odd, 10)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_members_stop_before_the_end_of_their_list():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((8, 32))
    rows = np.floor((centres[np.arange(4000) % 8] * 4 + rng.standard_normal((4000, 32))) * 256).astype(np.int64)
    least = lambda _, met, scores: hard_negatives._least_of_best(scores, 10)
    walks = list(hard_negatives.walked(rows[:80], rows, hard_negatives.directions(rows[:80]), least))
    assert len(walks) == 80 and np.mean([len(met) for _, met, _ in walks]) < 2000
    for anchor, met, scores in walks:
        assert sorted(scores)[-10:] == sorted(rows @ rows[anchor])[-10:]
