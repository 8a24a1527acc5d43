"""The quality of whole texts, by vectors learned for words and parts of words.

A text's features are its words, its pairs of neighbouring words and the runs of
``GRAM`` bytes in it, all hashed into ``BUCKETS`` rows of a table. A text is the mean
of its rows, and a softmax layer over that mean gives the probability of either
label. Rows and layer are learned together by stochastic gradient descent. A pair
that repeats one word counts as the same pair whatever the word is.

The layer is linear, so a text's score is the mean of one number for each feature:
scoring reads those numbers, which are computed once from the learned rows. An
empty or null text has no features; its score is that of the layer alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import mix, slices, text_bytes, words_of

BUCKETS = 1 << 17
GRAM = 4
_REPEAT = np.uint64(0x5EED)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features, and the text that each belongs to."""
    words, (data, offsets) = words_of(texts), text_bytes(texts)
    text = words.text
    pair = text[1:] == text[:-1]
    left, right = words.hashes[:-1][pair], words.hashes[1:][pair]
    pairs = np.where(left == right, _REPEAT, mix(left * np.uint64(3) + right))
    size = max(0, len(data) - GRAM + 1)
    grams = np.zeros(size, np.uint64)
    for k in range(GRAM):
        grams = grams << np.uint64(8) | data[k:k + size]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    whole = owner[:size] == owner[GRAM - 1:] if size else np.zeros(0, bool)
    grams = mix(grams[whole] + np.uint64(GRAM))
    hashed = np.concatenate([words.hashes, pairs, grams])
    return (hashed & np.uint64(BUCKETS - 1)).astype(np.int32), np.concatenate([text, text[1:][pair], owner[:size][whole]])


@dataclass
class Model:
    """The logit that each feature adds to label 1 when it is a text's only feature, and the rest."""

    scores: np.ndarray
    offset: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        bucket, text = features(texts)
        total = np.bincount(text, self.scores[bucket], len(texts)) / np.maximum(np.bincount(text, minlength=len(texts)), 1)
        return 1 / (1 + np.exp(-(total + self.offset)))


def train(texts: pa.Array, labels: np.ndarray, width: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 7) -> Model:
    """Learn feature vectors and the softmax layer from texts with labels 0 and 1, both of equal weight.

    At the end the offset is set so that the score one half lies midway between the labels' edges.
    """
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
    layer, offsets = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    seen_table, seen_layer = np.full(BUCKETS, 1e-6, np.float32), np.full((width, 2), 1e-6, np.float32)
    bucket, text = features(texts)
    order = np.argsort(text, kind="stable")
    bucket, ends = bucket[order], np.searchsorted(text[order], np.arange(len(texts) + 1))
    weights = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    held = []
    for i in range(len(texts)):
        rows, counts = np.unique(bucket[ends[i]:ends[i + 1]], return_counts=True)
        held.append((rows, (counts / max(1, counts.sum())).astype(np.float32)))
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            rows, shares = held[i]
            mean = shares @ table[rows]
            logits = mean @ layer + offsets
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            error *= weights[labels[i]]
            back, slope = layer @ error, np.outer(mean, error)
            seen_layer += slope * slope
            layer -= 0.1 * rate * slope / np.sqrt(seen_layer)
            offsets -= 0.01 * error
            seen_table[rows] += shares * shares * (back @ back)
            table[rows] -= (rate * shares / np.sqrt(seen_table[rows]))[:, None] * back
    scores = (table @ (layer[:, 1] - layer[:, 0])).astype(np.float32)
    logits = np.array([shares @ scores[rows] for rows, shares in held])
    if len(np.unique(labels)) < 2:
        return Model(scores, float(offsets[1] - offsets[0]))
    return Model(scores, -float(np.quantile(logits[labels == 0], 0.99) + np.quantile(logits[labels == 1], 0.01)) / 2)


def stretches(text: str, longest: int, count: int = 20) -> Column:
    """A text, or of one with more than ``longest`` characters ``count`` stretches that lie evenly over all of it."""
    size = longest // count
    apart = (F.length(text) - size) / (count - 1)
    parts = [F.substring(F.col(text), (F.floor(apart * i) + 1).cast("int"), F.lit(size)) for i in range(count)]
    return F.when(F.length(text) > longest, F.concat_ws(" ", *parts)).otherwise(F.col(text))


def fit(labelled: DataFrame, most: int = 3000, longest: int = 20_000, seed: int = 7) -> Model:
    """Train on about ``most`` rows of (key, text, quality), and about ``longest`` characters from all over each.

    Rows with a null quality are left out. A hash of the key picks the rows. With no
    labelled row every score is one half.
    """
    known = labelled.where(F.col("quality").isin(0, 1))
    count = known.select("key").count()
    draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = known.where(draw < most / max(count, 1)).select("key", stretches("text", longest).alias("text"), "quality").toArrow()
    sample = sample.sort_by("key").combine_chunks()
    if not len(sample):
        return Model(np.zeros(BUCKETS, np.float32), 0.0)
    return train(sample["text"].combine_chunks(), sample["quality"].to_numpy())


def score(model: Model, text: Column | str) -> Column:
    """The probability that a text is of good quality."""
    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [model.predict(p["text"]) for p in slices(pa.record_batch([texts], ["text"]), "text")]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return predict(text)
