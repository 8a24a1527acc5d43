"""The language of whole texts, by a small convolutional network over bytes.

A text is put in lower case and cut into windows of ``WINDOW`` bytes. Filters of
several widths slide over each window, each filter keeps its largest response, and
a softmax layer turns these into a probability for every language. A text's
probabilities are the means over its windows, weighted by their bytes. As a filter
sees single bytes, its response is a sum of one table row for each byte it covers,
so reading a window takes lookups and additions only.

A null text, or one without a letter, is ``und`` with score 0. A result column
replaces a column of the same name. With no labelled text at all, every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Filter tables by width (offset, byte, filter), their biases, and the softmax layer.

    ``least`` is a score that texts of the learned languages reach, known if some were held out.
    """

    languages: list[str]
    tables: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offsets: np.ndarray
    least: float = 0.0

    @classmethod
    def fresh(cls, languages: list[str], filters: int, rng: np.random.Generator) -> ByteNetwork:
        tables = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
        weights = rng.normal(0, 0.1, (filters * len(WIDTHS), len(languages))).astype(np.float32)
        return cls(languages, tables, [np.zeros(filters, np.float32) for _ in WIDTHS], weights, np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray, places: list | None = None) -> np.ndarray:
        """The largest response of every filter in every window; ``places`` gets where they lie."""
        kept = []
        for table, bias in zip(self.tables, self.biases, strict=True):
            width = len(table)
            reach = windows.shape[1] - width + 1
            response = table[0][windows[:, :reach]]
            for k in range(1, width):
                response += table[k][windows[:, k:k + reach]]
            if places is not None:
                places.append(response.argmax(1))
            kept.append(np.maximum(response.max(1) + bias, 0))
        return np.concatenate(kept, 1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.pooled(windows) @ self.weights + self.offsets)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int, rng: np.random.Generator, rate: float = 0.05) -> None:
        """Stochastic gradient descent with a step size of its own for every weight."""
        held = [*self.tables, *self.biases, self.weights, self.offsets]
        seen = [np.full_like(x, 1e-3) for x in held]
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for part in np.array_split(order, max(1, len(order) // 64)):
                x, places = windows[part], []
                pool = self.pooled(x, places)
                error = _softmax(pool @ self.weights + self.offsets)
                error[np.arange(len(part)), labels[part]] -= 1
                error /= len(part)
                back = np.split((error @ self.weights.T) * (pool > 0), len(WIDTHS), 1)
                steps = [np.zeros_like(t) for t in self.tables]
                filters = np.arange(back[0].shape[1])
                for step, place, slope in zip(steps, places, back, strict=True):
                    for k in range(len(step)):
                        np.add.at(step[k], (np.take_along_axis(x, place + k, 1), filters), slope)
                for value, total, slope in zip(held, seen, [*steps, *(b.sum(0) for b in back), pool.T @ error, error.sum(0)], strict=True):
                    total += slope * slope
                    value -= rate * slope / np.sqrt(total)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of every text of an Arrow array."""
        texts = texts.cast(pa.large_string())
        data, offsets = text_bytes(pc.utf8_lower(texts))
        sizes = np.diff(offsets)
        counts = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(texts)), counts)
        at = (np.arange(len(text)) - (np.cumsum(counts) - counts)[text]) * WINDOW
        filled = np.minimum(WINDOW, sizes[text] - at)
        total = np.zeros((len(texts), len(self.languages)))
        for begin in range(0, len(text), 256):
            part = slice(begin, begin + 256)
            place = (offsets[text[part]] + at[part])[:, None] + np.arange(WINDOW)
            windows = np.where(np.arange(WINDOW) < filled[part, None], data[np.minimum(place, len(data) - 1)], 0)
            np.add.at(total, text[part], self.probabilities(windows) * filled[part, None])
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        known = lettered & (len(self.languages) > 0)
        if not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = total.argmax(1)
        score = total[np.arange(len(texts)), best] / np.maximum(sizes, 1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, np.clip(score, 0, 1), 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True)) if x.size else x
    return e / e.sum(1, keepdims=True)


def fit(labelled: DataFrame, per_language: int = 3000, filters: int = 8, epochs: int = 6, seed: int = 7, held_out: float = 0.0) -> ByteNetwork:
    """Train on about ``per_language`` texts of each value of ``lang``, one window of each.

    ``labelled`` holds text, lang and a key; rows with a null text or lang are left
    out. Which texts are taken, and which window of them, follows from a hash of the
    key and the text, so no task has to gather or sort them, and at most about
    ``per_language`` windows of each language reach the driver. A part ``held_out`` of them is not
    learned from but sets ``least``: midway between the score of a guess and that which all but one
    in a thousand of them reach.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages, rng = sorted(counts), np.random.default_rng(seed)
    network = ByteNetwork.fresh(languages, filters, rng)
    if not languages:
        return network
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    begin = F.pmod(F.xxhash64("key", F.lit(seed + 1)), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    sample = (known.where(draw < share[F.col("lang")])
              .select("lang", F.lower(F.substring(F.col("text"), (begin + 1).cast("int"), F.lit(WINDOW))).alias("text"))
              .where(F.col("text").rlike(r"\p{L}")).toArrow())
    rows = sorted(zip(sample["lang"].to_pylist(), sample["text"].to_pylist(), strict=True))
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for row, (_, text) in zip(windows, rows, strict=True):
        cut = text.encode()[:WINDOW]
        row[:len(cut)] = np.frombuffer(cut, np.uint8)
    labels = np.array([languages.index(lang) for lang, _ in rows], np.int64)
    if held_out:
        apart = rng.random(len(rows)) < held_out
        unseen, windows, labels = windows[apart], windows[~apart], labels[~apart]
    if len(windows):
        network.train(windows, labels, epochs, rng)
    if held_out and len(unseen):
        network.least = float(np.quantile(network.probabilities(unseen).max(1), 0.001) + 1 / len(languages)) / 2
    return network


def detect(network: ByteNetwork, text: Column | str) -> Column:
    """The predicted language of a text column as (lang, score)."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(pa.record_batch([texts], ["text"]), "text"):
            languages, scores = network.predict(part["text"])
            parts.append(pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return predict(text)
