"""Benchmark items that occur in training documents, also edited or paraphrased.

Every run of three words of an item is a possible seed. One pass counts how many
documents hold each run; of every few neighbouring runs the rarest becomes a seed, so
any longer stretch of an item has one. A second pass finds the seeds in the documents
and aligns the passage around each with its item (Smith-Waterman over words: a match
adds one, a mismatch or gap takes one away). The score is the best alignment's, divided
by the item's number of words. A copy with one word in ten changed scores about 0.8.

Items go to the tasks in blocks of at most ``BLOCK_WORDS`` words, so a large benchmark
takes more passes, not more memory. Items and documents without words match nothing;
repeated items are reported each under its id. An item of one or two words is sought as a
whole, so very common ones mark many documents; leave such items out of the benchmark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import Words, mix, shingles_of, slices, words_of

BLOCK_WORDS = 1_000_000
GRAM, WINDOW = 3, 4
_LEAK = "array<struct<item_id: long, score: double, first_word: long, last_word: long>>"
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))


def _known(hashes: np.ndarray, sought: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Positions of hashes that are in the sorted array ``sought``; ``flags`` rules most out at once."""
    at = np.flatnonzero(flags[hashes & np.uint64(len(flags) - 1)])
    place = np.minimum(np.searchsorted(sought, hashes[at]), len(sought) - 1)
    return at[sought[place] == hashes[at]]


def _runs(words: Words, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of every run of ``GRAM`` words, and of every shorter run whose size is in ``sizes``.

    A short run has the hash that a text of only these words has.
    """
    found = []
    for size in [GRAM, *sizes]:
        runs = shingles_of(words, size)
        hashes, text = runs.hashes, runs.text
        if size < GRAM:
            whole = np.diff(words.first)[text] > size
            hashes, text, place = hashes[whole], text[whole], (np.arange(len(text)) - runs.first[text])[whole]
            for step in range(size, GRAM):
                hashes = mix(hashes * np.uint64(3) + np.uint64(step + 1))
        else:
            place = np.arange(len(text)) - runs.first[text]
        found.append((hashes, text, place))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _flags(sought: np.ndarray) -> np.ndarray:
    flags = np.zeros(1 << 22, bool)
    flags[sought & np.uint64(len(flags) - 1)] = True
    return flags


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of word hashes with its row of passages, and where it ends there."""
    columns = np.arange(passages.shape[1], dtype=np.int32)
    above, best = np.zeros(passages.shape, np.int32), np.zeros(len(items), np.int32)
    end = np.zeros(len(items), np.int64)
    for word in items.T:
        aligned = np.where((passages == word[:, None]) & (word[:, None] != 0), 1, -1).astype(np.int32)
        aligned[:, 1:] += above[:, :-1]
        here = np.maximum(np.maximum(aligned, above - 1), 0)
        above = np.maximum.accumulate(here + columns, 1) - columns
        top = above.max(1)
        end = np.where(top > best, above.argmax(1), end)
        best = np.maximum(best, top)
    return best, end


class Items:
    """A block of benchmark items with their seeds."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.words = np.array(ids, np.int64), words_of(pa.array(texts, pa.string()))
        self.grams = shingles_of(self.words, GRAM)
        self.longest = int(np.diff(self.words.first).max(initial=0))
        self.short = np.intersect1d(np.diff(self.words.first), np.arange(1, GRAM)).tolist()
        self.choose(np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def choose(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """Keep as seeds the rarest of every few neighbouring runs, given some runs' counts of documents."""
        seen = dict(zip(grams.tolist(), counts.tolist(), strict=True))
        picked = set()
        rank = [(seen.get(h, 0), h) for h in self.grams.hashes.tolist()]
        for a, b in zip(self.grams.first[:-1], self.grams.first[1:], strict=True):
            picked.update(min(range(i, min(i + WINDOW, b)), key=rank.__getitem__) for i in range(a, max(a + 1, b - WINDOW + 1)) if i < b)
        at = np.array(sorted(picked), np.int64)
        at = at[np.argsort(self.grams.hashes[at], kind="stable")]
        self.seeds, self.item = self.grams.hashes[at], self.grams.text[at]
        self.place = at - self.grams.first[self.item]

    def leaks(self, texts: pa.Array, flags: np.ndarray, least: float) -> list[list[tuple]]:
        """For each text, its items with a score of at least ``least``, the best place of each."""
        found: list[dict[int, tuple]] = [{} for _ in texts]
        if not len(self.seeds):
            return [[] for _ in texts]
        words = words_of(texts)
        hashes, owner, place = _runs(words, self.short)
        at = _known(hashes, self.seeds, flags)
        low, high = np.searchsorted(self.seeds, hashes[at]), np.searchsorted(self.seeds, hashes[at], "right")
        at, seed = np.repeat(at, high - low), np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        text, item = owner[at], self.item[seed]
        size = np.diff(self.words.first)
        slack = np.maximum(8, size // 4)
        begin = place[at] - self.place[seed]
        near = np.unique(np.column_stack([text, item, begin // slack[item]]), axis=0) if len(at) else np.zeros((0, 3), np.int64)
        for cut in np.array_split(near, max(1, -(-len(near) * (self.longest + 16) // 200_000))):
            if not len(cut):
                continue
            text, item, begin = cut.T
            begin = (begin - 1) * slack[item]
            length = size[item] + 3 * slack[item]
            rows = self._rows(self.words, item, np.zeros_like(item), size[item])
            best, end = align(rows, self._rows(words, text, begin, length))
            for t, i, score, last in zip(text.tolist(), item.tolist(), (best / size[item]).tolist(), (begin + end).tolist(), strict=True):
                if score >= least and score > found[t].get(i, (0, 0.0))[1]:
                    found[t][i] = (int(self.ids[i]), score, max(0, last + 1 - int(size[i])), last)
        return [[per[i] for i in sorted(per)] for per in found]

    @staticmethod
    def _rows(words, text: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Words ``begin`` to ``begin + length`` of each text as rows, with 0 where there are none."""
        column = np.arange(int(length.max()))
        place = words.first[text][:, None] + begin[:, None] + column
        held = (column < length[:, None]) & (place >= words.first[text][:, None]) & (place < words.first[text + 1][:, None])
        return np.where(held, words.hashes[np.where(held, place, 0)], np.uint64(0))


def _blocks(benchmark: DataFrame) -> list[Items]:
    """All items with words, in blocks small enough for the driver and every task."""
    known = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    total = known.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // (BLOCK_WORDS * 6) + 1
    blocks = []
    for block in range(count):
        rows = known.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == block).toArrow().sort_by("item_id")
        blocks.append(Items(rows["item_id"].to_pylist(), rows["text"].to_pylist()))
    return blocks


def _count(docs: DataFrame, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """How many documents hold each run of words of a block of items."""
    sought = np.unique(items.grams.hashes)
    flags = _flags(sought)

    def counted(batches):
        total = np.zeros(len(sought), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, text, _ = _runs(words_of(part["text"]), items.short)
                at = _known(hashes, sought, flags)
                pairs = np.unique(np.column_stack([text[at], np.searchsorted(sought, hashes[at])]), axis=0)
                total += np.bincount(pairs[:, 1], minlength=len(sought))
        held = np.flatnonzero(total)
        yield pa.record_batch([sought[held].astype(np.int64), total[held]], ["gram", "n"])

    rows = docs.select("text").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow() if len(sought) else pa.table({"gram": [], "n": []})
    return rows["gram"].to_numpy().astype(np.int64).astype(np.uint64), rows["n"].to_numpy().astype(np.int64)


def leaks_in(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> Column:
    """For the column ``text`` of ``docs``: the benchmark items found, as an array.

    Each entry has item_id, score and the words (counted from 0) that the match covers
    at most. Counting the seeds runs at once; aligning runs with the returned column.
    """
    def of(items: Items) -> Column:
        items.choose(*_count(docs, items))

        @F.arrow_udf(_LEAK)
        def found(texts: pa.Array) -> pa.Array:
            flags, rows = _flags(items.seeds), []
            for part in slices(pa.record_batch([texts], ["text"]), "text"):
                rows += items.leaks(part["text"], flags, least)
            return pa.array([[dict(zip(("item_id", "score", "first_word", "last_word"), x, strict=True)) for x in r] for r in rows], _LEAKS)

        return found("text")

    return F.concat(*map(of, _blocks(benchmark)))
