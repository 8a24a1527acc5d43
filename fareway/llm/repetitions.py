"""Stretches of a text that repeat with a short period, found as maximal pairs of equal word strings.

Two places of a text form a maximal pair if the same words follow both for some length, and
the next word and the word before differ. Such a pair at a distance of ``q`` words is a
stretch with period ``q`` that no neighbouring word extends. So all runs come from the pairs
whose distance is short for their length, and no found stretch needs to be extended.

Suffixes are sorted by doubling, for all texts of a slice at once. The intervals of equal
prefixes are then merged from the longest to the shortest. Each keeps its places in one list
for each word before them, so that only places with different words before them meet. Where
the smaller list has a place, the others are searched within the distance that still makes a run.
Texts in which no five words occur twice have no run and are not sorted.

Words are separated by ASCII white space, and case counts. A null or empty text has no words.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import hash_runs, mix, slices, text_bytes

#: A run has at least so many words, and repeats its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a sequence of numbers in order, and the length of the prefix each shares with the one before."""
    count = len(words)
    rank = np.unique(words, return_inverse=True)[1] + 1
    levels, step = [rank], 1
    order = np.argsort(rank, kind="stable")
    while step < count and len(order) and rank.max() < count:
        key = rank * (count + 1)
        key[:-step] += rank[step:]
        order = np.argsort(key, kind="stable")
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(np.append(True, key[order[1:]] != key[order[:-1]]))
        levels.append(rank)
        step *= 2
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(count - 1, 0), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        padded = np.append(levels[power], [-1, -2])
        same = padded[np.minimum(left, count)] == padded[np.where(right < count, right, count + 1)]
        for values in (left, right, shared):
            values += same << power
    return order, np.append(0, shared)


class _Places:
    """Places of one string: all in order, and by the word before them."""

    __slots__ = ("every", "by_word")

    def __init__(self, place: int, before: int):
        self.every, self.by_word = [place], {before: [place]}

    def merged(self, other: _Places, length: int, found: list) -> _Places:
        """Both sets of places of a string of this length; the runs between them go to ``found``."""
        small, large = sorted((self, other), key=lambda x: len(x.every))
        reach, every = length // (LEAST_TIMES - 1), large.every
        for before, places in small.by_word.items():
            for place in places:
                at = bisect_left(every, place - reach)
                if at < len(every) and every[at] <= place + reach:
                    for word, others in large.by_word.items():
                        if word != before:
                            found += [(min(place, x), abs(place - x) + length, abs(place - x))
                                      for x in others[bisect_left(others, place - reach):bisect_right(others, place + reach)]]
        for before, places in small.by_word.items():
            own = large.by_word.setdefault(before, [])
            for place in places:
                insort(own, place)
                insort(every, place)
        return large


def runs_in(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in a sequence of numbers, by start and period."""
    order, shared = suffixes(words)
    least, found, open_ = LEAST_WORDS - 1, [], []
    before = np.append(-1, words[:-1])
    # Suffixes without a long enough common prefix on either side are in no pair.
    near = np.flatnonzero((shared >= least) | (np.append(shared[1:], 0) >= least))
    last = None
    for place, word, length in zip(order[near].tolist(), before[order[near]].tolist(), shared[near].tolist(), strict=True):
        while open_ and open_[-1][0] > length:
            depth, places = open_.pop()
            last = places.merged(last, depth, found)
        if length >= least:
            if open_ and open_[-1][0] == length:
                last = open_.pop()[1].merged(last, length, found)
            open_.append((length, last))
        last = _Places(place, word)
    while open_:
        depth, places = open_.pop()
        last = places.merged(last, depth, found)
    if not found:
        return np.zeros((0, 3), np.int64)
    # A stretch also repeats with the multiples of its period.
    runs = np.unique(np.array(found), axis=0)
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _in_repeating_texts(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word belongs to a text in which some five words in a row occur twice."""
    size = LEAST_WORDS - 1
    if len(hashes) < size:
        return np.zeros(len(hashes), bool)
    keys = text[:len(text) - size + 1].astype(np.uint64)
    for step in range(size):
        keys = mix(keys * np.uint64(3) + hashes[step:len(hashes) - size + 1 + step])
    own = text[:len(keys)] == text[size - 1:]
    keys, owner = keys[own], text[:len(own)][own]
    order = np.argsort(keys)
    twice = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return np.isin(text, np.unique(owner[twice]))


def _repetitions(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part["text"])
            inside = np.append(~_SPACE[data], False)
            opens = np.zeros(len(data) + 1, bool)
            opens[offsets] = True
            starts = np.flatnonzero(inside & (np.append(True, ~inside[:-1]) | opens))
            ends = np.flatnonzero(inside[:-1] & (~inside[1:] | opens[1:])) + 1
            first = np.searchsorted(starts, offsets)
            text = np.repeat(np.arange(part.num_rows), np.diff(first))
            hashes = hash_runs(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)
            sorted_ = np.flatnonzero(_in_repeating_texts(hashes, text))
            # Texts share no word here, so that no string reaches from one into the next.
            own = mix(hashes[sorted_] + mix(text[sorted_].astype(np.uint64) + np.uint64(1)))
            runs = runs_in(np.unique(own, return_inverse=True)[1])
            begin = sorted_[runs[:, 0]]
            gone = np.zeros(len(starts) + 1, np.int64)
            np.add.at(gone, begin + runs[:, 2], 1)
            np.add.at(gone, begin + runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
            # Each kept word with the space after it, but for the last of a text.
            more = np.append(text[kept[1:]] == text[kept[:-1]], False)[:len(kept)]
            edges = np.zeros(len(data) + 2, np.int8)
            edges[starts[kept]] += 1
            edges[ends[kept] + more] -= 1
            copied = np.cumsum(edges[:len(data)], dtype=np.int8) > 0
            spaced = np.where(inside[:-1], data, 0x20)[copied]
            left = np.append(0, np.cumsum(copied))[offsets]
            owner = text[begin] if len(begin) else begin
            fields = [pa.array(x) for x in (begin - first[owner], runs[:, 1], runs[:, 2])]
            yield pa.record_batch([part["doc_id"], pa.array(np.diff(first)),
                                   pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                                   pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(spaced.astype(np.uint8)))],
                                  ["doc_id", "n_words", "runs", "collapsed"])


def repetitions(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period of every run in words, by start and period.
    ``collapsed`` is the text with one space between words, and each run cut to its first period.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _repetitions, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
