"""Words and word shingles of whole Arrow batches as flat arrays of 64-bit hashes.

A word is a maximal run of letters, digits and non-ASCII characters, in lower
case. Every word gets a hash that depends only on its bytes, so hashes made by
different tasks can be joined. All work is vectorised over the texts of a slice;
a slice holds about ``SLICE_BYTES`` of text, or one text if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_powers: dict[np.uint64, np.ndarray] = {}


@dataclass
class Words:
    """Words of several texts: text ``i`` holds words ``first[i]`` to ``first[i + 1]``.

    ``starts`` and ``ends`` are byte positions in the lower-case texts on end.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES), base)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each text starts in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    total, begin = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > size:
            yield batch.slice(begin, i - begin)
            total, begin = 0, i
        total += n
    if begin < batch.num_rows:
        yield batch.slice(begin)


def words_of(texts: pa.Array) -> Words:
    """Hash every word of every text; a null text has no words."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = _IN_WORD[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | opens[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | opens[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(hash_runs(data, starts, ends), np.searchsorted(starts, offsets), starts, ends)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every run; equal runs get equal hashes wherever they lie."""
    summed = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=summed[1:])
    return mix((summed[ends] - summed[starts]) * _powers_of(_UNBASE, len(data))[starts])


def shingles_of(words: Words, size: int) -> Words:
    """Hash every run of ``size`` words; a shorter text with words is one shingle."""
    counts = np.diff(words.first)
    made = np.where(counts, np.maximum(counts - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(made)), made)
    at = np.arange(first[-1]) - first[text] + words.first[text]
    hashes = np.zeros(len(at), np.uint64)
    for step in range(size):
        here = at + step
        known = here < words.first[text + 1]
        part = words.hashes[np.where(known, here, 0)] if len(words.hashes) else hashes
        hashes = mix(hashes * np.uint64(3) + np.where(known, part, np.uint64(step + 1)))
    return Words(hashes, first)
