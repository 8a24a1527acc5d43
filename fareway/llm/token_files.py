"""Token ids of a corpus in files compressed by a grammar, with access to any place.

Documents are written in ascending order of ``doc_id``, in shards of about
``SHARD_TOKENS`` ids, each a row of a Parquet folder. Within a shard, frequent pairs of
neighbouring ids are replaced by new symbols until none is left (Re-Pair). A round
replaces many pairs at once: no symbol is first in one pair and second in another, so
occurrences of different pairs do not overlap. A shard holds its pairs, how many ids each stands for, and
the remaining symbols, so any range of ids is decoded from the symbols that cover it.

A null or empty text is the end id alone. Rows with a null or repeated ``doc_id`` are
kept, nulls first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.tokens import default_tokenizer, encoder
from fareway.llm.words import slices
from fareway.operators.ordering import running_total
from fareway.session import scratch_path

SHARD_TOKENS = 1 << 20
_SLOT_BITS = 18
_SHARD = "shard long, tokens long, doc_ids array<long>, ends array<long>, first_symbol long, pairs binary, lengths binary, symbols binary"


def compress(ids: np.ndarray, first_symbol: int, least: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs until none occurs ``least`` times; the symbols left and the pairs made.

    The pair at position i is symbol ``first_symbol + i``.
    """
    symbols, made, base = ids.astype(np.uint32), [], first_symbol
    # Pairs of old symbols only get rarer. So a round looks at the places of pairs that were frequent, or are new.
    places = np.arange(len(symbols) - 1)
    while len(places):
        joined = _joined(symbols[places], symbols[places + 1])
        often = _frequent(joined, least)
        if not len(often):
            break
        which = _numbers(joined, often)
        left = np.flatnonzero(which >= 0)
        pairs, chosen = _apart(often)
        number = np.full(len(often), -1)
        number[chosen] = np.arange(len(chosen))
        symbols, places = _replace(symbols, places[left], number[which[left]], pairs, base)
        made.append(pairs)
        base += len(pairs)
    return symbols, np.concatenate(made) if made else np.zeros((0, 2), np.uint32)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << np.uint64(32) | right


def _numbers(joined: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each pair among the ``known`` ones, or -1."""
    slot = lambda x: x * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)
    table = np.full(1 << _SLOT_BITS, -1, np.int32)
    table[slot(known)] = np.arange(len(known))
    found = table[slot(joined)]
    other = np.flatnonzero(found >= 0)
    other = other[known[found[other]] != joined[other]]  # shares its slot with a known pair, and may be one too
    order = np.argsort(known)
    place = order[np.minimum(np.searchsorted(known, joined[other], sorter=order), len(known) - 1)]
    found[other] = np.where(known[place] == joined[other], place, -1)
    return found


def _frequent(joined: np.ndarray, least: int) -> np.ndarray:
    """Pairs that occur ``least`` times or more, the most frequent first."""
    joined = np.sort(joined)
    edge = np.flatnonzero(np.append(True, joined[1:] != joined[:-1]))
    counts = np.diff(np.append(edge, len(joined)))
    often = np.flatnonzero(counts >= least)
    return joined[edge[often[np.argsort(-counts[often], kind="stable")]]]


def _apart(joined: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The pairs without those that could overlap an earlier one, and their places in ``joined``."""
    pairs = np.column_stack([joined >> np.uint64(32), joined & np.uint64(0xFFFFFFFF)]).astype(np.uint32)
    role, chosen = bytearray(int(pairs.max()) + 1), []  # 1: first in a pair, 2: second, 3: both
    for i, (a, b) in enumerate(pairs.tolist()):
        if a == b:
            if not role[a]:
                role[a] = 3
                chosen.append(i)
        elif role[a] < 2 and not role[b] & 1:
            role[a], role[b] = 1, 2
            chosen.append(i)
    return pairs[chosen], chosen


def _replace(symbols: np.ndarray, places: np.ndarray, number: np.ndarray, pairs: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols with every pair as one symbol, numbered from ``base``; a run of equal symbols is paired from its start.

    ``number`` says which of the pairs begins at each of ``places``, or -1. The places left are returned,
    with those beside new symbols.
    """
    begins = np.flatnonzero(number >= 0)
    at, number = places[begins], number[begins]
    twice = np.flatnonzero((pairs[:, 0] == pairs[:, 1])[number])
    run = np.flatnonzero(np.diff(at[twice], prepend=-2) > 1)
    free = np.ones(len(at), bool)
    free[twice] = (np.arange(len(twice)) - np.repeat(run, np.diff(np.append(run, len(twice))))) % 2 == 0
    at, new = at[free], number[free] + base
    symbols[at] = new
    keep = np.ones(len(symbols), bool)
    keep[at + 1] = False
    look = np.zeros(len(symbols), bool)
    look[places] = True
    symbols, look = symbols[keep], look[keep]
    fresh = symbols >= base
    return symbols, np.flatnonzero((look | fresh)[:-1] | fresh[1:])


def expansion_lengths(pairs: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each pair stands for."""
    lengths = []
    for a, b in pairs.tolist():
        lengths.append(sum(lengths[x - first_symbol] if x >= first_symbol else 1 for x in (a, b)))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, pairs: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that symbols stand for."""
    flat, owner = pairs.ravel().astype(np.int64), np.repeat(np.arange(len(pairs)), 2)
    while (deeper := flat >= first_symbol).any():  # at most once a round
        times = np.where(deeper, 2, 1)
        second = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        flat, owner, deeper = np.repeat(flat, times), np.repeat(owner, times), np.repeat(deeper, times)
        flat = np.where(deeper, pairs[np.where(deeper, flat - first_symbol, 0), second], flat).astype(np.int64)
    sizes = np.bincount(owner, minlength=len(pairs))
    new = symbols >= first_symbol
    which = np.where(new, symbols.astype(np.int64) - first_symbol, 0)
    size = np.where(new, sizes[which], 1) if len(sizes) else np.ones(len(symbols), np.int64)
    start = np.where(new, (np.cumsum(sizes) - sizes)[which], 0) if len(sizes) else np.zeros(len(symbols), np.int64)
    total = np.cumsum(size)
    ids = np.repeat(symbols.astype(np.uint32), size)
    inside = np.repeat(new, size)
    ids[inside] = flat[(np.repeat(start - (total - size), size) + np.arange(len(ids)))[inside]]
    return ids


def ids_between(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a shard's row, decoding only the symbols that cover them."""
    symbols, pairs, lengths = (np.frombuffer(shard[k], np.uint32) for k in ("symbols", "pairs", "lengths"))
    first = shard["first_symbol"]
    size = np.ones(len(symbols), np.int64)
    size[symbols >= first] = lengths[symbols[symbols >= first] - first]
    ends = np.cumsum(size)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
    before = int(ends[low - 1]) if low else 0
    return expand(symbols[low:high], pairs.reshape(-1, 2), first)[start - before:stop - before]


def write_tokens(docs: DataFrame, path: str, end: int = 1, tokenizer: str | None = None) -> None:
    """Write the ids of ``docs`` (doc_id, text), each text followed by ``end``, in a new folder."""
    tokenizer = tokenizer or default_tokenizer()

    def shards(batches):
        held, owners, sizes, number = [], [], [], 0
        first = max(encoder(tokenizer).tokenizer.get_vocab_size(), end + 1)

        def shard():
            symbols, pairs = compress(np.concatenate(held), first)
            row = {"shard": number, "tokens": int(sum(sizes)), "doc_ids": list(owners), "ends": np.cumsum(sizes).tolist(), "first_symbol": first,
                   "pairs": pairs.tobytes(), "lengths": expansion_lengths(pairs, first).tobytes(), "symbols": symbols.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for part in slices(batch, "text"):
                ids, cuts = encoder(tokenizer).encode(part["text"])
                held.append(np.insert(ids, cuts[1:], end))
                owners += part["doc_id"].to_pylist()
                sizes += (np.diff(cuts) + 1).tolist()
                if sum(map(len, held)) >= SHARD_TOKENS:
                    yield shard()
                    held, owners, sizes, number = [], [], [], number + 1
        if held:
            yield shard()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("shard", pa.int64()), ("tokens", pa.int64()), ("doc_ids", longs), ("ends", longs), ("first_symbol", pa.int64()),
                        ("pairs", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, _SHARD)
     .withColumn("shard", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): each document's ids, and how many ids all documents before it have."""
    shards = spark.read.parquet(path)
    folder = scratch_path(spark, "token-places")
    (running_total(shards.select("shard", "tokens"), [F.col("shard")], ["shard"], "tokens", "until")
     .select("shard", (F.col("until") - F.col("tokens")).alias("before")).write.parquet(folder))
    before = spark.read.parquet(folder)  # a file's size lets Spark choose the join before it moves any shard

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                pairs = np.frombuffer(row["pairs"], np.uint32).reshape(-1, 2)
                ids = expand(np.frombuffer(row["symbols"], np.uint32), pairs, row["first_symbol"])
                ends = np.array(row["ends"], np.int64)
                starts = np.append(0, ends[:-1])
                data = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts), pa.array(data, pa.binary())],
                                      ["doc_id", "start", "n_tokens", "ids"])

    return shards.join(before, "shard").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
