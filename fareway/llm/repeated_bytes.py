"""Removal of long byte strings that an earlier document already holds, by a radix sort of limited depth.

A window is ``LENGTH`` bytes in a row of one text. Suffixes need sorting only through that
many bytes: most significant digits first, and a group goes on to the next digit only while
it has several members. The groups left after the last digit are exactly the repeated windows.

Sorting all suffixes of a corpus would move every byte many times. So each window names the
``GRAM`` bytes in it with the least hash. Equal windows name equal bytes, and neighbouring
windows mostly name the same, which makes a run of windows. A first pass over the hashes
alone finds the names that several documents hold, and only their runs are sorted. Equal runs
are settled at once, also within a chunk of texts before anything is moved. Windows of a name
that is held very often are sent on their own, by their own bytes, so that no task gets them all.

Texts are kept in chunks under the shared checkpoint folder. A task holds one chunk, or one
bucket of runs; the number of buckets follows the size of the corpus. A null text is empty. A
null id counts as larger than all others, and rows with equal ids take nothing from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import mix, slices, text_bytes
from fareway.session import scratch_path

LENGTH, GRAM = 50, 24
CHUNK_BYTES, BUCKET_BYTES = 4 << 20, 32 << 20
#: Windows of a name with more occurrences than this are sent on their own.
OFTEN = 20_000
_REACH = LENGTH - GRAM + 1
_WIDTH = 80  # of a run's text: at most LENGTH + _REACH - 1 bytes, in whole digits
_BASE = [np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in range(17)]
_BLOCK = 1 << 17
_ZSTD = pa.Codec("zstd", 5)


def packed(values: np.ndarray) -> bytes:
    data = np.ascontiguousarray(values).tobytes()
    return len(data).to_bytes(8, "little") + _ZSTD.compress(data, asbytes=True)


def unpacked(blob: bytes, kind) -> np.ndarray:
    return np.frombuffer(_ZSTD.decompress(blob[8:], int.from_bytes(blob[:8], "little"), asbytes=True), kind)


def _chunks(batches):
    """Texts on end, with their ids and ends."""
    for batch in batches:
        for part in slices(batch, "text", CHUNK_BYTES):
            data, offsets = text_bytes(part["text"])
            ids = part["doc_id"]
            order = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
            yield pa.record_batch([pa.array([packed(data)]), pa.array([packed(order)]), pa.array([packed(offsets)]),
                                   pa.array([packed(ids.is_null().to_numpy(zero_copy_only=False))]), pa.array([len(data)])],
                                  ["data", "ids", "offsets", "nameless", "size"])


def named_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of neighbouring windows that name the same bytes: where each begins and ends, and the name's hash."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    text_end = offsets[1:]
    for begin in range(0, len(data) - LENGTH + 1, _BLOCK):
        part = data[begin:begin + _BLOCK + LENGTH - 1]
        hashes, eight = part.astype(np.uint64) + np.uint64(1), None
        for size in (1, 2, 4, 8):
            eight = hashes
            hashes = hashes[:-size] * _BASE[size] + hashes[size:]
        grams = mix(hashes[:len(part) - GRAM + 1] * _BASE[GRAM - 16] + eight[16:16 + len(part) - GRAM + 1])
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while 2 * size <= _REACH:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[:len(part) - LENGTH + 1], least[_REACH - size:][:len(part) - LENGTH + 1])
        named = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # A window must end in the text that it begins in.
        first, last = np.searchsorted(offsets, [begin, begin + len(named)], "right")
        for text in range(max(first - 1, 0), min(last, len(text_end))):
            low, high = max(offsets[text] - begin, 0), min(text_end[text] - LENGTH + 1 - begin, len(named))
            if low < high:
                edges = np.concatenate([[low], np.flatnonzero(named[low + 1:high] != named[low:high - 1]) + low + 1, [high]])
                found.append((edges[:-1] + begin, edges[1:] + begin, mix(grams[named[edges[:-1]]])))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(buckets)


def _parts(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each bucket."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-2, append=-2)) if len(order) else []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        yield int(bucket[order[low]]), order[low:high]


def _names(buckets: int):
    """Each chunk's names by bucket, with twice their number, plus one if several texts hold them."""
    def of(batches):
        for batch in batches:
            for chunk, data, offsets in zip(batch["chunk"].to_pylist(), batch["data"], batch["offsets"], strict=True):
                offsets = unpacked(offsets.as_py(), np.int64)
                begin, _, names = named_runs(unpacked(data.as_py(), np.uint8), offsets)
                if not len(names):
                    continue
                text = np.searchsorted(offsets, begin, "right")
                order = np.argsort(names, kind="stable")
                names, text = names[order], text[order]
                first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
                last = np.append(first[1:], len(names)) - 1
                counts = (2 * (last - first + 1) + (text[first] != text[last])).astype(np.uint32)
                names = names[first]
                rows = [(b, chunk, packed(names[at].astype(np.uint32)), packed(counts[at])) for b, at in _parts(_bucket(names, buckets).astype(np.int64))]
                yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], ["bucket", "chunk", "names", "counts"])
    return of


def _shared(table: pa.Table) -> pa.Table:
    """The names of a bucket that several texts hold, returned to each chunk; ``often`` tells the very common ones."""
    names = [unpacked(x.as_py(), np.uint32) for x in table["names"]]
    counts = np.concatenate([unpacked(x.as_py(), np.uint32) for x in table["counts"]]).astype(np.int64)
    _, group, chunks = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
    several = (chunks > 1) | (np.bincount(group, counts & 1) > 0)
    often = np.bincount(group, counts >> 1) > OFTEN
    edges = np.cumsum([len(x) for x in names])[:-1]
    rows = [(x[s], o[s]) for x, s, o in zip(names, np.split(several[group], edges), np.split(often[group], edges), strict=True)]
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                     "names": pa.array([packed(x) for x, _ in rows], pa.binary()), "often": pa.array([packed(o) for _, o in rows], pa.binary())})


def equal_runs(texts: np.ndarray) -> np.ndarray:
    """A number for each run's text (rows of ``_WIDTH`` bytes); equal numbers mean equal texts."""
    digits = texts.view(np.uint64)
    hashes = np.zeros(len(texts), np.uint64)
    for digit in digits.T:
        hashes = mix(hashes * np.uint64(3) + digit)
    order = np.argsort(hashes, kind="stable")
    number = np.zeros(len(texts), np.int64)
    number[order[1:]] = np.cumsum((digits[order[1:]] != digits[order[:-1]]).any(1))
    return number


def repeated_windows(texts: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows that begin at ``at`` in ``texts`` (bytes), by digits and within their groups.

    Gives the windows that have an equal one, equal ones side by side, and where each set of equal ones begins.
    """
    digits = np.ndarray((len(texts) - 7,), ">u8", texts, strides=(1,))
    live, first = np.arange(len(at)), np.zeros(0, np.int64)
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        digit = digits[at[live] + depth].astype(np.uint64)
        order = np.lexsort((digit, group))
        live, digit, group = live[order], digit[order], group[order]
        first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1]))[:len(live)])
        size = np.diff(np.append(first, len(live)))
        kept, group = np.repeat(size > 1, size), np.repeat(np.arange(len(first)), size)
        live, group, size = live[kept], group[kept], size[size > 1]
        first = np.cumsum(size) - size
    return live, first


def _run_texts(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    rows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(_WIDTH, np.uint8)), _WIDTH)[begin]
    rows[np.arange(_WIDTH) >= (end - begin + LENGTH - 1)[:, None]] = 0
    return rows


def _least(number: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The least id among the rows with the same number."""
    least = np.full(number.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, number, ids)
    return least[number]


_RUNS = "bucket long, chunk long, begin binary, windows binary, names binary, ids binary, texts binary"


def _runs(buckets: int):
    """The runs of shared names by bucket. Those that a smaller id of the chunk holds too are settled, and go without their texts."""
    def of(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data, offsets = unpacked(row["data"], np.uint8), unpacked(row["offsets"], np.int64)
                begin, end, names = named_runs(data, offsets)
                known = np.concatenate([(np.uint64(x["bucket"]) << np.uint64(32)) | unpacked(x["names"], np.uint32) for x in row["shared"]])
                often = np.concatenate([unpacked(x["often"], bool) for x in row["shared"]])
                order = np.argsort(known)
                key = (_bucket(names, buckets) << np.uint64(32)) | (names & np.uint64(0xFFFFFFFF))
                place = order[np.minimum(np.searchsorted(known, key, sorter=order), len(order) - 1)] if len(order) else np.zeros(0, np.int64)
                held = np.flatnonzero(known[place] == key) if len(order) else place
                begin, end, names, often = begin[held], end[held], names[held], often[place[held]]
                count = np.where(often, end - begin, 1)
                begin = np.repeat(begin, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                alone = np.repeat(often, count)
                end, names = np.where(alone, begin + 1, np.repeat(end, count)), np.repeat(names, count)
                if not len(begin):
                    continue
                texts = _run_texts(data, begin, end)
                for digit in texts.view(np.uint64).T:
                    names[alone] = mix(names[alone] * np.uint64(3) + digit[alone])
                ids = unpacked(row["ids"], np.int64)[np.searchsorted(offsets, begin, "right") - 1]
                settled, bucket, rows = _least(equal_runs(texts), ids) < ids, _bucket(names, buckets).astype(np.int64), []
                for b, at in _parts(np.where(settled, -1, bucket)):
                    sent = [packed(x) if b >= 0 else None for x in (names[at], ids[at], texts[at])]
                    rows.append((b if b >= 0 else row["chunk"] % buckets, row["chunk"], packed(begin[at].astype(np.uint32)), packed((end - begin)[at].astype(np.uint32)), *sent))
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int64()] * 2 + [pa.binary()] * 5, strict=True)],
                                      ["bucket", "chunk", "begin", "windows", "names", "ids", "texts"])
    return of


def removed_windows(names: np.ndarray, ids: np.ndarray, windows: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For every run, a bit for each of its windows that a smaller id holds too."""
    number = equal_runs(texts)
    least = _least(number, ids)
    removed = np.where(least < ids, (1 << windows) - 1, 0)
    # Of equal runs one is compared further, and only with other runs of the same name.
    _, one = np.unique(number, return_index=True)
    _, name, runs = np.unique(names[one], return_inverse=True, return_counts=True)
    several = runs[name] > 1
    one, name = one[several], name[several]
    count = windows[one]
    run = np.repeat(np.arange(len(one)), count)
    step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    found, first = repeated_windows(texts.reshape(-1), one[run] * _WIDTH + step, name[run])
    if len(found):
        low = np.repeat(np.minimum.reduceat(least[one[run[found]]], first), np.diff(np.append(first, len(found))))
        gone = found[low < least[one[run[found]]]]
        bits = np.zeros(number.max() + 1, np.int64)
        bits[number[one]] = np.bincount(run[gone], 2.0 ** step[gone], len(one)).astype(np.int64)
        removed |= bits[number]
    return removed


def _settle(table: pa.Table) -> pa.Table:
    """The removed windows of a bucket's runs, returned to each chunk."""
    windows = [unpacked(x.as_py(), np.uint32).astype(np.int64) for x in table["windows"]]
    begin, removed = [unpacked(x.as_py(), np.uint32) for x in table["begin"]], [(1 << x) - 1 for x in windows]
    open_ = np.flatnonzero(table["texts"].is_valid().to_numpy())
    if len(open_):
        column = lambda name, kind: np.concatenate([unpacked(x.as_py(), kind) for x in table[name].take(open_)])
        found = removed_windows(column("names", np.uint64), column("ids", np.int64), np.concatenate([windows[i] for i in open_]), column("texts", np.uint8).reshape(-1, _WIDTH))
        for i, part in zip(open_, np.split(found, np.cumsum([len(begin[i]) for i in open_])[:-1]), strict=True):
            removed[i] = part
    return pa.table({"chunk": table["chunk"], "begin": pa.array([packed(b[r > 0]) for b, r in zip(begin, removed, strict=True)], pa.binary()),
                     "removed": pa.array([packed(r[r > 0].astype(np.uint32)) for r in removed], pa.binary())})


def _kept(batches):
    """Every text without its removed bytes."""
    for batch in batches:
        for row in batch.to_pylist():
            data, offsets = unpacked(row["data"], np.uint8), unpacked(row["offsets"], np.int64)
            begins = np.zeros(len(data) + LENGTH, np.int64)
            for part in row["settled"] or ():
                begin, bits = unpacked(part["begin"], np.uint32).astype(np.int64), unpacked(part["removed"], np.uint32)
                for step in range(_REACH):
                    begins[begin[(bits >> step) & 1 == 1] + step + LENGTH] = 1
            begins = np.cumsum(begins)
            gone = begins[LENGTH:] > begins[:-LENGTH]
            opens = np.zeros(len(data) + 1, bool)
            opens[offsets] = True
            start = np.flatnonzero(gone & (np.append(True, ~gone[:-1])[:len(gone)] | opens[:-1]))
            end = np.flatnonzero(gone & (np.append(~gone[1:], True)[:len(gone)] | opens[1:])) + 1
            spans = np.searchsorted(start, offsets)
            text = np.searchsorted(offsets, start, "right") - 1
            left = np.append(0, np.cumsum(~gone))[offsets]
            ids = pa.array(unpacked(row["ids"], np.int64), mask=unpacked(row["nameless"], bool))
            places = pa.StructArray.from_arrays([pa.array(start - offsets[text]), pa.array(end - offsets[text])], ["start", "end"])
            yield pa.record_batch([ids, pa.array(np.diff(offsets)), pa.ListArray.from_arrays(spans.astype(np.int32), places),
                                   pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])])],
                                  ["doc_id", "n_bytes", "removed", "kept"])


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of ``docs`` (doc_id, text).

    ``removed`` lists the spans of bytes covered by windows that a smaller id holds too;
    ``kept`` is the rest of the text in UTF-8, which a cut can split within a character.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "repeated-bytes")
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(_chunks, "data binary, ids binary, offsets binary, nameless binary, size long")
     .withColumn("chunk", F.monotonically_increasing_id()).write.option("compression", "none").parquet(f"{folder}/chunks"))
    chunks = spark.read.parquet(f"{folder}/chunks")
    buckets = max(1, -(-(chunks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES))

    names = chunks.select("chunk", "data", "offsets").mapInArrow(_names(buckets), "bucket long, chunk long, names binary, counts binary")
    shared = names.groupBy("bucket").applyInArrow(_shared, "chunk long, bucket long, names binary, often binary")
    held = shared.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "names", "often")).alias("shared"))
    runs = chunks.select("chunk", "data", "offsets", "ids").join(held, "chunk").mapInArrow(_runs(buckets), _RUNS)
    settled = (runs.groupBy("bucket").applyInArrow(_settle, "chunk long, begin binary, removed binary")
               .groupBy("chunk").agg(F.collect_list(F.struct("begin", "removed")).alias("settled")))
    return (chunks.join(settled, "chunk", "left").select("data", "ids", "offsets", "nameless", "settled")
            .mapInArrow(_kept, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))
