"""Removal of repeated byte strings, compared with a plain version over all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fareway.llm import repeated_bytes


def plain(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    """What is left of every text, and the removed spans, by a dictionary of all 50-byte strings."""
    rows = [(float("inf") if i is None else i, i, (t or "").encode()) for i, t in texts]
    least: dict[bytes, float] = {}
    for order, _, data in rows:
        for at in range(len(data) - 49):
            least[data[at:at + 50]] = min(order, least.get(data[at:at + 50], order))
    found = []
    for order, doc_id, data in rows:
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if least[data[at:at + 50]] < order:
                gone[at:at + 50] = True
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0))
        found.append((doc_id, len(data), tuple((int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)), bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])))
    return found


def invented(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Texts made up for the test, with copies, cut copies, common lines and repeated letters."""
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    line = " ".join(word() for _ in range(20))
    texts = [" ".join(word() for _ in range(rng.randint(0, 200))) for _ in range(60)]
    for _ in range(120):
        a, b = rng.choice(texts), rng.choice(texts)
        low = rng.randint(0, len(a))
        texts.append(rng.choice([a, b[:len(b) // 2] + a[low:low + rng.randint(40, 300)] + b[len(b) // 2:], a + line + b, "x" * rng.randint(0, 200) + a]))
    ids = rng.sample(range(10_000), len(texts))
    return [*zip(ids, texts, strict=True), (None, texts[0]), (None, texts[0]), (ids[3], texts[3]), (20_000, None), (20_001, "")]


def test_equal_to_a_plain_version(spark):
    rows = invented(random.Random(1))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "'clash' as kept")
    found = [(r.doc_id, r.n_bytes, tuple((s.start, s.end) for s in r.removed), bytes(r.kept)) for r in repeated_bytes.without_repeated_bytes(docs).collect()]
    assert sorted(found, key=repr) == sorted(plain(rows), key=repr)


@pytest.mark.parametrize("often", [0, 10**9])
def test_tasks_agree_on_any_cut_of_the_table(monkeypatch, often):
    """The tasks one after another, on small chunks and blocks, with windows sent on their own or in runs."""
    monkeypatch.setattr(repeated_bytes, "_BLOCK", 700)
    monkeypatch.setattr(repeated_bytes, "OFTEN", often)
    rows = invented(random.Random(3))
    one_table = lambda batches: pa.concat_tables([pa.Table.from_batches([b]) for b in batches])
    grouped = lambda t, key: [t.filter(pc.equal(t[key], v)) for v in sorted(set(t[key].to_pylist()))]
    chunks = []
    for number, begin in enumerate(range(0, len(rows), 30)):
        ids, texts = zip(*rows[begin:begin + 30], strict=True)
        batch = pa.record_batch([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])
        chunks += [{"chunk": number, **r} for b in repeated_bytes._chunks([batch]) for r in b.to_pylist()]
    names = one_table(repeated_bytes._names(3)([pa.RecordBatch.from_pylist(chunks)]))
    shared = [r for g in grouped(names, "bucket") for r in repeated_bytes._shared(g).to_pylist()]
    joined = [c | {"shared": [s for s in shared if s["chunk"] == c["chunk"]]} for c in chunks]
    runs = one_table(repeated_bytes._runs(3)([pa.RecordBatch.from_pylist(joined)]))
    settled = [r for g in grouped(runs, "bucket") for r in repeated_bytes._settle(g).to_pylist()]
    final = [c | {"settled": [s for s in settled if s["chunk"] == c["chunk"]]} for c in chunks]
    found = [(r["doc_id"], r["kept"]) for b in repeated_bytes._kept([pa.RecordBatch.from_pylist(final)]) for r in b.to_pylist()]
    assert sorted(found, key=repr) == sorted(((i, kept) for i, _, _, kept in plain(rows)), key=repr)


def test_an_empty_table(spark):
    assert repeated_bytes.without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
