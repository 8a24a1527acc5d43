"""Results of the queries over whole tables, against plain versions of the same question."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fareway.llm import queries, tokens
from fareway.sources.tables import read_table

RULES = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
         "access": ("AKIA[A-Z0-9]+", 0, 0, 18), "hex": ("[0-9a-f]+", 0, 0, 16)}


@pytest.fixture(params=["root_small", "root_odd"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def texts_of(spark, root: str) -> dict[int, str | None]:
    return dict(read_table(spark, root, "documents").select("doc_id", "text").collect())


def fold(doc_id: int, count: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % count


def ids_of(text: str | None, end: int) -> np.ndarray:
    tokenizer = tokens.encoder(tokens.default_tokenizer()).tokenizer
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def spy(monkeypatch, module) -> list:
    """The rows that a module's ``fit`` is given from now on."""
    given, fit = [], module.fit
    monkeypatch.setattr(module, "fit", lambda rows: given.append(rows) or fit(rows))
    return given


def test_secret_counts_and_checksums(spark, root):
    texts = texts_of(spark, root)
    found = queries.document_secrets(spark, root)
    assert found.dtypes == [("doc_id", "bigint"), ("n_assign", "bigint"), ("n_access", "bigint"), ("n_hex", "bigint"), ("base_sha256", "string"), ("spans", "string")]
    found = found.collect()
    assert sorted(r.doc_id for r in found) == sorted(texts) and any(r.n_assign for r in found)
    for row in found:
        spans = sorted((m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (rule, flags, group, least)) in enumerate(RULES.items())
                       for m in re.finditer(rule, texts[row.doc_id] or "", flags) if len(m[group]) >= least)
        base = [span for _, _, span in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest() and set(base) <= set(row.spans.split(","))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(span.startswith(kind) for span in base) for kind in RULES]


def test_nearest_vectors_are_those_of_brute_force(spark, root):
    rows = {r.vec_id: np.array(r.embedding, float) for r in read_table(spark, root, "embeddings").collect() if r.embedding and None not in r.embedding}
    rows = {i: v for i, v in rows.items() if np.isfinite(v).all() and v.any()}
    found = queries.nearest_vectors(spark, root)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    per: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        per.setdefault(r.query_id, []).append(r)
        assert r.score == pytest.approx(rows[r.query_id] @ rows[r.vec_id], abs=1e-12)
    assert per.keys() == {i for i in rows if i % 20 == 0}
    hits = 0
    for query, near in per.items():
        assert [r.rank for r in near] == list(range(1, 21)) and near == sorted(near, key=lambda r: (-r.score, r.vec_id))
        best = sorted((-float(v @ rows[query]), i) for i, v in rows.items() if i != query)[:20]
        hits += len({i for _, i in best} & {r.vec_id for r in near})
    assert hits >= 0.95 * 20 * len(per)


def test_archived_pages(spark, root):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, root, "pages").collect()}
    last = {data: page for page, data in sorted(pages.items())}
    found = queries.archived_pages(spark, root)
    assert found.dtypes == [("page_id", "bigint"), ("payload_bytes", "bigint"), ("payload_digest", "string"), ("record_type", "string"), ("refers_to", "bigint")]
    expected = []
    for page, data in pages.items():
        original = last[data] if len(data) >= 1000 else page
        expected.append((page, len(data), hashlib.sha1(data).hexdigest(), *(("response", None) if original == page else ("revisit", original))))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_languages_are_learned_without_the_held_out_fold(spark, root_small, monkeypatch):
    docs = {r.doc_id: r for r in read_table(spark, root_small, "documents").collect()}
    given = spy(monkeypatch, queries.language)
    found = queries.document_languages(spark, root_small)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    assert {r.key for r in given[0].collect()} == {i for i in docs if fold(i, 4) != 2}
    found, right = found.collect(), []
    assert sorted(r.doc_id for r in found) == sorted(docs)
    for r in found:
        text, lang = docs[r.doc_id].text, docs[r.doc_id].lang
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        if r.held_out and lang and r.lang_pred != "und":
            right.append(r.lang_pred == lang)
    assert np.mean(right) >= 0.9


def test_quality_is_learned_without_the_held_out_fold(spark, root_small, monkeypatch):
    docs = texts_of(spark, root_small)
    labels = {r.doc_id: r.quality for r in read_table(spark, root_small, "labels").collect()}
    given = spy(monkeypatch, queries.quality)
    found = queries.document_quality(spark, root_small)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    assert {r.key for r in given[0].collect()} == {i for i in labels if i in docs and fold(i, 5) != 0}
    found = found.collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert np.mean([r.predicted == labels[r.doc_id] for r in found if r.held_out and labels.get(r.doc_id) is not None]) >= 0.9


def test_token_files_hold_the_tokenizers_ids(spark, root):
    expected, start = [], 0
    for doc_id, text in sorted(texts_of(spark, root).items()):
        ids = ids_of(text, 1)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = queries.token_file_digests(spark, root)
    assert found.dtypes == [("doc_id", "bigint"), ("start", "bigint"), ("n_tokens", "bigint"), ("ids_crc32", "bigint")]
    assert sorted(map(tuple, found.collect())) == expected


def test_packed_pieces_hold_every_id_once(spark, root):
    ids = {doc_id: ids_of(text, 2) for doc_id, text in texts_of(spark, root).items()}
    found = queries.packed_sequences(spark, root)
    assert found.dtypes == [("doc_id", "bigint"), ("start", "bigint"), ("length", "bigint"), ("ids_crc32", "bigint"), ("doc_tokens", "bigint"),
                            ("sequence_id", "bigint"), ("offset", "bigint")]
    found, reached, filled = found.collect(), Counter(), Counter()
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == reached[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert 0 < r.length == len(piece) and r.ids_crc32 == zlib.crc32(piece.tobytes())
        reached[r.doc_id] += r.length
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    total = sum(map(len, ids.values()))
    assert reached == {doc_id: len(x) for doc_id, x in ids.items()} and max(filled.values()) <= 4096 and len(filled) == -(-total // 4096)


def test_bytes_seen_in_an_earlier_document_are_removed(spark, root_tiny):
    seen: set[bytes] = set()
    expected = []
    for doc_id, text in sorted(texts_of(spark, root_tiny).items()):
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        drop = np.zeros(len(data) + 1, np.int64)
        for i, string in enumerate(strings):
            if string in seen:
                drop[i:i + 50] = 1
        seen.update(strings)
        kept = bytes(np.frombuffer(data, np.uint8)[drop[:-1] == 0])
        expected.append((doc_id, len(data), int(drop.sum()), int((np.diff(drop, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    found = queries.repeated_byte_strings(spark, root_tiny)
    assert [t for _, t in found.dtypes] == ["bigint"] * 4 + ["string"]
    assert sorted(map(tuple, found.collect())) == expected
