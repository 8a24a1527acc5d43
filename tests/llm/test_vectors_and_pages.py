"""Nearest neighbours against brute force, and web archives by round trip."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareway.llm import neighbours, warc


def brute_force(ids: np.ndarray, vectors: np.ndarray, query: int, k: int) -> list[int]:
    scores = (vectors * vectors[ids == query][0]).sum(1)
    return [i for i in ids[np.lexsort((ids, -scores))].tolist() if i != query][:k]


def test_neighbours_reach_high_recall(spark):
    vectors = np.random.default_rng(2).standard_normal((6000, 32))
    ids = np.arange(6000)
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 200 == 0, k=10).collect()
    exact = vectors.astype(np.float32).astype(float)
    hits = [len({r.vec_id for r in found if r.query_id == q} & set(brute_force(ids, exact, q, 10))) for q in range(0, 6000, 200)]
    assert np.mean(hits) >= 9 and len(found) == 300


def test_neighbours_of_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, [1.0]), (8, [-1.0, 5.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 5 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 8, -1.0)]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_a_repeated_id_is_asked_for_once(spark):
    vectors = spark.createDataFrame([(i % 30, [float(i % 30), 1.0]) for i in range(60)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 3, k=4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 29), (2, 29), (3, 28), (4, 28)]


@pytest.mark.parametrize("least_bytes", [1000, 10])
def test_archives_give_back_pages_and_store_copies_once(spark, workdir, least_bytes):
    copy, other = "é<p>\r\n\r\nWARC/1.1\r\n" * 60, "x" * 999
    rows = [(1, "http://a/ b\r\nX: y", copy), (2, None, copy), (9, "http://c", copy), (3, "u", other), (4, "u", other), (5, "u", None), (6, "u", ""),
            (None, "u", copy)] + [(100 + i, "u", f"{i}" * 3000) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    warc.write_archives(pages, f"{workdir}/archive", least_bytes)
    found = {r.page_id: r for r in warc.read_archives(spark, f"{workdir}/archive").collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data, row = (html or "").encode(), found[page_id]
        group = [i for i, _, h in rows if h == html and i is not None]
        original = max(group) if len(data) >= least_bytes else page_id
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if page_id == original else ("revisit", original))
        assert row.payload == (data if page_id == original else None)


def test_archives_of_an_empty_table(spark, workdir):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{workdir}/none")
    assert warc.read_archives(spark, f"{workdir}/none").count() == 0


def test_archive_dates_are_in_utc(spark, workdir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pages = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")
        warc.write_archives(pages, f"{workdir}/dated", captured=F.lit("2024-01-05T12:00:00Z").cast("timestamp"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert "WARC-Date: 2024-01-05T12:00:00Z" in spark.read.option("lineSep", "\n").text(f"{workdir}/dated").toPandas().value.str.strip().tolist()
