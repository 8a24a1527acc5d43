"""The corpus pipeline's stages on the small dataset."""

from __future__ import annotations

import corpus_pipeline
from fareway.sources.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark, root_tiny):
    docs = read_table(spark, root_tiny, "documents")
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root_tiny)
        assert kept.schema.names == docs.schema.names
        assert 0.5 * rows < kept.count() <= rows


def test_run_packs_what_the_stages_keep(spark, root_tiny):
    pieces = corpus_pipeline.run(spark, root_tiny)
    assert 0 < pieces.select("doc_id").distinct().count() <= read_table(spark, root_tiny, "documents").count()
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_one_row_of_each_group_stays_also_with_repeated_and_null_ids(spark, root_tiny):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("oak", "elm", "fir"))
    docs = spark.createDataFrame([(7, one), (7, one), (None, two), (None, two), (3, three), (None, three), (5, three)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, root_tiny).collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.text != two) == [(three, 3), (one, 7)]
    assert [r.doc_id for r in kept if r.text == two] == [None]


def test_documents_stay_when_none_has_a_language_label(spark, root_tiny):
    docs = spark.createDataFrame([(1, "one two", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.identify_language(spark, docs, root_tiny).collect()] == [1]
