"""Person-feed appends and merges: reference SQL, known answers, and key checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareway.operators.merges import append, merge_accumulate, merge_keep_first, merge_upsert
from fareway.plans import people as p
from tests.compare import assert_matches

CASES = [
    ("run_people_append_evolving", "PEOPLE_APPEND_EVOLVING_SQL"),
    ("run_people_total_age", "PEOPLE_TOTAL_AGE_SQL"),
    ("run_people_merge_keep_first", "PEOPLE_MERGE_KEEP_FIRST_SQL"),
    ("run_people_merge_accumulate", "PEOPLE_MERGE_ACCUMULATE_SQL"),
    ("run_people_upsert", "PEOPLE_UPSERT_SQL"),
    ("run_split_known_new_people", "SPLIT_KNOWN_NEW_PEOPLE_SQL"),
    ("run_people_generate", "PEOPLE_GENERATE_FIRST_SQL"),
]


@pytest.mark.parametrize("func,sql", CASES)
def test_matches_reference_sql(spark, root_small, func, sql):
    assert_matches(getattr(p, func)(spark, root_small), root_small, getattr(p, sql))


def test_second_generated_feed(spark, root_small):
    got = p.run_people_generate(spark, root_small, "second")
    assert_matches(got, root_small, p.PEOPLE_GENERATE_SECOND_SQL)


@pytest.mark.parametrize("func,sql", [c for c in CASES if "merge" not in c[0] and "upsert" not in c[0]])
def test_matches_reference_sql_on_odd_rows(spark, root_odd, func, sql):
    assert_matches(getattr(p, func)(spark, root_odd), root_odd, getattr(p, sql))


def _generated(spark):
    return (p.generated_range(spark, 1, 5, "first").drop("Occupation"),
            p.generated_range(spark, 3, 8, "second"))


def _age_total(df):
    return df.agg(F.sum("Age")).first()[0]


def test_generated_feeds_give_the_known_totals(spark):
    base, incoming = _generated(spark)
    assert _age_total(append(base, incoming)) == 353
    assert _age_total(merge_keep_first(base, incoming, "ID")) == 251
    assert _age_total(merge_accumulate(base, incoming, "ID", ["Age"])) == 353
    assert _age_total(merge_upsert(base, incoming, "ID")) == 266


def test_accumulate_keeps_base_fields_and_adds_ages(spark):
    base = spark.createDataFrame([(1, "a", 10, "X"), (2, "b", None, "Y"), (3, "c", None, "Z")],
                                 "ID bigint, Name string, Age bigint, City string")
    incoming = spark.createDataFrame([(1, "A", 5, "x", "job"), (2, "B", 7, "y", None),
                                      (3, "C", None, "z", "j3"), (4, "D", 1, "w", "j4")],
                                     "ID bigint, Name string, Age bigint, City string, Occupation string")
    got = sorted(tuple(r) for r in merge_accumulate(base, incoming, "ID", ["Age"]).collect())
    assert got == [(1, "a", 15, "X", None), (2, "b", 7, "Y", None), (3, "c", None, "Z", None),
                   (4, "D", 1, "w", "j4")]


@pytest.mark.parametrize("merge", [merge_keep_first, merge_upsert])
def test_repeated_or_null_key_fails(spark, merge):
    base = spark.createDataFrame([(1, "a"), (1, "b")], "ID bigint, Name string")
    incoming = spark.createDataFrame([(2, "c")], "ID bigint, Name string")
    with pytest.raises(ValueError):
        merge(base, incoming, "ID").collect()
    nulls = spark.createDataFrame([(None, "a")], "ID bigint, Name string")
    with pytest.raises(ValueError):
        merge(incoming, nulls, "ID").collect()


def test_merges_fail_on_repeated_rows_of_odd_copy(spark, root_odd):
    # The odd copy repeats rows; when an ID repeats within a feed, the merge must stop.
    base, incoming = p._feeds(spark, root_odd)
    repeated = (base.groupBy("ID").count().where("count > 1").count()
                + incoming.groupBy("ID").count().where("count > 1").count())
    if repeated:
        with pytest.raises(ValueError):
            p.run_people_upsert(spark, root_odd).collect()
    else:
        assert p.run_people_upsert(spark, root_odd).count() > 0
