"""Square-root generators: known values, brute force, and agreement of both generator routes."""

from __future__ import annotations

import math

import pytest

from fareway.plans import sequences as s
from fareway.sources import generators as g
from tests.compare import assert_matches


def test_sequence_of_five_sums_to_known_value(spark):
    rows = g.square_root_sequence(spark, 5).collect()
    assert [r.n for r in sorted(rows)] == [1, 2, 3, 4, 5]
    assert round(sum(r.root for r in rows), 6) == 8.382332


@pytest.mark.parametrize("limit", [0, -3])
def test_empty_sequences(spark, limit):
    assert g.square_root_sequence(spark, limit).count() == 0
    assert g.square_root_running_sum(spark, limit).count() == 0


@pytest.mark.parametrize("slice_size", [1, 4, 7, 1 << 20])
def test_running_sum_matches_a_plain_loop(spark, slice_size):
    rows = sorted(g.square_root_running_sum(spark, 50, slice_size=slice_size).collect())
    assert [r.n for r in rows] == list(range(1, 51))
    total = 0.0
    for r in rows:
        total += math.sqrt(r.n)
        assert r.root == math.sqrt(r.n)
        assert r.running_sum == pytest.approx(total, rel=1e-12)
        assert r.line == f"{math.sqrt(r.n):.3f},  {total:.3f}"


def test_running_sum_of_thirteen(spark):
    last = g.square_root_running_sum(spark, 13).orderBy("n").collect()[-1]
    assert round(last.running_sum, 6) == 32.854556
    assert last.line == "3.606,  32.855"


def test_nth(spark):
    assert [tuple(r) for r in g.square_root_nth(spark, 13, 13).collect()] == [(13, math.sqrt(13))]
    assert g.square_root_nth(spark, 14, 13).count() == 0
    assert g.square_root_nth(spark, 0, 13).count() == 0


def test_per_row_generator_splits_big_limits_and_repeats(spark):
    rows = spark.createDataFrame([(5,), (None,), (0,), (3,), (5,), (-2,)], "Age bigint")
    got = sorted(tuple(r) for r in g.square_roots_per_row(rows, "Age", chunk_size=2).collect())
    want = sorted((lim, n, math.sqrt(n)) for lim in (5, 3, 5) for n in range(1, lim + 1))
    assert got == want


def test_table_function_route_agrees(spark):
    rows = spark.createDataFrame([(5,), (None,), (0,), (3,), (5,)], "Age bigint")
    rows.createOrReplaceTempView("ages")
    name = g.register_square_roots(spark)
    via_udtf = spark.sql(f"SELECT s.* FROM ages, LATERAL {name}(ages.Age) s")
    assert sorted(via_udtf.collect()) == sorted(g.square_roots_per_row(rows, "Age").collect())


CASES = [
    ("run_square_root_sequence", "SQUARE_ROOT_SEQUENCE_SQL"),
    ("run_square_root_nth", "SQUARE_ROOT_NTH_SQL"),
    ("run_square_roots_per_limit", "SQUARE_ROOTS_PER_LIMIT_SQL"),
]


@pytest.mark.parametrize("func,sql", CASES)
def test_matches_reference_sql(spark, root_small, func, sql):
    assert_matches(getattr(s, func)(spark, root_small), root_small, getattr(s, sql))


def test_running_sum_matches_reference_sql_within_float_error(spark, root_small):
    from tests.compare import duck
    got = {r.n: r for r in s.run_square_root_running_sum(spark, root_small).collect()}
    expected = duck(root_small).execute(s.SQUARE_ROOT_RUNNING_SUM_SQL).fetchall()
    assert len(got) == len(expected)
    for n, root, running_sum, line in expected:
        row = got[n]
        assert row.root == root
        assert row.running_sum == pytest.approx(running_sum, rel=1e-12)
        assert row.line == line
