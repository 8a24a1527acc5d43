"""Column profiles, against counts taken column by column."""

from __future__ import annotations

from fareway.plans.column_profile import profile, run_feed_column_profile
from tests.compare import duck


def test_profile_of_odd_values(spark):
    nan = float("nan")
    rows = [(0.0, "a", None, None), (-0.0, "A", None, None), (nan, "", None, None), (nan, "a ", None, None), (None, None, None, None), (nan, "a", None, None)]
    found = {r.column_name: tuple(r)[3:] for r in profile(spark.createDataFrame(rows, "x double, `t.t` string, at timestamp_ntz, n long")).collect()}
    assert found["x"] == (6, 1, 2, 3, 0.0, 0.0, None, None, None)
    assert found["t.t"] == (6, 1, 4, 2, None, None, None, None, 2)
    assert found["at"] == found["n"] == (6, 6, 0, 0, None, None, None, None, None)


def test_profile_of_the_feeds(spark, root_small):
    con, found = duck(root_small), run_feed_column_profile(spark, root_small).collect()
    assert len({(r.feed, r.position) for r in found}) == len(found)
    for r in found:
        table, column = f"{r.feed}_trips", f'"{r.column_name}"'
        rows, known, values = con.execute(f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}").fetchone()
        top = con.execute(f"SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})").fetchone()[0]
        assert (r.rows, r.nulls, r.distinct_values, r.top_rows) == (rows, rows - known, values, top)
        low, high = (r.min_number, r.max_number) if r.min_number is not None else (r.min_time, r.max_time)
        if low is not None:
            where = f"WHERE NOT isnan({column})" if r.data_type == "double" else ""
            assert (low, high) == con.execute(f"SELECT min({column}), max({column}) FROM {table} {where}").fetchone()
