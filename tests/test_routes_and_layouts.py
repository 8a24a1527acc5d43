"""Route summaries, clustered tables, SQL over named tables, and files whose columns change."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fareway.plans import cab_balance, named_sql, routes
from fareway.sources import drift
from tests.compare import assert_matches, duck


def test_balance_matches_reference_sql_and_joins_without_a_shuffle(spark, root_small, capsys):
    found = cab_balance.run_zone_cab_balance(spark, root_small)
    assert_matches(found, root_small, cab_balance.ZONE_CAB_BALANCE_SQL)
    names = [t.name for t in spark.catalog.listTables() if t.name.startswith(("departures_", "arrivals_"))]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        one, other = (spark.table(next(n for n in names if n.startswith(kind))) for kind in ("departures_", "arrivals_"))
        cab_balance.days_of(one, "departures").join(cab_balance.days_of(other, "arrivals"), "location_id").explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_routes_are_within_five_percent(spark, root_small, workdir):
    exact = {r[0]: r[1:] for r in duck(root_small).execute(routes.ACTIVE_ROUTES_EXACT_SQL).fetchall()}
    found = {r.pickup_date: (r.trips, r.distinct_routes) for r in routes.run_active_routes_28_days(spark, root_small).collect()}
    assert found.keys() == exact.keys() and len(found) > 300
    assert all(found[d][0] == n and abs(found[d][1] - k) <= 0.05 * k for d, (n, k) in exact.items())


def test_any_range_of_days_is_answered_from_summaries(spark):
    day = lambda n: dt.date(2022, 1, n)
    trips = spark.createDataFrame([(day(1), 1, 2), (day(1), 1, 2), (day(2), 2, 1), (day(9), 1, 2), (day(9), None, 2)], "pickup_date date, PULocationID long, DOLocationID long")
    summaries = routes.summarise_days(trips)
    assert tuple(routes.routes_between(summaries, day(1), day(8)).first()) == (3, 2.0)
    assert tuple(routes.routes_between(summaries, day(3), day(8)).first())[0] == 0


def test_sql_over_named_tables(spark, root_small):
    assert_matches(named_sql.run_sql_over_named_tables(spark, root_small), root_small, named_sql.SHARED_RIDES_REFERENCE_SQL)
    one = spark.range(3)
    assert named_sql.sql_over(spark, "SELECT count(*) FROM a JOIN b USING (id)", {"a": one, "b": one}).first()[0] == 3
    one.createOrReplaceTempView("mine")
    with pytest.raises(ValueError, match="Mine"):
        named_sql.sql_over(spark, "SELECT 1", {"Mine": one})
    assert spark.table("mine").count() == 3
    spark.catalog.dropTempView("mine")


def test_files_with_other_columns_read_as_one_table(spark, workdir):
    frames = {"a.parquet": spark.createDataFrame([(1, 2.5, "x")], "Id int, n double, old string"),
              "b.parquet": spark.createDataFrame([(2**40, 7, None), (2**40, 7, None)], "ID long, n long, new date")}
    paths = {name: os.path.join(workdir, name) for name in frames}
    for name, frame in frames.items():
        frame.coalesce(1).write.parquet(paths[name])
    found = drift.read_drifted(spark, paths, ["new", "id"])
    assert found.rows.dtypes == [("source_file", "string"), ("new", "date"), ("id", "bigint"), ("n", "double"), ("old", "string")]
    assert sorted(map(str, map(tuple, found.rows.collect()))) == sorted(map(str, [("a.parquet", None, 1, 2.5, "x")] + [("b.parquet", None, 2**40, 7.0, None)] * 2))
    assert ("a.parquet", "new", "lacks") in found.changes and ("b.parquet", "n", "types bigint") in found.changes and ("a.parquet", "id", "spells Id") in found.changes
    spark.createDataFrame([("z",)], "n string").write.parquet(f"{workdir}/c.parquet")
    with pytest.raises(ValueError, match="c.parquet: column n"):
        drift.read_drifted(spark, paths | {"c.parquet": f"{workdir}/c.parquet"})
    spark.createDataFrame([(2**53 + 1,)], "n long").write.parquet(f"{workdir}/d.parquet")
    with pytest.raises(Exception, match="too large"):
        drift.read_drifted(spark, paths | {"d.parquet": f"{workdir}/d.parquet"}).rows.collect()
