"""Whole-table trip reports against reference SQL, plus properties of the ordered ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareway.plans import trip_reports as r
from fareway.sources import tables
from tests.compare import assert_matches, bag_difference, duck

CASES = [
    ("run_trips_with_zones", "TRIPS_WITH_ZONES_SQL", False),
    ("run_trips_with_pickup_dropoff_zones", "TRIPS_WITH_PICKUP_DROPOFF_ZONES_SQL", False),
    ("run_zone_pair_trip_counts", "ZONE_PAIR_TRIP_COUNTS_SQL", False),
    ("run_longest_trip_per_day", "LONGEST_TRIP_PER_DAY_SQL", False),
    ("run_daily_borough_revenue", "DAILY_BOROUGH_REVENUE_SQL", False),
    ("run_feed_daily_trip_counts", "FEED_DAILY_TRIP_COUNTS_SQL", False),
    ("run_metered_trips_union", "METERED_TRIPS_UNION_SQL", False),
    ("run_monthly_quality_report", "MONTHLY_QUALITY_REPORT_SQL", False),
    ("run_cumulative_fare_by_pickup", "CUMULATIVE_FARE_BY_PICKUP_SQL", False),
]


@pytest.mark.parametrize("func,sql,ordered", CASES)
def test_matches_reference_sql(spark, root_small, func, sql, ordered):
    assert_matches(getattr(r, func)(spark, root_small), root_small, getattr(r, sql), ordered)


@pytest.mark.parametrize("func,sql,ordered", CASES)
def test_matches_reference_sql_on_odd_rows(spark, root_odd, func, sql, ordered):
    assert_matches(getattr(r, func)(spark, root_odd), root_odd, getattr(r, sql), ordered)


def test_approx_distinct_within_five_percent(spark, root_small):
    got = dict(r.run_approx_distinct_pickup_locations(spark, root_small).collect())
    exact = dict(duck(root_small).execute(
        "SELECT source_file, count(DISTINCT PULocationID) FROM green_trips GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_global_row_index_is_a_permutation_in_order(spark, root_odd, slices):
    trips = tables.green_trips(spark, root_odd)
    indexed = r.global_row_index(trips, num_slices=slices)
    n = trips.count()
    stats = indexed.agg(F.min("index"), F.max("index"), F.count_distinct("index"), F.count("*")).first()
    assert tuple(stats) == (0, n - 1, n, n)
    # Rows sorted by index never go backwards in the key order.
    table = indexed.toArrow()
    order = table.column("index").to_pylist()
    cols = [table.column(c).to_pylist() for c in r.ROW_ORDER]
    rows = [tuple((v is not None, v) for v in vals) for _, *vals in sorted(zip(order, *cols))]
    assert all(a <= b for a, b in zip(rows, rows[1:]))
    # The same bag of rows comes back.
    assert bag_difference(table.drop(["index"]), trips.toArrow()) == (0, 0)
