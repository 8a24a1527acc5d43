"""Trip questions against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from fareway.plans import trip_queries as q
from fareway.sources import tables
from tests.compare import assert_matches

CASES = [
    ("run_trips_on_day", "TRIPS_ON_DAY_SQL", False),
    ("run_trips_within_day", "TRIPS_WITHIN_DAY_SQL", False),
    ("run_longest_trips_by_distance", "LONGEST_TRIPS_BY_DISTANCE_SQL", True),
    ("run_top_boroughs_by_revenue", "TOP_BOROUGHS_BY_REVENUE_SQL", True),
    ("run_top_pickups_by_fare", "TOP_PICKUPS_BY_FARE_SQL", True),
    ("run_top_tip_dropoff_zones", "TOP_TIP_DROPOFF_ZONES_SQL", True),
    ("run_zero_fare_trips", "ZERO_FARE_TRIPS_SQL", False),
    ("run_longest_trip_hours", "LONGEST_TRIP_HOURS_SQL", False),
    ("run_least_frequent_pickup_zone", "LEAST_FREQUENT_PICKUP_ZONE_SQL", True),
    ("run_fhv_trips_on_day", "FHV_TRIPS_ON_DAY_SQL", False),
]


@pytest.mark.parametrize("func,sql,ordered", CASES)
def test_matches_reference_sql(spark, root_small, func, sql, ordered):
    assert_matches(getattr(q, func)(spark, root_small), root_small, getattr(q, sql), ordered)


@pytest.mark.parametrize("func,sql,ordered", CASES)
def test_matches_reference_sql_on_odd_rows(spark, root_odd, func, sql, ordered):
    assert_matches(getattr(q, func)(spark, root_odd), root_odd, getattr(q, sql), ordered)


DAY_QUESTIONS = [
    (lambda trips, zones: q.trips_on_day(trips, q.DEFAULT_DAY), "TRIPS_ON_DAY_SQL"),
    (lambda trips, zones: q.trips_within_day(trips, q.DEFAULT_DAY), "TRIPS_WITHIN_DAY_SQL"),
    (lambda trips, zones: q.top_boroughs_by_revenue(trips, zones, q.DEFAULT_DAY), "TOP_BOROUGHS_BY_REVENUE_SQL"),
]


def test_a_table_that_stores_the_date_is_read_for_that_day_only(spark, root_tiny, workdir):
    green, zones = tables.green_trips(spark, root_tiny), tables.taxi_zones(spark, root_tiny)
    dated = green.withColumn("pickup_date", F.to_date(q.GREEN_PICKUP))
    dated.repartition("pickup_date").write.partitionBy("pickup_date").parquet(f"{workdir}/trips")
    # Deliberately unreadable file of another day, made up for the test: whoever reads that day fails.
    broken = pathlib.Path(workdir, "trips", "pickup_date=2022-09-17", "broken.parquet")
    broken.parent.mkdir(exist_ok=True)
    broken.write_text("not a Parquet file")
    trips = spark.read.schema(dated.schema).parquet(f"{workdir}/trips")
    for ask, sql in DAY_QUESTIONS:
        assert_matches(ask(trips, zones), root_tiny, getattr(q, sql), ordered=True)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        q.trips_on_day(trips.drop("pickup_date"), q.DEFAULT_DAY).collect()
