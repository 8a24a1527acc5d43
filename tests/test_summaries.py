"""Feed summaries against reference SQL, plus totals that must cover every row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareway.plans import summaries as s
from fareway.sources import tables
from tests.compare import assert_matches

CASES = [
    ("run_zone_revenue_share", "ZONE_REVENUE_SHARE_SQL"),
    ("run_vendor_monthly_summary", "VENDOR_MONTHLY_SUMMARY_SQL"),
    ("run_fhv_base_daily_counts", "FHV_BASE_DAILY_COUNTS_SQL"),
    ("run_monthly_zone_revenue", "MONTHLY_ZONE_REVENUE_SQL"),
    ("run_hourly_demand_profile", "HOURLY_DEMAND_PROFILE_SQL"),
]


@pytest.mark.parametrize("func,sql", CASES)
def test_matches_reference_sql(spark, root_small, func, sql):
    assert_matches(getattr(s, func)(spark, root_small), root_small, getattr(s, sql))


@pytest.mark.parametrize("func,sql", CASES)
def test_matches_reference_sql_on_odd_rows(spark, root_odd, func, sql):
    assert_matches(getattr(s, func)(spark, root_odd), root_odd, getattr(s, sql))


def test_shares_of_each_day_add_up_to_one(spark, root_odd):
    shares = s.run_zone_revenue_share(spark, root_odd)
    per_day = (shares.where(F.col("share").isNotNull())
               .groupBy("pickup_date").agg(F.sum("share").alias("total")))
    assert per_day.where(F.abs(F.col("total") - 1) > 1e-9).count() == 0
    assert shares.where(F.col("revenue_rank") == 1).select("pickup_date").distinct().count() \
        == shares.select("pickup_date").distinct().count()


def test_every_dispatch_is_counted_once(spark, root_odd):
    fhv = tables.fhv_trips(spark, root_odd)
    counts = s.fhv_base_daily_counts(fhv)
    assert counts.agg(F.sum("dispatches")).first()[0] == fhv.count()
    # Variants of one base number (case, blanks) fold into one key.
    keys = [r[0] for r in counts.select("dispatching_base_num").distinct().collect()]
    assert all(k == k.strip().upper() for k in keys)
    assert len(keys) == fhv.select(F.upper(F.trim("dispatching_base_num"))).distinct().count()


def test_base_counts_on_hand_built_rows(spark):
    # Made-up dispatch rows: one base written three ways, one unparseable pickup.
    rows = [("B00001", "2022-10-01 08:00:00"), ("b00001 ", "2022-10-01 23:59:59"),
            (" B00001", "2022-10-02 00:00:00"), ("B00002", "10/01/2022 08:00"),
            ("B00002", "2022-10-01 12:00:00"), ("B00002", "2022-10-01 12:00:00")]
    fhv = spark.createDataFrame(rows, "dispatching_base_num string, pickup_datetime string")
    got = {(r[0], str(r[1]) if r[1] else None): r[2]
           for r in s.fhv_base_daily_counts(fhv).collect()}
    assert got == {("B00001", "2022-10-01"): 2, ("B00001", "2022-10-02"): 1,
                   ("B00002", None): 1, ("B00002", "2022-10-01"): 2}


def test_vendor_summary_keeps_unknown_vendors(spark, root_odd):
    summary = s.run_vendor_monthly_summary(spark, root_odd)
    kept = (tables.green_trips(spark, root_odd)
            .where("passenger_count > 0 AND NOT isnan(passenger_count) "
                   "AND trip_distance > 0 AND NOT isnan(trip_distance)").count())
    assert summary.agg(F.sum("trips")).first()[0] == kept
    assert summary.where(F.col("VendorID").isNull()).count() > 0


def test_zone_revenue_counts_every_metered_trip_once(spark, root_odd):
    green, yellow = tables.green_trips(spark, root_odd), tables.yellow_trips(spark, root_odd)
    out = s.monthly_zone_revenue(green, yellow, tables.taxi_zones(spark, root_odd))
    totals = out.groupBy("service_type").agg(F.sum("trips").alias("trips"))
    got = {r.service_type: r.trips for r in totals.collect()}
    assert got == {"green": green.count(), "yellow": yellow.count()}
    keys = ["service_type", "revenue_month", "PULocationID"]
    assert out.count() == out.select(*keys).distinct().count()


def test_zone_revenue_on_hand_built_rows(spark):
    zones = spark.createDataFrame([(1, "EWR", "Newark Airport"), (2, "Queens", "Jamaica Bay")],
                                  "LocationID int, Borough string, Zone string")
    cols = ("pickup timestamp_ntz, dropoff timestamp_ntz, PULocationID bigint, "
            "DOLocationID bigint, passenger_count double, trip_distance double, "
            "fare_amount double, tip_amount double, total_amount double, payment_type {pt}, "
            "source_file string")

    def feed(prefix, pt, rows):
        schema = cols.format(pt=pt).replace("pickup ", f"{prefix}_pickup_datetime ") \
                                   .replace("dropoff ", f"{prefix}_dropoff_datetime ")
        return spark.createDataFrame(rows, schema)

    import datetime as dt
    t = dt.datetime
    green = feed("lpep", "double", [
        (t(2022, 1, 3, 8), t(2022, 1, 3, 9), 1, 2, 1.0, 2.0, 10.10, 1.0, 12.20, 1.0, "g"),
        (t(2022, 1, 3, 8), t(2022, 1, 3, 9), 1, 2, 1.0, 2.0, 10.10, 1.0, 12.20, 1.0, "g"),
        (t(2022, 1, 31, 23), t(2022, 2, 1, 0), 1, 2, 3.0, 4.0, 0.20, None, 0.30, 1.0, "g"),
        (t(2022, 2, 1, 0), t(2022, 2, 1, 1), 1, 2, None, 1.0, 5.0, 0.0, 5.0, 2.0, "g"),
        (None, None, 99, 2, 1.0, 1.0, 1.0, 0.0, 1.0, 2.0, "g"),
    ])
    yellow = feed("tpep", "bigint", [
        (t(2022, 1, 5, 8), t(2022, 1, 5, 9), 2, 1, 2.0, 3.0, 7.0, 2.5, 9.5, 1, "y"),
    ])
    out = {(r.service_type, r.revenue_month, r.PULocationID): r
           for r in s.monthly_zone_revenue(green, yellow, zones).collect()}
    jan = out[("green", dt.date(2022, 1, 1), 1)]
    assert (jan.trips, str(jan.fare_amount), str(jan.tip_amount), str(jan.total_amount)) == \
        (3, "20.40", "2.00", "24.70")
    assert jan.Zone == "Newark Airport" and abs(jan.avg_passenger_count - 5 / 3) < 1e-12
    feb = out[("green", dt.date(2022, 2, 1), 1)]
    assert feb.trips == 1 and feb.avg_passenger_count is None
    nowhere = out[("green", None, 99)]
    assert nowhere.trips == 1 and nowhere.Borough is None and nowhere.Zone is None
    assert out[("yellow", dt.date(2022, 1, 1), 2)].Borough == "Queens"
    assert len(out) == 4


def test_demand_profile_on_hand_built_rows(spark):
    import datetime as dt
    t = dt.datetime
    schema = ("lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
              "PULocationID bigint, DOLocationID bigint, passenger_count double, "
              "trip_distance double, fare_amount double, tip_amount double, "
              "total_amount double, payment_type double, source_file string")
    # 2024-01-01 is a Monday; 2024-01-07 a Sunday.
    green = spark.createDataFrame([
        (t(2024, 1, 1, 8, 0), t(2024, 1, 1, 8, 30), 1, 2, 1.0, 10.0, 20.0, 0.0, 20.0, 1.0, "g"),
        (t(2024, 1, 1, 8, 59), t(2024, 1, 1, 9, 29), 1, 2, 1.0, 5.0, 10.0, 0.0, 10.0, 1.0, "g"),
        (t(2024, 1, 1, 8, 10), t(2024, 1, 1, 8, 10), 1, 2, 1.0, 3.0, None, 0.0, 3.0, 1.0, "g"),
        (t(2024, 1, 1, 8, 20), None, 1, 2, 1.0, 3.0, 3.0, 0.0, 3.0, 1.0, "g"),
        (t(2024, 1, 7, 23, 5), t(2024, 1, 7, 23, 20), 1, 2, 1.0, None, 6.0, 0.0, 6.0, 1.0, "g"),
        (None, None, 1, 2, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, "g"),
    ], schema)
    yellow_schema = schema.replace("lpep", "tpep").replace("payment_type double",
                                                           "payment_type bigint")
    yellow = spark.createDataFrame([], yellow_schema)
    out = {(r.service_type, r.pickup_weekday, r.pickup_hour): r
           for r in s.hourly_demand_profile(green, yellow).collect()}
    monday8 = out[("green", 1, 8)]
    assert monday8.trips == 4 and monday8.mean_fare == 11.0
    assert monday8.mean_speed_mph == 15.0
    sunday = out[("green", 7, 23)]
    assert sunday.trips == 1 and sunday.mean_speed_mph is None
    assert out[("green", None, None)].trips == 1
    assert len(out) == 3
