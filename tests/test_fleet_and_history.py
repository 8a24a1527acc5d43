"""Travel times, trips under way, the zone audit, record versions and the folder ETL."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from fareway.plans import fleet, history
from fareway.plans.folder_etl import add_trip_minutes, folder_etl, keep_timed
from fareway.plans.zone_audit import zone_code_audit
from fareway.sources import files, tables
from tests.compare import assert_matches

CASES = [
    (fleet.run_borough_travel_times, fleet.BOROUGH_TRAVEL_TIMES_SQL),
    (fleet.run_peak_trips_under_way, fleet.PEAK_TRIPS_UNDER_WAY_SQL),
    (history.run_people_history, history.PEOPLE_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root_small, root_odd, folder, run, sql):
    root = root_odd if folder == "odd" else root_small
    assert_matches(run(spark, root), root, sql)


def _trips(spark, prefix, rows):
    schema = f"{prefix}_pickup_datetime timestamp_ntz, {prefix}_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long"
    return spark.createDataFrame([(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b), 1, 2) for a, b in rows], schema)


def test_long_trips_count_on_every_date_and_touching_trips_do_not_overlap(spark):
    green = _trips(spark, "lpep", [("2022-01-01 10:00:00", "2022-01-04 00:00:00"), ("2022-01-01 11:00:00", "2022-01-01 12:00:00"),
                                   ("2022-01-01 12:00:00", "2022-01-01 13:00:00"), ("2022-01-05 09:00:00", "2022-01-05 09:00:00")])
    found = fleet.peak_trips_under_way(green, _trips(spark, "tpep", [])).orderBy("date").collect()
    assert [(str(r.date), r.peak_trips, str(r.peak_at)) for r in found] == [
        ("2022-01-01", 2, "2022-01-01 11:00:00"), ("2022-01-02", 1, "2022-01-02 00:00:00"), ("2022-01-03", 1, "2022-01-03 00:00:00")]


def test_only_plain_numbers_are_codes(spark):
    zones = spark.createDataFrame([("1", "Queens", "A"), ("01", "Bronx", "B"), (None, None, None), ("3", "", "C")], "LocationID string, Borough string, Zone string")
    trips = spark.createDataFrame([("1", "7"), (" 1", "1"), ("1\n", None), ("x", "007")], "PULocationID string, DOLocationID string")
    found = {r.location_id: tuple(r)[1:] for r in zone_code_audit(zones, {"fhv": trips}).collect()}
    assert found == {1: (True, "Queens", "A", 1, 1), 3: (True, None, "C", 0, 0), 7: (False, None, None, 0, 1)}


def test_a_value_that_returns_is_a_new_version_and_a_reload_changes_nothing(spark, workdir):
    rows = [(1, "Ann", 30, None, "x", source, dt.datetime(2022, 1, day)) for day, source in ((1, "a"), (2, "b"))]
    rows += [(1, "ann", 30, None, "x", "c", dt.datetime(2022, 1, 3)), (1, "Ann", 30, None, "x", "d", dt.datetime(2022, 1, 4))]
    feed = spark.createDataFrame(rows, "ID long, Name string, Age long, City string, Occupation string, source string, loaded_at timestamp_ntz")
    for source in "abcda":
        history.store_feed(feed.where(F.col("source") == source), f"{workdir}/store")
    found = history.versions(spark.read.schema(feed.schema).parquet(f"{workdir}/store")).orderBy("version").collect()
    assert [(r.version, r.Name, r.source, r.is_current) for r in found] == [(1, "Ann", "a", False), (2, "ann", "c", False), (3, "Ann", "d", True)]
    assert [r.valid_to for r in found] == [dt.datetime(2022, 1, 3), dt.datetime(2022, 1, 4), None]


def test_folder_etl_reports_missing_and_invalid_months_and_applies_steps(spark, root_tiny, workdir):
    green = tables.green_trips(spark, root_tiny).drop("source_file").where("passenger_count > 0 and trip_distance > 0 and VendorID in (1, 2)")
    for month, vendor in ((1, F.col("VendorID")), (2, F.lit(9).cast("long"))):
        (green.withColumn("VendorID", vendor).coalesce(1).write.option("header", "true").option("compression", "gzip")
         .option("timestampNTZFormat", files.NTZ_WRITE_FORMAT).csv(f"{workdir}/in/green_tripdata_2022-0{month}.csv.gz"))
    run = folder_etl(spark, f"{workdir}/in", green.schema, f"{workdir}/out", 2022, (1, 2, 3), [add_trip_minutes, keep_timed])
    assert run.status == {1: "written", 2: "invalid", 3: "missing"}
    assert run.rows.count() == green.where("lpep_dropoff_datetime > lpep_pickup_datetime").count() > 0
    assert run.rows.columns[-3:] == ["trip_minutes", "year", "month"]


def test_folder_etl_reads_all_months_side_by_side(spark, root_tiny, workdir, monkeypatch):
    green = tables.green_trips(spark, root_tiny).drop("source_file")
    for month in (1, 2, 3):
        files.write_csv(green.limit(5), f"{workdir}/in/green_tripdata_2022-{month:02d}.csv.gz")
    read, all_reading = files.read_csv_with_schema, threading.Barrier(3, timeout=60)

    def read_with_others(*args):
        all_reading.wait()  # fails unless the three months are read at the same time
        return read(*args)

    monkeypatch.setattr(files, "read_csv_with_schema", read_with_others)
    assert folder_etl(spark, f"{workdir}/in", green.schema, f"{workdir}/out", 2022, (3, 1, 2)).status == {3: "written", 1: "written", 2: "written"}
