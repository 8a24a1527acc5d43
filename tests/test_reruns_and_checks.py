"""Reruns replace what they wrote, failing inputs give no rows, and months may come in parts."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F
from fareway.operators.joins import attach_lookup
from fareway.plans import trip_queries
from fareway.sources import files, tables
from fareway.streaming import ingest


@pytest.fixture(params=["dynamic", "static"])
def overwrite_mode(request, spark):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", request.param)
    yield request.param
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def green_month(spark, root, month):
    return tables.green_trips(spark, root).where(F.col("source_file") == f"green_tripdata_2022-{month:02}.parquet")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_bad_part_refuses_the_file_it_came_with(spark, root_tiny, workdir):
    trips = green_month(spark, root_tiny, 3)
    bad = trips.where("passenger_count > 0 and trip_distance > 0").limit(1).withColumn("VendorID", F.lit(9).cast("bigint"))  # made-up code
    trips.union(bad).repartition(3).write.parquet(f"{workdir}/landing")
    load = ingest.incremental_ingest(spark, f"{workdir}/landing", trips.schema, f"{workdir}/t", f"{workdir}/c", f"{workdir}/r")
    assert load.rejected_files == ["green_tripdata_2022-03.parquet"]
    assert ingest.read_loaded(spark, f"{workdir}/t", trips.schema).count() == 0


def test_inferred_types_keep_other_forms_as_text(spark, workdir):
    columns = {"a": ("1", "-2", "int"), "b": ("1", "3000000000", "bigint"), "c": ("1", "2.5", "double"), "d": ("2022-01-01", "2022-01-02", "string"),
               "e": ("true", "false", "string"), "f": ("1", "99999999999999999999", "string"), "g": ("2022-01-01 00:00:00", "", "timestamp_ntz"),
               "h": ("2022-01-01 00:00:00", "2022-01-01", "string"), "i": ("", "", "string"), "j.k": ("1", "x", "string")}
    with gzip.open(f"{workdir}/typed.csv.gz", "wt") as out:
        out.write("\n".join(",".join(row) for row in (columns, *list(zip(*columns.values(), strict=True))[:2])) + "\n")
    typed = files.read_csv_inferred(spark, f"{workdir}/typed.csv.gz")
    assert dict(typed.dtypes) == {name: kind for name, (_, _, kind) in columns.items()} and typed.count() == 2


def test_text_with_a_trailing_newline_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2022-01-01 00:00:00",), ("2022-01-01 00:00:00\n",)], "t string")
    assert rows.where(files.parse_exact_timestamp("t").isNotNull()).count() == 1


def test_top_boroughs_by_hand(spark):
    day, before = dt.datetime(2022, 9, 18, 12), dt.datetime(2022, 9, 17, 23, 59, 59)
    zones = spark.createDataFrame([(1, "Low"), (2, "Edge"), (3, "B tie"), (4, "A tie"), (5, "Unknown"), (6, "unknown"), (7, None), (8, "B tie")],
                                  "LocationID int, Borough string")
    trips = [(1, day, 99.99), (2, day, 100.0), (3, day, 80.0), (8, day, 40.0), (4, day, 60.0), (4, day, 60.0), (5, day, 900.0), (6, day, 130.0),
             (6, day, -5.0), (7, day, 900.0), (1, before, 900.0), (99, day, 900.0)]
    green = spark.createDataFrame(trips, "PULocationID long, lpep_pickup_datetime timestamp_ntz, total_amount double")
    found = trip_queries.top_boroughs_by_revenue(green, zones, "2022-09-18", min_total=100, k=3).collect()
    assert [(r.Borough, float(r.total_amount)) for r in found] == [("unknown", 125.0), ("A tie", 120.0), ("B tie", 120.0)]


def test_zone_lookup_is_broadcast(spark, root_tiny):
    joined = attach_lookup(tables.green_trips(spark, root_tiny), tables.taxi_zones(spark, root_tiny), "PULocationID", "LocationID", ["Borough"])
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
