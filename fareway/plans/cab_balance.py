"""Cabs that leave and reach each zone by the hour, kept as tables clustered by location.

Both tables have the same number of buckets by location, so joining them by location, or
grouping either, moves no row between tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.session import scratch_path
from fareway.sources import tables

BUCKETS = 16


def hourly(moves: DataFrame, count: str) -> DataFrame:
    """(location_id, hour, ``count``) from moves (location_id, at)."""
    return moves.groupBy("location_id", F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour")).agg(F.count("*").alias(count))


def write_by_location(rows: DataFrame, name: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Store ``rows`` as a table with a file for each bucket of locations, in order of location and hour."""
    (rows.repartition(buckets, "location_id").write.bucketBy(buckets, "location_id").sortBy("location_id", "hour")
     .option("path", path).saveAsTable(name))
    return rows.sparkSession.table(name)


def days_of(counts: DataFrame, count: str) -> DataFrame:
    """(location_id, ``count``): each location's counts by hour as one map, without moving rows of a clustered table."""
    return counts.groupBy("location_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", count))).alias(count))


def cab_balance(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """(location_id, hour, departures, arrivals, balance) from the hourly tables.

    ``balance`` is arrivals minus departures since midnight, to the end of the hour. The tables are
    joined by location alone; a location has one row there, whose size follows from its hours.
    """
    both = days_of(departures, "departures").join(days_of(arrivals, "arrivals"), "location_id", "full")
    none = F.create_map().cast("map<timestamp_ntz, bigint>")
    both = both.select("location_id", *[F.coalesce(c, none).alias(c) for c in ("departures", "arrivals")])
    hours = both.select("*", F.explode(F.array_union(F.map_keys("departures"), F.map_keys("arrivals"))).alias("hour"))
    counted = hours.select("location_id", "hour", *[F.coalesce(F.element_at(c, F.col("hour")), F.lit(0)).alias(c) for c in ("departures", "arrivals")])
    day = Window.partitionBy("location_id", F.to_date("hour")).orderBy("hour")
    return counted.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(day))


def run_zone_cab_balance(spark: SparkSession, root: str) -> DataFrame:
    """Store departures and arrivals of all green and yellow trips, and balance them."""
    green, yellow = tables.green_trips(spark, root), tables.yellow_trips(spark, root)
    move = lambda trips, place, at: trips.select(F.col(place).alias("location_id"), F.col(at).alias("at"))
    left = move(green, "PULocationID", "lpep_pickup_datetime").union(move(yellow, "PULocationID", "tpep_pickup_datetime"))
    reached = move(green, "DOLocationID", "lpep_dropoff_datetime").union(move(yellow, "DOLocationID", "tpep_dropoff_datetime"))
    path, run = scratch_path(spark, "cab-balance"), uuid.uuid4().hex[:12]
    departures = write_by_location(hourly(left, "departures"), f"departures_{run}", f"{path}/departures")
    return cab_balance(departures, write_by_location(hourly(reached, "arrivals"), f"arrivals_{run}", f"{path}/arrivals"))


ZONE_CAB_BALANCE_SQL = """
WITH moves AS (
  SELECT PULocationID AS location_id, date_trunc('hour', lpep_pickup_datetime) AS hour, 1 AS d, 0 AS a FROM green_trips
  UNION ALL SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime), 1, 0 FROM yellow_trips
  UNION ALL SELECT DOLocationID, date_trunc('hour', lpep_dropoff_datetime), 0, 1 FROM green_trips
  UNION ALL SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM yellow_trips),
n AS (SELECT location_id, hour, sum(d) AS departures, sum(a) AS arrivals FROM moves GROUP BY ALL)
SELECT *, sum(arrivals - departures) OVER (PARTITION BY location_id, CAST(hour AS DATE) ORDER BY hour) AS balance FROM n
"""
