"""Questions about trips: counts on a day, longest trips, revenue and tips by zone.

Questions about days filter the pickup timestamp, and also the column
``pickup_date`` where a table stores it, so a table in folders of that date is
read for those days only. Spark broadcasts the zone lookup by its size in
bytes; sums of money are exact decimals;
top-k results keep ``orderBy`` next to ``limit`` so Spark plans a
per-partition top-k instead of a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.money import exact_sum
from fareway.functions.timestamps import duration_hours, in_days, on_day, parse_exact_timestamp
from fareway.operators.joins import attach_lookup
from fareway.sources import tables

GREEN_PICKUP = "lpep_pickup_datetime"
GREEN_DROPOFF = "lpep_dropoff_datetime"

# Parameters used when a query runs on a dataset root with defaults.
DEFAULT_DAY = "2022-09-18"
DEFAULT_FHV_DAY = "2022-10-15"
DEFAULT_EXCLUDE = "Unknown"
DEFAULT_TIP_FIRST, DEFAULT_TIP_LAST = "2022-09-01", "2022-09-30"
DEFAULT_TIP_ZONE_OF = 74


def picked_up(trips: DataFrame, first: str | dt.date, last: str | dt.date, pickup: str = GREEN_PICKUP) -> DataFrame:
    """The trips picked up from the day ``first`` to the day ``last``.

    A column ``pickup_date`` must hold the date of ``pickup``, as it does in the table
    partitioned by it and in the lake.
    """
    found = trips.where(in_days(pickup, first, last))
    if "pickup_date" in trips.columns:
        found = found.where(F.col("pickup_date").between(*(F.lit(dt.date.fromisoformat(str(day))) for day in (first, last))))
    return found


# --- counts on a day ---------------------------------------------------------

def trips_on_day(trips: DataFrame, day: str | dt.date, pickup: str = GREEN_PICKUP) -> DataFrame:
    """One row: ``total_trips``, trips picked up on ``day``; the drop-off is not looked at."""
    return picked_up(trips, day, day, pickup).agg(F.count(F.lit(1)).alias("total_trips"))


def trips_within_day(trips: DataFrame, day: str | dt.date, pickup: str = GREEN_PICKUP,
                     dropoff: str = GREEN_DROPOFF) -> DataFrame:
    """One row: ``total_trips``, trips both picked up and dropped off on ``day``."""
    return (picked_up(trips, day, day, pickup).where(on_day(dropoff, day))
            .agg(F.count(F.lit(1)).alias("total_trips")))


def run_trips_on_day(spark: SparkSession, root: str) -> DataFrame:
    return trips_on_day(tables.green_trips(spark, root), DEFAULT_DAY)


def run_trips_within_day(spark: SparkSession, root: str) -> DataFrame:
    return trips_within_day(tables.green_trips(spark, root), DEFAULT_DAY)


TRIPS_ON_DAY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_trips
FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2022-09-18'
"""

TRIPS_WITHIN_DAY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_trips
FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2022-09-18'
  AND CAST(lpep_dropoff_datetime AS DATE) = DATE '2022-09-18'
"""


def fhv_trips_on_day(fhv: DataFrame, day: str | dt.date) -> DataFrame:
    """One row: ``trip_count``, for-hire pickups on ``day``; unparseable pickups never count."""
    start = dt.date.fromisoformat(str(day))
    text = F.col("pickup_datetime").between(str(start), f"{start} 99")  # exact timestamps sort as text, so the scan can filter
    return (fhv.where(text & on_day(parse_exact_timestamp("pickup_datetime"), day))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def run_fhv_trips_on_day(spark: SparkSession, root: str) -> DataFrame:
    return fhv_trips_on_day(tables.fhv_trips(spark, root), DEFAULT_FHV_DAY)


# Exact-text timestamp parse shared by the for-hire reference queries.
FHV_PICKUP_SQL = ("CASE WHEN regexp_full_match(pickup_datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
                  "THEN try_cast(pickup_datetime AS TIMESTAMP) END")
FHV_DROPOFF_SQL = FHV_PICKUP_SQL.replace("pickup_datetime", "dropoff_datetime")

FHV_TRIPS_ON_DAY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS trip_count
FROM fhv_trips
WHERE CAST({FHV_PICKUP_SQL} AS DATE) = DATE '2022-10-15'
"""


def zero_fare_trips(trips: DataFrame) -> DataFrame:
    """One row: ``amount``, trips whose fare is exactly zero (NULL is not zero)."""
    return trips.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("amount"))


def run_zero_fare_trips(spark: SparkSession, root: str) -> DataFrame:
    return zero_fare_trips(tables.green_trips(spark, root))


ZERO_FARE_TRIPS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS amount FROM green_trips WHERE fare_amount = 0
"""


# --- longest trips -----------------------------------------------------------

def longest_trips_by_distance(trips: DataFrame, k: int = 5, pickup: str = GREEN_PICKUP) -> DataFrame:
    """The ``k`` longest trips, NULL distance first, ties by earlier pickup."""
    return (trips.orderBy(F.col("trip_distance").desc_nulls_first(), F.col(pickup).asc_nulls_first())
            .limit(k).select(pickup, "trip_distance"))


def run_longest_trips_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return longest_trips_by_distance(tables.green_trips(spark, root))


LONGEST_TRIPS_BY_DISTANCE_SQL = """
SELECT lpep_pickup_datetime, trip_distance
FROM green_trips
ORDER BY trip_distance DESC NULLS FIRST, lpep_pickup_datetime ASC NULLS FIRST
LIMIT 5
"""


def longest_trip_hours(fhv: DataFrame) -> DataFrame:
    """One row: the longest for-hire trip in hours, whole seconds / 3600, no outlier filter."""
    hours = duration_hours(parse_exact_timestamp("pickup_datetime"),
                           parse_exact_timestamp("dropoff_datetime"))
    return fhv.agg(F.max(hours).alias("longest_trip_hours"))


def run_longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    return longest_trip_hours(tables.fhv_trips(spark, root))


LONGEST_TRIP_HOURS_SQL = f"""
SELECT max(CAST(date_diff('second', {FHV_PICKUP_SQL}, {FHV_DROPOFF_SQL}) AS DOUBLE) / 3600)
       AS longest_trip_hours
FROM fhv_trips
"""


# --- revenue and fares by zone ----------------------------------------------

def top_boroughs_by_revenue(trips: DataFrame, zones: DataFrame, day: str | dt.date,
                            exclude: str = DEFAULT_EXCLUDE, min_total: float = 50000,
                            k: int = 3, pickup: str = GREEN_PICKUP) -> DataFrame:
    """Pickup boroughs whose exact summed ``total_amount`` on ``day`` exceeds ``min_total``.

    Trips with no zone, a NULL borough, or a borough spelled exactly like
    ``exclude`` are left out. The top ``k`` by total, ties by name.
    """
    on = picked_up(trips, day, day, pickup).select("PULocationID", "total_amount")
    zoned = attach_lookup(on, zones, "PULocationID", "LocationID", ["Borough"], how="inner")
    totals = (zoned.where(F.col("Borough") != F.lit(exclude))
              .groupBy("Borough").agg(exact_sum("total_amount").alias("total_amount")))
    return (totals.where(F.col("total_amount") > F.lit(min_total))
            .orderBy(F.col("total_amount").desc(), F.col("Borough").asc())
            .limit(k))


def run_top_boroughs_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return top_boroughs_by_revenue(tables.green_trips(spark, root), tables.taxi_zones(spark, root),
                                   DEFAULT_DAY)


TOP_BOROUGHS_BY_REVENUE_SQL = """
SELECT z.Borough,
       CAST(sum(CAST(t.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount
FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '2022-09-18' AND z.Borough <> 'Unknown'
GROUP BY z.Borough
HAVING sum(CAST(t.total_amount AS DECIMAL(18,2))) > 50000
ORDER BY total_amount DESC, z.Borough ASC
LIMIT 3
"""


def top_pickups_by_fare(trips: DataFrame, zones: DataFrame, day: str | dt.date,
                        exclude: str = DEFAULT_EXCLUDE, k: int = 5,
                        pickup: str = GREEN_PICKUP) -> DataFrame:
    """The ``k`` (pickup moment, pickup zone) pairs of ``day`` with the largest summed fare."""
    on = picked_up(trips, day, day, pickup).select(pickup, "PULocationID", "total_amount", "fare_amount")
    zoned = attach_lookup(on, zones, "PULocationID", "LocationID",
                          ["Borough", "Zone", "LocationID"], how="inner")
    grouped = (zoned.where(F.col("Borough") != F.lit(exclude))
               .groupBy(F.col(pickup).alias("pickup_datetime"), "PULocationID",
                        "Borough", "Zone", "LocationID")
               .agg(exact_sum("total_amount").alias("total_amount"),
                    exact_sum("fare_amount").alias("fare_amount")))
    return (grouped.orderBy(F.col("fare_amount").desc(), F.col("pickup_datetime").asc(),
                            F.col("PULocationID").asc())
            .limit(k)
            .select("pickup_datetime", "PULocationID", "total_amount", "fare_amount",
                    "Borough", "Zone", "LocationID"))


def run_top_pickups_by_fare(spark: SparkSession, root: str) -> DataFrame:
    return top_pickups_by_fare(tables.green_trips(spark, root), tables.taxi_zones(spark, root),
                               DEFAULT_DAY)


TOP_PICKUPS_BY_FARE_SQL = """
SELECT t.lpep_pickup_datetime AS pickup_datetime, t.PULocationID,
       CAST(sum(CAST(t.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount,
       CAST(sum(CAST(t.fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS fare_amount,
       z.Borough, z.Zone, z.LocationID
FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '2022-09-18' AND z.Borough <> 'Unknown'
GROUP BY t.lpep_pickup_datetime, t.PULocationID, z.Borough, z.Zone, z.LocationID
ORDER BY fare_amount DESC, pickup_datetime ASC, t.PULocationID ASC
LIMIT 5
"""


def zone_named_like(zones: DataFrame, location_id: int) -> Column:
    """The Zone name of one code, as a scalar subquery that stays inside the plan."""
    return zones.where(F.col("LocationID") == F.lit(location_id)).select("Zone").scalar()


def top_tip_dropoff_zones(trips: DataFrame, zones: DataFrame, pickup_zone: str | Column,
                          first: str | dt.date, last: str | dt.date, k: int = 5,
                          pickup: str = GREEN_PICKUP) -> DataFrame:
    """Drop-off zone names with the largest single tip on trips from ``pickup_zone``.

    Every code carrying the pickup zone's name counts; drop-off codes sharing
    a name merge into one group. Trips whose drop-off code has no zone drop.
    """
    name = F.lit(pickup_zone) if isinstance(pickup_zone, str) else pickup_zone
    pickup_codes = zones.where(F.col("Zone") == name).select("LocationID")
    in_range = (picked_up(trips, first, last, pickup)
                .select("PULocationID", "DOLocationID", "tip_amount"))
    from_zone = in_range.join(pickup_codes, in_range["PULocationID"] == pickup_codes["LocationID"],
                              "left_semi")
    dropped = attach_lookup(from_zone, zones, "DOLocationID", "LocationID",
                            {"Zone": "drop_off_zone"}, how="inner")
    return (dropped.groupBy("drop_off_zone").agg(F.max("tip_amount").alias("max_tip_amount"))
            .orderBy(F.col("max_tip_amount").desc_nulls_first(), F.col("drop_off_zone").asc_nulls_first())
            .limit(k))


def run_top_tip_dropoff_zones(spark: SparkSession, root: str) -> DataFrame:
    zones = tables.taxi_zones(spark, root)
    return top_tip_dropoff_zones(tables.green_trips(spark, root), zones,
                                 zone_named_like(zones, DEFAULT_TIP_ZONE_OF),
                                 DEFAULT_TIP_FIRST, DEFAULT_TIP_LAST)


TOP_TIP_DROPOFF_ZONES_SQL = """
SELECT d.Zone AS drop_off_zone, max(t.tip_amount) AS max_tip_amount
FROM green_trips t
JOIN taxi_zones p ON t.PULocationID = p.LocationID
JOIN taxi_zones d ON t.DOLocationID = d.LocationID
WHERE CAST(t.lpep_pickup_datetime AS DATE) BETWEEN DATE '2022-09-01' AND DATE '2022-09-30'
  AND p.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 74)
GROUP BY d.Zone
ORDER BY max_tip_amount DESC NULLS FIRST, drop_off_zone ASC NULLS FIRST
LIMIT 5
"""


def least_frequent_pickup_zone(fhv: DataFrame, zones: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` zone names with the fewest for-hire pickups.

    The for-hire location is text; it matches a zone only when it is the
    exact decimal form of ``LocationID`` (so `` 7`` or ``07`` match nothing).
    Comparing text to text needs no cast that could fail on bad input.
    """
    keyed = zones.select(F.col("LocationID").cast("string").alias("LocationText"), "Zone")
    matched = attach_lookup(fhv.select("PULocationID"), keyed, "PULocationID", "LocationText",
                            ["Zone"], how="inner")
    return (matched.groupBy("Zone").agg(F.count(F.lit(1)).alias("pickup_count"))
            .orderBy(F.col("pickup_count").asc(), F.col("Zone").asc_nulls_first())
            .limit(k))


def run_least_frequent_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    return least_frequent_pickup_zone(tables.fhv_trips(spark, root), tables.taxi_zones(spark, root))


LEAST_FREQUENT_PICKUP_ZONE_SQL = """
SELECT z.Zone, CAST(count(*) AS BIGINT) AS pickup_count
FROM fhv_trips f JOIN taxi_zones z ON f.PULocationID = CAST(z.LocationID AS VARCHAR)
GROUP BY z.Zone
ORDER BY pickup_count ASC, z.Zone ASC NULLS FIRST
LIMIT 1
"""
