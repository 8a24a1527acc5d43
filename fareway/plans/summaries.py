"""Summaries over whole feeds: borough revenue shares, vendor months, base dispatches,
monthly revenue per pickup zone and service, and demand by weekday and hour.

All five are grouped counts and sums, so their partial aggregates
combine map-side before the shuffle: a borough, vendor or dispatching base
that holds a large share of all rows reaches the shuffle as one row per
task, never as its raw rows. The only windows run over already-aggregated
rows (a handful of boroughs per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions.money import exact_sum
from fareway.functions.timestamps import parse_exact_timestamp
from fareway.operators.joins import attach_lookup
from fareway.operators.quality import all_positive
from fareway.plans.monthly import POSITIVE_COLUMNS
from fareway.plans.trip_reports import PICKUP, daily_borough_revenue, metered_trips_union
from fareway.sources import tables


# --- borough shares of a day -------------------------------------------------

def zone_revenue_share(trips: DataFrame, zones: DataFrame, pickup: str = PICKUP) -> DataFrame:
    """Each pickup borough's share of its day's summed trip totals, and its rank that day.

    Trips whose pickup code has no zone form a NULL borough, so the shares
    of a day add up to one. ``share`` is NULL on a day whose totals sum to
    zero. ``revenue_rank`` is 1 for the day's largest total; equal totals
    share a rank. Boroughs are ranked by share, not against a fixed amount.
    """
    daily = daily_borough_revenue(trips, zones, pickup)
    day = Window.partitionBy("pickup_date")
    day_total = F.sum("total_amount").over(day)
    return daily.select(
        "pickup_date", "Borough", "trips", "total_amount",
        day_total.alias("day_total"),
        F.try_divide(F.col("total_amount").cast("double"), day_total.cast("double")).alias("share"),
        F.rank().over(day.orderBy(F.col("total_amount").desc())).alias("revenue_rank"),
    )


def run_zone_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return zone_revenue_share(tables.green_trips(spark, root), tables.taxi_zones(spark, root))


ZONE_REVENUE_SHARE_SQL = """
WITH daily AS (
  SELECT CAST(t.lpep_pickup_datetime AS DATE) AS pickup_date, z.Borough,
         CAST(count(*) AS BIGINT) AS trips,
         CAST(sum(CAST(t.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount
  FROM green_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
  GROUP BY 1, 2
), totals AS (
  SELECT *, sum(total_amount) OVER (PARTITION BY pickup_date) AS day_total FROM daily
)
SELECT pickup_date, Borough, trips, total_amount, day_total,
       CASE WHEN day_total <> 0 THEN CAST(total_amount AS DOUBLE) / CAST(day_total AS DOUBLE) END
         AS share,
       rank() OVER (PARTITION BY pickup_date ORDER BY total_amount DESC) AS revenue_rank
FROM totals
"""


# --- vendor months ------------------------------------------------------------

def vendor_monthly_summary(trips: DataFrame, pickup: str = PICKUP) -> DataFrame:
    """Trips, exact revenue and mean distance per vendor and pickup month of the cleaned feed.

    Rows pass the cleaning rule of the monthly pipelines (positive passenger
    count and distance). Unlike the pipelines, which reject a month holding
    an unknown vendor code, the report counts such rows under their own
    code (NULL included), so its totals cover every kept row.
    """
    kept = trips.where(all_positive(POSITIVE_COLUMNS))
    return (kept.groupBy("VendorID", F.year(pickup).alias("pickup_year"),
                         F.month(pickup).alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("mean_distance")))


def run_vendor_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return vendor_monthly_summary(tables.green_trips(spark, root))


VENDOR_MONTHLY_SUMMARY_SQL = """
SELECT VendorID, CAST(year(lpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(lpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       avg(trip_distance) AS mean_distance
FROM green_trips
WHERE passenger_count > 0 AND NOT isnan(passenger_count)
  AND trip_distance > 0 AND NOT isnan(trip_distance)
GROUP BY 1, 2, 3
"""


# --- dispatching bases ---------------------------------------------------------

def normalised_base(c: str = "dispatching_base_num"):
    """A base number as registered: surrounding blanks removed, letters upper-cased."""
    return F.upper(F.trim(F.col(c)))


def fhv_base_daily_counts(fhv: DataFrame) -> DataFrame:
    """Dispatches per normalised base number and pickup day.

    ``b80926`` and ``B80926 `` count as one base. A pickup text that is not
    an exact ``YYYY-MM-DD HH:MM:SS`` timestamp gives a NULL day, kept as its
    own group so every dispatch is counted once. A few bases hold most rows;
    the count combines map-side, so each of them costs one shuffled row per
    task and day.
    """
    return (fhv.groupBy(normalised_base().alias("dispatching_base_num"),
                        F.to_date(parse_exact_timestamp("pickup_datetime")).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("dispatches")))


def run_fhv_base_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return fhv_base_daily_counts(tables.fhv_trips(spark, root))


FHV_BASE_DAILY_COUNTS_SQL = """
SELECT upper(trim(dispatching_base_num)) AS dispatching_base_num,
       CAST(CASE WHEN regexp_full_match(pickup_datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                 THEN try_cast(pickup_datetime AS TIMESTAMP) END AS DATE) AS pickup_date,
       CAST(count(*) AS BIGINT) AS dispatches
FROM fhv_trips GROUP BY 1, 2
"""


# --- monthly revenue per pickup zone and service --------------------------------

def monthly_zone_revenue(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, exact fares, tips and totals, and mean load and distance per zone, month and service.

    Both metered feeds are grouped by service (``green`` or ``yellow``),
    pickup zone code and the first day of the pickup's month. Every trip
    counts: a pickup with no timestamp or a code missing from the zone
    lookup forms its own group, and the lookup adds NULL borough and zone
    names there. The lookup is joined after the aggregation, so it meets
    one row per group instead of one per trip.
    """
    trips = metered_trips_union(green, yellow)
    grouped = (trips.groupBy(F.col("feed").alias("service_type"),
                             F.trunc("pickup_datetime", "month").alias("revenue_month"),
                             "PULocationID")
               .agg(F.count(F.lit(1)).alias("trips"),
                    exact_sum("fare_amount").alias("fare_amount"),
                    exact_sum("tip_amount").alias("tip_amount"),
                    exact_sum("total_amount").alias("total_amount"),
                    F.avg("passenger_count").alias("avg_passenger_count"),
                    F.avg("trip_distance").alias("avg_trip_distance")))
    named = attach_lookup(grouped, zones, "PULocationID", "LocationID", ["Borough", "Zone"])
    return named.select("service_type", "revenue_month", "PULocationID", "Borough", "Zone",
                        "trips", "fare_amount", "tip_amount", "total_amount",
                        "avg_passenger_count", "avg_trip_distance")


def run_monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    return monthly_zone_revenue(tables.green_trips(spark, root), tables.yellow_trips(spark, root),
                                tables.taxi_zones(spark, root))


MONTHLY_ZONE_REVENUE_SQL = """
WITH trips AS (
  SELECT 'green' AS service_type, lpep_pickup_datetime AS pickup_datetime, PULocationID,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount
  FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, PULocationID,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount
  FROM yellow_trips
), grouped AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
         PULocationID, CAST(count(*) AS BIGINT) AS trips,
         CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS fare_amount,
         CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS tip_amount,
         CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount,
         avg(passenger_count) AS avg_passenger_count, avg(trip_distance) AS avg_trip_distance
  FROM trips GROUP BY 1, 2, 3
)
SELECT g.service_type, g.revenue_month, g.PULocationID, z.Borough, z.Zone, g.trips,
       g.fare_amount, g.tip_amount, g.total_amount, g.avg_passenger_count, g.avg_trip_distance
FROM grouped g LEFT JOIN taxi_zones z ON g.PULocationID = z.LocationID
"""


# --- demand by weekday and hour ------------------------------------------------

def hourly_demand_profile(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Trips, mean fare and mean speed per service, pickup weekday and pickup hour.

    ``pickup_weekday`` runs from 1 (Monday) to 7 (Sunday), ``pickup_hour``
    from 0 to 23; a trip without a pickup time forms its own NULL group, so
    every trip is counted. ``mean_speed_mph`` is total distance over total
    hours of the timed trips: those with a known distance whose drop-off
    comes after the pickup. It is NULL where a group has none. Seconds are
    summed as whole numbers, so only the distance sum depends on row order.
    """
    trips = metered_trips_union(green, yellow)
    seconds = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    timed = (seconds > 0) & F.col("trip_distance").isNotNull()
    grouped = (trips.groupBy(F.col("feed").alias("service_type"),
                             (F.weekday("pickup_datetime") + 1).alias("pickup_weekday"),
                             F.hour("pickup_datetime").alias("pickup_hour"))
               .agg(F.count(F.lit(1)).alias("trips"),
                    F.avg("fare_amount").alias("mean_fare"),
                    F.sum(F.when(timed, F.col("trip_distance"))).alias("__distance"),
                    F.sum(F.when(timed, seconds)).alias("__seconds")))
    speed = F.col("__distance") / (F.col("__seconds").cast("double") / F.lit(3600.0))
    return grouped.select("service_type", "pickup_weekday", "pickup_hour", "trips", "mean_fare",
                          speed.alias("mean_speed_mph"))


def run_hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_demand_profile(tables.green_trips(spark, root), tables.yellow_trips(spark, root))


HOURLY_DEMAND_PROFILE_SQL = """
WITH trips AS (
  SELECT 'green' AS service_type, lpep_pickup_datetime AS p, lpep_dropoff_datetime AS d,
         trip_distance, fare_amount
  FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount
  FROM yellow_trips
), timed AS (
  SELECT *, CAST(epoch(d) - epoch(p) AS BIGINT) AS secs FROM trips
)
SELECT service_type, CAST(isodow(p) AS INTEGER) AS pickup_weekday,
       CAST(hour(p) AS INTEGER) AS pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       avg(fare_amount) AS mean_fare,
       sum(CASE WHEN secs > 0 AND trip_distance IS NOT NULL THEN trip_distance END)
         / (CAST(sum(CASE WHEN secs > 0 AND trip_distance IS NOT NULL THEN secs END) AS DOUBLE)
            / 3600.0) AS mean_speed_mph
FROM timed GROUP BY 1, 2, 3
"""
