"""Whole-table trip reports: zone enrichment, daily totals, quality counts, ordering.

These read every row, so each is planned to shuffle as little as possible:
counts and sums combine map-side before their shuffle (a hot pickup zone
or day is reduced to one row per task first), zone names are attached
after aggregation where the grouping key allows it, and whole-table
ordering uses range slices (:mod:`fareway.operators.ordering`) rather
than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.formatting import file_month, file_year
from fareway.functions.money import exact_sum
from fareway.functions.timestamps import parse_exact_timestamp
from fareway.operators.joins import attach_lookup
from fareway.operators.ordering import row_index, running_total
from fareway.sources import tables

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


# --- zone enrichment ---------------------------------------------------------

def trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with its pickup zone's Borough, Zone and service_zone (NULL when unmatched)."""
    return attach_lookup(trips, zones, "PULocationID", "LocationID",
                         ["Borough", "Zone", "service_zone"], how="left")


def run_trips_with_zones(spark: SparkSession, root: str) -> DataFrame:
    return trips_with_zones(tables.green_trips(spark, root), tables.taxi_zones(spark, root))


TRIPS_WITH_ZONES_SQL = """
SELECT t.*, z.Borough, z.Zone, z.service_zone
FROM green_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
"""


def trips_with_pickup_dropoff_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with the zone lookup attached twice: as pickup and as drop-off zone."""
    picked = attach_lookup(trips, zones, "PULocationID", "LocationID",
                           {"Borough": "pu_borough", "Zone": "pu_zone"}, how="left")
    return attach_lookup(picked, zones, "DOLocationID", "LocationID",
                         {"Borough": "do_borough", "Zone": "do_zone"}, how="left")


def run_trips_with_pickup_dropoff_zones(spark: SparkSession, root: str) -> DataFrame:
    return trips_with_pickup_dropoff_zones(tables.green_trips(spark, root),
                                           tables.taxi_zones(spark, root))


TRIPS_WITH_PICKUP_DROPOFF_ZONES_SQL = """
SELECT t.*, p.Borough AS pu_borough, p.Zone AS pu_zone, d.Borough AS do_borough, d.Zone AS do_zone
FROM green_trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
"""


def zone_pair_trip_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (pickup code, drop-off code), with both zone names.

    Counting first shrinks the data to one row per pair before the names
    are looked up.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    named = attach_lookup(pairs, zones, "PULocationID", "LocationID", {"Zone": "pu_zone"})
    named = attach_lookup(named, zones, "DOLocationID", "LocationID", {"Zone": "do_zone"})
    return named.select("PULocationID", "DOLocationID", "pu_zone", "do_zone", "trips")


def run_zone_pair_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return zone_pair_trip_counts(tables.green_trips(spark, root), tables.taxi_zones(spark, root))


ZONE_PAIR_TRIP_COUNTS_SQL = """
SELECT t.PULocationID, t.DOLocationID, p.Zone AS pu_zone, d.Zone AS do_zone,
       CAST(count(*) AS BIGINT) AS trips
FROM green_trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
GROUP BY t.PULocationID, t.DOLocationID, p.Zone, d.Zone
"""


# --- daily totals ------------------------------------------------------------

def longest_trip_per_day(trips: DataFrame, pickup: str = PICKUP) -> DataFrame:
    """For each pickup date, the pickup time and distance of that day's longest trip.

    A grouped minimum of (-distance, pickup) picks the longest trip and, on a
    tie, the earliest pickup. Unlike a per-day window it combines map-side,
    so a day holding a large share of all trips costs no more than any other.
    """
    best = F.min(F.struct((-F.col("trip_distance")).alias("neg_distance"),
                          F.col(pickup).alias("pickup")))
    per_day = (trips.where(F.col("trip_distance").isNotNull())
               .groupBy(F.to_date(pickup).alias("pickup_date"))
               .agg(best.alias("best")))
    return per_day.select("pickup_date", F.col("best.pickup").alias(pickup),
                          (-F.col("best.neg_distance")).alias("trip_distance"))


def run_longest_trip_per_day(spark: SparkSession, root: str) -> DataFrame:
    return longest_trip_per_day(tables.green_trips(spark, root))


LONGEST_TRIP_PER_DAY_SQL = """
SELECT pickup_date, lpep_pickup_datetime, trip_distance FROM (
  SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, lpep_pickup_datetime, trip_distance,
         row_number() OVER (PARTITION BY CAST(lpep_pickup_datetime AS DATE)
                            ORDER BY trip_distance DESC, lpep_pickup_datetime ASC) AS rn
  FROM green_trips WHERE trip_distance IS NOT NULL
) WHERE rn = 1
"""


def daily_borough_revenue(trips: DataFrame, zones: DataFrame, pickup: str = PICKUP) -> DataFrame:
    """Trips and exact summed totals per (pickup date, pickup borough); no zone is one group."""
    zoned = attach_lookup(trips.select(pickup, "PULocationID", "total_amount"), zones,
                          "PULocationID", "LocationID", ["Borough"], how="left")
    return (zoned.groupBy(F.to_date(pickup).alias("pickup_date"), "Borough")
            .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("total_amount")))


def run_daily_borough_revenue(spark: SparkSession, root: str) -> DataFrame:
    return daily_borough_revenue(tables.green_trips(spark, root), tables.taxi_zones(spark, root))


DAILY_BOROUGH_REVENUE_SQL = """
SELECT CAST(t.lpep_pickup_datetime AS DATE) AS pickup_date, z.Borough,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(CAST(t.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount
FROM green_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""


def feed_daily_trip_counts(green: DataFrame, yellow: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips per pickup date for each feed; for-hire text that is not a timestamp is left out."""
    def daily(df: DataFrame, feed: str, pickup) -> DataFrame:
        return (df.select(F.to_date(pickup).alias("pickup_date"))
                .where(F.col("pickup_date").isNotNull())
                .groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
                .select(F.lit(feed).alias("feed"), "pickup_date", "trips"))
    return (daily(green, "green", F.col("lpep_pickup_datetime"))
            .unionByName(daily(yellow, "yellow", F.col("tpep_pickup_datetime")))
            .unionByName(daily(fhv, "fhv", parse_exact_timestamp("pickup_datetime"))))


def run_feed_daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return feed_daily_trip_counts(tables.green_trips(spark, root), tables.yellow_trips(spark, root),
                                  tables.fhv_trips(spark, root))


FEED_DAILY_TRIP_COUNTS_SQL = """
SELECT 'green' AS feed, CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(count(*) AS BIGINT) AS trips
FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'yellow', CAST(tpep_pickup_datetime AS DATE), CAST(count(*) AS BIGINT)
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'fhv', d, CAST(count(*) AS BIGINT) FROM (
  SELECT CAST(CASE WHEN regexp_full_match(pickup_datetime,
                   '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_cast(pickup_datetime AS TIMESTAMP) END AS DATE) AS d
  FROM fhv_trips) WHERE d IS NOT NULL GROUP BY d
"""


# --- feeds side by side ------------------------------------------------------

METERED_COLUMNS = ["PULocationID", "DOLocationID", "passenger_count", "trip_distance",
                   "fare_amount", "tip_amount", "total_amount"]


def metered_trips_union(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow trips under common names; yellow's integer payment type widens to double."""
    def common(df: DataFrame, feed: str, prefix: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"),
                         F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
                         F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
                         *METERED_COLUMNS,
                         F.col("payment_type").cast("double").alias("payment_type"),
                         "source_file")
    return common(green, "green", "lpep").unionByName(common(yellow, "yellow", "tpep"))


def run_metered_trips_union(spark: SparkSession, root: str) -> DataFrame:
    return metered_trips_union(tables.green_trips(spark, root), tables.yellow_trips(spark, root))


METERED_TRIPS_UNION_SQL = """
SELECT 'green' AS feed, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID, passenger_count,
       trip_distance, fare_amount, tip_amount, total_amount,
       CAST(payment_type AS DOUBLE) AS payment_type, source_file
FROM green_trips
UNION ALL
SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
       CAST(payment_type AS DOUBLE), source_file
FROM yellow_trips
"""


# --- per monthly file --------------------------------------------------------

def _bad_positive(c: str):
    value = F.col(c)
    return ~F.coalesce((value > 0) & ~F.isnan(value), F.lit(False))


def monthly_quality_report(trips: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF,
                           accepted_vendors=(1, 2)) -> DataFrame:
    """Per monthly file: rows breaking each cleaning and validation rule, in one pass.

    NaN counts as bad: Spark orders NaN above every number, so ``NaN > 0``
    is true and must be excluded explicitly.
    """
    bad_passenger = _bad_positive("passenger_count")
    bad_distance = _bad_positive("trip_distance")
    bad_vendor = ~F.coalesce(F.col("VendorID").isin(*accepted_vendors), F.lit(False))
    outside = ((F.year(pickup) != file_year("source_file"))
               | (F.month(pickup) != file_month("source_file")))
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_passenger).alias("bad_passenger"),
        F.count_if(bad_distance).alias("bad_distance"),
        F.count_if(bad_vendor).alias("bad_vendor"),
        F.count_if(bad_vendor & ~bad_passenger & ~bad_distance).alias("bad_vendor_kept"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("outside_month"),
        F.count_if(F.coalesce(F.col(dropoff) < F.col(pickup), F.lit(False))).alias("dropoff_before_pickup"),
    )


def run_monthly_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return monthly_quality_report(tables.green_trips(spark, root))


MONTHLY_QUALITY_REPORT_SQL = """
SELECT source_file,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT coalesce(passenger_count > 0 AND NOT isnan(passenger_count), false)) AS BIGINT) AS bad_passenger,
  CAST(count(*) FILTER (WHERE NOT coalesce(trip_distance > 0 AND NOT isnan(trip_distance), false)) AS BIGINT) AS bad_distance,
  CAST(count(*) FILTER (WHERE NOT coalesce(VendorID IN (1, 2), false)) AS BIGINT) AS bad_vendor,
  CAST(count(*) FILTER (WHERE NOT coalesce(VendorID IN (1, 2), false)
        AND coalesce(passenger_count > 0 AND NOT isnan(passenger_count), false)
        AND coalesce(trip_distance > 0 AND NOT isnan(trip_distance), false)) AS BIGINT) AS bad_vendor_kept,
  CAST(count(*) FILTER (WHERE year(lpep_pickup_datetime) <> CAST(substr(source_file, 16, 4) AS INT)
        OR month(lpep_pickup_datetime) <> CAST(substr(source_file, 21, 2) AS INT)) AS BIGINT) AS outside_month,
  CAST(count(*) FILTER (WHERE lpep_dropoff_datetime < lpep_pickup_datetime) AS BIGINT) AS dropoff_before_pickup
FROM green_trips GROUP BY source_file
"""


def approx_distinct_pickup_locations(trips: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup codes per monthly file (HyperLogLog++, ``relative_sd`` error).

    The sketches merge map-side, so the shuffle carries one small sketch per
    file and task, whatever the number of rows.
    """
    return (trips.groupBy("source_file")
            .agg(F.approx_count_distinct("PULocationID", relative_sd).cast("double")
                 .alias("distinct_estimate")))


def run_approx_distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_pickup_locations(tables.green_trips(spark, root))


# --- whole-table order -------------------------------------------------------

ROW_ORDER = [PICKUP, DROPOFF, "PULocationID", "DOLocationID", "total_amount"]


def global_row_index(trips: DataFrame, order=ROW_ORDER, num_slices: int | None = None) -> DataFrame:
    """Every trip with a zero-based ``index`` in (pickup, drop-off, codes, total) order, NULL first."""
    return row_index(trips, [F.col(c).asc_nulls_first() for c in order], "index", num_slices)


def run_global_row_index(spark: SparkSession, root: str) -> DataFrame:
    return global_row_index(tables.green_trips(spark, root))


def cumulative_fare_by_pickup(trips: DataFrame, pickup: str = PICKUP,
                              num_slices: int | None = None) -> DataFrame:
    """Per distinct pickup time: trips, exact fare, and the exact running fare up to it.

    Aggregating per pickup time first bounds the ordered part by the number
    of distinct seconds, however many trips there are.
    """
    per_time = (trips.groupBy(pickup)
                .agg(F.count(F.lit(1)).alias("trips"), exact_sum("fare_amount").alias("fare")))
    ordered = running_total(per_time, [F.col(pickup).asc_nulls_first()], [pickup], "fare",
                            "running_fare", num_slices)
    return ordered.select(pickup, "trips", "fare", F.col("running_fare").cast("decimal(18,2)")
                          .alias("running_fare"))


def run_cumulative_fare_by_pickup(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_fare_by_pickup(tables.green_trips(spark, root))


CUMULATIVE_FARE_BY_PICKUP_SQL = """
SELECT lpep_pickup_datetime, trips, fare,
       CAST(sum(fare) OVER (ORDER BY lpep_pickup_datetime ASC NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
         AS running_fare
FROM (SELECT lpep_pickup_datetime, CAST(count(*) AS BIGINT) AS trips,
             CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS fare
      FROM green_trips GROUP BY lpep_pickup_datetime)
"""
