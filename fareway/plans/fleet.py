"""Planning the fleets: travel times between boroughs, and cabs under way at the busiest moment.

Trips are first reduced to counts, one row for each distinct travel time or instant of
a group. Only those counts meet a window, so repeated or very common values cost one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions.timestamps import duration_minutes
from fareway.operators.joins import attach_lookup
from fareway.plans.monthly import GREEN, YELLOW
from fareway.sources import tables


def timed_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """(feed, pickup, dropoff, PULocationID, DOLocationID) of trips that end after they start."""
    feeds = [trips.select(F.lit(feed.color).alias("feed"), F.col(feed.pickup).alias("pickup"), F.col(feed.dropoff).alias("dropoff"),
                          "PULocationID", "DOLocationID") for trips, feed in ((green, GREEN), (yellow, YELLOW))]
    return reduce(DataFrame.unionByName, feeds).where("dropoff > pickup")


# --- travel times ---------------------------------------------------------------

def borough_travel_times(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Median and 90th percentile of travel minutes per borough pair and hour of pickup.

    Both are the time of a trip of the group: the shortest that at least that share of
    the group's trips do not exceed. Codes without a zone form a NULL borough.
    """
    trips = attach_lookup(timed_trips(green, yellow), zones, "PULocationID", "LocationID", {"Borough": "pu_borough"})
    trips = attach_lookup(trips, zones, "DOLocationID", "LocationID", {"Borough": "do_borough"})
    group = ["pu_borough", "do_borough", "pickup_hour"]
    counted = (trips.withColumns({"pickup_hour": F.hour("pickup"), "minutes": duration_minutes("pickup", "dropoff")})
               .groupBy(*group, "minutes").agg(F.count("*").alias("n")))
    within = Window.partitionBy(*group)
    ranked = counted.withColumns({"trips": F.sum("n").over(within), "up_to": F.sum("n").over(within.orderBy("minutes"))})

    def least_covering(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("trips") * percent, F.col("minutes")))

    return ranked.groupBy(*group).agg(F.sum("n").alias("trips"), least_covering(50).alias("median_minutes"), least_covering(90).alias("p90_minutes"))


def run_borough_travel_times(spark: SparkSession, root: str) -> DataFrame:
    return borough_travel_times(tables.green_trips(spark, root), tables.yellow_trips(spark, root), tables.taxi_zones(spark, root))


_TIMED_SQL = """
trips AS (
  SELECT 'green' AS feed, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff, PULocationID, DOLocationID
  FROM green_trips WHERE lpep_dropoff_datetime > lpep_pickup_datetime
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
  FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime)
"""

BOROUGH_TRAVEL_TIMES_SQL = f"""
WITH {_TIMED_SQL}, timed AS (
  SELECT p.Borough AS pu_borough, d.Borough AS do_borough, CAST(hour(t.pickup) AS INTEGER) AS pickup_hour,
         date_diff('microsecond', t.pickup, t.dropoff) / 60000000.0 AS minutes
  FROM trips t LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID)
SELECT pu_borough, do_borough, pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       CAST(quantile_disc(minutes, 0.5) AS DOUBLE) AS median_minutes, CAST(quantile_disc(minutes, 0.9) AS DOUBLE) AS p90_minutes
FROM timed GROUP BY ALL
"""


# --- trips under way ------------------------------------------------------------

def peak_trips_under_way(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """The largest number of trips under way at once per feed and date, and the first instant with it.

    A trip counts from its pickup until just before its drop-off, on every date it
    touches. Pickups add one and drop-offs take one away; each date starts with the
    sum of all dates before it, so a trip of any length costs two rows. Dates without
    a pickup or drop-off keep the number of the last date that had one.
    """
    trips = timed_trips(green, yellow)
    ends = F.explode(F.array(F.struct(F.col("pickup").alias("at"), F.lit(1).alias("step")), F.struct(F.col("dropoff").alias("at"), F.lit(-1).alias("step"))))
    changes = (trips.select("feed", ends.alias("end")).groupBy("feed", F.col("end.at").alias("at")).agg(F.sum("end.step").alias("change"))
               .withColumn("date", F.to_date("at")))
    # One row per feed and date: few enough for a window over each feed.
    days = changes.groupBy("feed", "date").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("feed").orderBy("date")
    closed = days.select("feed", "date", F.sum("change").over(in_order).alias("left"), F.lead("date").over(in_order).alias("next"))
    # Midnight of every date up to the next with a change starts with what was left.
    midnights = (closed.where("left > 0").select("feed", "left", F.explode(F.sequence(F.date_add("date", 1), "next")).alias("date"))
                 .select("feed", "date", F.col("date").cast("timestamp_ntz").alias("at"), F.col("left").alias("change")))
    through_day = Window.partitionBy("feed", "date").orderBy("at")
    counts = (changes.select("feed", "date", "at", "change").union(midnights.select("feed", "date", "at", "change"))
              .groupBy("feed", "date", "at").agg(F.sum("change").alias("change"))
              .select("feed", "date", "at", F.sum("change").over(through_day).alias("n")).where("n > 0"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "at"))
    return counts.groupBy("feed", "date").agg(best.alias("best")).select("feed", "date", (-F.col("best.less")).alias("peak_trips"), F.col("best.at").alias("peak_at"))


def run_peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    return peak_trips_under_way(tables.green_trips(spark, root), tables.yellow_trips(spark, root))


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH {_TIMED_SQL}, midnights AS (
  SELECT feed, unnest(generate_series(date_trunc('day', min(pickup)), max(dropoff), INTERVAL 1 DAY)) AS instant FROM trips GROUP BY feed),
steps AS (
  SELECT feed, pickup AS instant, 1 AS step FROM trips UNION ALL SELECT feed, dropoff, -1 FROM trips UNION ALL SELECT feed, instant, 0 FROM midnights),
counts AS (
  SELECT feed, instant, sum(sum(step)) OVER (PARTITION BY feed ORDER BY instant) AS n FROM steps GROUP BY feed, instant)
SELECT feed, CAST(instant AS DATE) AS date, CAST(n AS BIGINT) AS peak_trips, instant AS peak_at FROM counts WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY feed, CAST(instant AS DATE) ORDER BY n DESC, instant) = 1
"""
