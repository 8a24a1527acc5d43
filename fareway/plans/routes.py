"""How many different routes cabs served in any range of days, from small summaries of each day.

A day's summary is its number of trips and a sketch of its routes. Sketches of several days
merge into that of all their trips, so a range of days is answered without reading trips
again, and a late trip changes only its own day's summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.session import scratch_path
from fareway.sources import tables

#: Sketches have two to this power registers, for a standard error of 1.2 percent in 8 KB.
REGISTERS_LOG2 = 13


def summarise_days(trips: DataFrame) -> DataFrame:
    """(pickup_date, trips, routes) from trips (pickup_date, PULocationID, DOLocationID); ``routes`` is a sketch."""
    route = F.xxhash64("PULocationID", "DOLocationID")
    return trips.groupBy("pickup_date").agg(F.count("*").alias("trips"), F.hll_sketch_agg(route, REGISTERS_LOG2).alias("routes"))


def routes_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: trips and about how many different routes from ``first`` to ``last``, both included."""
    days = summaries.where(F.col("pickup_date").between(first, last))
    return days.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("routes")).cast("double").alias("distinct_routes"))


def active_routes(summaries: DataFrame, days: int = 28) -> DataFrame:
    """(pickup_date, trips, distinct_routes) over each date and the ``days`` - 1 dates before it."""
    dates = summaries.select("pickup_date")
    reach = F.explode(F.sequence("pickup_date", F.date_add("pickup_date", days - 1)))
    return (summaries.select(reach.alias("date"), "trips", "routes").withColumnRenamed("date", "pickup_date").join(dates, "pickup_date", "left_semi")
            .groupBy("pickup_date").agg(F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("routes")).cast("double").alias("distinct_routes")))


def run_active_routes_28_days(spark: SparkSession, root: str) -> DataFrame:
    """Store the summaries of all green and yellow trips, and answer from them."""
    path = scratch_path(spark, "routes")
    trip = lambda pickup: [F.to_date(pickup).alias("pickup_date"), "PULocationID", "DOLocationID"]
    trips = tables.green_trips(spark, root).select(*trip("lpep_pickup_datetime")).union(tables.yellow_trips(spark, root).select(*trip("tpep_pickup_datetime")))
    summarise_days(trips).write.parquet(path)
    return active_routes(spark.read.parquet(path))


#: The exact number of routes, from which the estimates may differ by 5 percent.
ACTIVE_ROUTES_EXACT_SQL = """
WITH t AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS d, PULocationID AS p, DOLocationID AS q FROM green_trips
           UNION ALL SELECT CAST(tpep_pickup_datetime AS DATE), PULocationID, DOLocationID FROM yellow_trips),
     r AS (SELECT d, p, q, count(*) AS n FROM t GROUP BY ALL)
SELECT days.d AS pickup_date, CAST(sum(n) AS BIGINT) AS trips, count(DISTINCT (p, q)) AS routes
FROM (SELECT DISTINCT d FROM t) days JOIN r ON r.d BETWEEN days.d - 27 AND days.d GROUP BY days.d
"""
