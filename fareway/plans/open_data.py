"""Trips released as open data, in groups so large that no single rider can be traced."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.money import MONEY, exact_sum
from fareway.session import scratch_path
from fareway.sources import tables

#: The columns a group has in common at each level, from fine to coarse.
LEVELS = (("PULocationID", "DOLocationID", "pu_borough", "do_borough"), ("PULocationID", "pu_borough", "do_borough"), ("pu_borough", "do_borough"))


@dataclass
class Release:
    """The released groups, read back from where they were published, and the number of trips withheld."""

    groups: DataFrame
    withheld: int


def release_trips(trips: DataFrame, zones: DataFrame, path: str, least: int = 5) -> Release:
    """Publish green trips as groups of at least ``least`` trips by date and places, in Parquet below ``path``.

    Rows equal in every column are one trip. A group too small at one level joins others at the next.
    Trips are grouped once, by date and both zones; the coarser levels add up those groups.
    """
    spark = trips.sparkSession
    fine = (trips.distinct().groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "PULocationID", "DOLocationID")
            .agg(F.count("*").alias("trips"), exact_sum("total_amount").alias("total_amount")))
    for code, borough in (("PULocationID", "pu_borough"), ("DOLocationID", "do_borough")):
        fine = fine.join(zones.select(F.col("LocationID").alias(code), F.col("Borough").alias(borough)), code, "left")
    fine.write.parquet(f"{path}/staged")
    left, released = spark.read.parquet(f"{path}/staged"), None
    for level, columns in enumerate(LEVELS, 1):
        groups = left.groupBy("pickup_date", *columns).agg(F.sum("trips").alias("trips"), F.sum("total_amount").cast(MONEY).alias("total_amount"))
        place = lambda c: F.col(c) if c in columns else F.lit(None).cast("bigint").alias(c)
        part = groups.where(F.col("trips") >= least).select(F.lit(level).alias("level"), "pickup_date", place("PULocationID"), place("DOLocationID"), "pu_borough", "do_borough", "trips", "total_amount")
        released, left = part if released is None else released.union(part), groups.where(F.col("trips") < least)
    released.write.parquet(f"{path}/released")
    return Release(spark.read.parquet(f"{path}/released"), left.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0])


def run_open_trip_release(spark: SparkSession, root: str) -> DataFrame:
    return release_trips(tables.green_trips(spark, root), tables.taxi_zones(spark, root), scratch_path(spark, "open-data")).groups


OPEN_TRIP_RELEASE_SQL = """
WITH t AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS d, PULocationID AS p, DOLocationID AS q, a.Borough AS pb, b.Borough AS qb, CAST(total_amount AS DECIMAL(18, 2)) AS m
           FROM (SELECT DISTINCT * FROM green_trips) LEFT JOIN taxi_zones a ON a.LocationID = PULocationID LEFT JOIN taxi_zones b ON b.LocationID = DOLocationID),
one AS (SELECT *, count(*) OVER (PARTITION BY d, p, q) AS n1 FROM t),
two AS (SELECT *, count(*) OVER (PARTITION BY d, p, qb) AS n2 FROM one WHERE n1 < 5),
three AS (SELECT *, count(*) OVER (PARTITION BY d, pb, qb) AS n3 FROM two WHERE n2 < 5)
SELECT 1 AS level, d AS pickup_date, p AS PULocationID, q AS DOLocationID, pb AS pu_borough, qb AS do_borough, count(*) AS trips, CAST(sum(m) AS DECIMAL(18, 2)) AS total_amount FROM one WHERE n1 >= 5 GROUP BY ALL
UNION ALL SELECT 2, d, p, NULL, pb, qb, count(*), sum(m) FROM two WHERE n2 >= 5 GROUP BY ALL
UNION ALL SELECT 3, d, NULL, NULL, pb, qb, count(*), sum(m) FROM three WHERE n3 >= 5 GROUP BY ALL
"""
