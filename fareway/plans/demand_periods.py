"""Periods of steady demand in each zone, and the quiet gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.sources import partition_functions, tables

_PERIODS = "PULocationID bigint, started_at timestamp_ntz, ended_at timestamp_ntz, trips bigint, quiet_minutes double"


def steady_periods(longest_gap: float):
    """Periods in which each pickup follows the one before by at most ``longest_gap`` minutes."""
    period, quiet, row = None, None, (yield)
    while row is not None:
        done = []
        gap = (row["first_at"] - period[2]).total_seconds() / 60 if period else None
        if period and gap <= longest_gap:
            period = (*period[:2], row["last_at"], period[3] + row["trips"])
        else:
            if period:
                done, quiet = [(*period, quiet)], gap
            period = (row["PULocationID"], row["first_at"], row["last_at"], row["trips"])
        row = yield done
    yield [(*period, quiet)]


def by_minute(pickups: DataFrame) -> DataFrame:
    """Each zone's first and last pickup in every minute, and their number, from (PULocationID, at).

    Pickups within a minute are never a gap apart, so a busy zone has no more rows than minutes.
    """
    return (pickups.groupBy("PULocationID", F.date_trunc("minute", "at").alias("minute"))
            .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count("*").alias("trips")).drop("minute"))


def demand_periods(pickups: DataFrame, longest_gap: float = 30.0) -> DataFrame:
    """(PULocationID, started_at, ended_at, trips, quiet_minutes) for each period; gaps are in minutes, from one up."""
    if longest_gap < 1:
        raise ValueError("the longest gap must be at least a minute")
    spark = pickups.sparkSession
    partition_functions.register(spark, "steady_periods", steady_periods, _PERIODS, ["PULocationID", "first_at", "last_at", "trips"])
    return spark.sql("SELECT * FROM steady_periods({gap}, TABLE(SELECT * FROM {pickups}) PARTITION BY PULocationID ORDER BY first_at)",
                     pickups=by_minute(pickups), gap=float(longest_gap))


def run_zone_demand_periods(spark: SparkSession, root: str) -> DataFrame:
    green, yellow = tables.green_trips(spark, root), tables.yellow_trips(spark, root)
    return demand_periods(green.select("PULocationID", F.col("lpep_pickup_datetime").alias("at")).union(yellow.select("PULocationID", "tpep_pickup_datetime")))


ZONE_DEMAND_PERIODS_SQL = """
WITH t AS (SELECT PULocationID, lpep_pickup_datetime AS seen FROM green_trips UNION ALL SELECT PULocationID, tpep_pickup_datetime FROM yellow_trips),
g AS (SELECT *, date_diff('microsecond', lag(seen) OVER w, seen) / 60000000.0 AS gap FROM t WINDOW w AS (PARTITION BY PULocationID ORDER BY seen)),
p AS (SELECT *, count(*) FILTER (WHERE gap > 30) OVER (PARTITION BY PULocationID ORDER BY seen ROWS UNBOUNDED PRECEDING) AS period FROM g)
SELECT PULocationID, min(seen) AS started_at, max(seen) AS ended_at, count(*) AS trips, max(gap) FILTER (WHERE gap > 30) AS quiet_minutes
FROM p GROUP BY PULocationID, period
"""
