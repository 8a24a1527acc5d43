"""All three feeds as one lake table with common columns, each trip once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.session import scratch_path
from fareway.sources import files, tables

COLUMNS = {"feed": "string", "pickup_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz", "pickup_date": "date",
           "PULocationID": "bigint", "DOLocationID": "bigint", "base_num": "string", "trip_distance": "double",
           "total_amount": "double", "source_file": "string"}
FHV_TYPES = {"pickup_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz", "PULocationID": "bigint", "DOLocationID": "bigint"}
REASON = "reject_reason"


@dataclass
class Lake:
    """The loaded trips, and the for-hire rows set aside with the reason."""

    trips: DataFrame
    rejected: DataFrame


def _common(feed: str, trips: DataFrame, **columns: Column | str) -> DataFrame:
    """``trips`` in the lake's columns; one that the feed lacks is NULL."""
    named = {"feed": F.lit(feed)} | {name: F.col(c) if isinstance(c, str) else c for name, c in columns.items()}
    named["pickup_date"] = F.to_date(named["pickup_datetime"])
    return trips.select(*[named.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in COLUMNS.items()])


def metered(feed: str, trips: DataFrame, prefix: str) -> DataFrame:
    """Each trip of a metered feed once, however late, refunded or long."""
    kept = {c: c for c in ("PULocationID", "DOLocationID", "trip_distance", "total_amount", "source_file")}
    return _common(feed, trips.distinct(), pickup_datetime=f"{prefix}_pickup_datetime", dropoff_datetime=f"{prefix}_dropoff_datetime", **kept)


def reject_reason() -> Column:
    """What keeps a for-hire row out of the lake; empty for a row that is fine."""
    faults = [F.when(F.coalesce("pickup_datetime", F.lit("")) == "", "pickup_datetime is missing")]
    faults += [F.when((F.col(c) != "") & files.CONVERTERS[kind](c).isNull(), f"{c} does not convert") for c, kind in FHV_TYPES.items()]
    return F.concat_ws("; ", *faults)


def for_hire(trips: DataFrame) -> DataFrame:
    """Each for-hire trip that converts, once."""
    values = {c: files.CONVERTERS[kind](c) for c, kind in FHV_TYPES.items()}
    base = F.upper(F.trim("dispatching_base_num"))
    return _common("fhv", trips.where(reject_reason() == "").distinct(), base_num=F.nullif(base, F.lit("")),
                   source_file=F.nullif("source_file", F.lit("")), **values)


def load_lake(green: DataFrame, yellow: DataFrame, fhv: DataFrame, path: str) -> Lake:
    """Replace the lake below ``path`` by the trips of the three feeds.

    Rows of a feed that are equal in all columns are one trip. ``trips`` lies in folders
    of feed and pickup date. Spark splits the rows of a large day over several files and
    puts small days together, so neither a hot day nor many quiet ones hold up the write.
    """
    spark = fhv.sparkSession
    every = metered("green", green, "lpep").unionByName(metered("yellow", yellow, "tpep")).unionByName(for_hire(fhv))

    def replace(rows: DataFrame, name: str, *folders: str) -> DataFrame:
        # A rerun replaces the whole table, also in a session that replaces single partitions by default.
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*folders).parquet(f"{path}/{name}"))
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}").select(rows.columns)

    rejected = fhv.withColumn(REASON, reject_reason()).where(F.col(REASON) != "").distinct()
    return Lake(replace(every.hint("rebalance", F.col("feed"), F.col("pickup_date")), "trips", "feed", "pickup_date"), replace(rejected, "rejected"))


def run_trip_lake_load(spark: SparkSession, root: str) -> DataFrame:
    return load_lake(tables.green_trips(spark, root), tables.yellow_trips(spark, root), tables.fhv_trips(spark, root),
                     scratch_path(spark, "lake")).trips


TRIP_LAKE_LOAD_SQL = r"""
WITH fhv AS (
  SELECT DISTINCT *, regexp_full_match(pickup_datetime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AS timed,
         coalesce(dropoff_datetime, '') = '' OR regexp_full_match(dropoff_datetime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AS ended
  FROM fhv_trips
), typed AS (
  SELECT *, try_cast(pickup_datetime AS TIMESTAMP) AS starts, try_cast(nullif(dropoff_datetime, '') AS TIMESTAMP) AS ends,
         CASE WHEN regexp_full_match(PULocationID, '[0-9]+') THEN try_cast(PULocationID AS BIGINT) END AS pickup,
         CASE WHEN regexp_full_match(DOLocationID, '[0-9]+') THEN try_cast(DOLocationID AS BIGINT) END AS dropoff
  FROM fhv
)
SELECT 'green' AS feed, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       CAST(lpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, DOLocationID, CAST(NULL AS VARCHAR) AS base_num,
       trip_distance, total_amount, source_file
FROM (SELECT DISTINCT * FROM green_trips)
UNION ALL
SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, CAST(tpep_pickup_datetime AS DATE), PULocationID, DOLocationID,
       NULL, trip_distance, total_amount, source_file
FROM (SELECT DISTINCT * FROM yellow_trips)
UNION ALL
SELECT 'fhv', starts, ends, CAST(starts AS DATE), pickup, dropoff, nullif(upper(trim(dispatching_base_num)), ''), NULL, NULL,
       nullif(source_file, '')
FROM typed
WHERE timed AND ended AND starts IS NOT NULL AND (ends IS NOT NULL OR coalesce(dropoff_datetime, '') = '')
  AND (pickup IS NOT NULL OR coalesce(PULocationID, '') = '') AND (dropoff IS NOT NULL OR coalesce(DOLocationID, '') = '')
"""
