"""Trip tables in the catalog, their layouts, and what a date-range query touches on each.

Managed tables live in the ``trips_lake`` namespace, whose folder is a fresh
one under the session's shared checkpoint folder, so no job writes to the
process's working folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.timestamps import in_days
from fareway.session import scratch_path
from fareway.sources import catalog, tables

NAMESPACE = "trips_lake"
PICKUP = "lpep_pickup_datetime"
DEFAULT_FIRST, DEFAULT_LAST = "2022-06-01", "2022-06-30"


def lake(spark: SparkSession) -> str:
    """The managed namespace, created under a fresh shared folder when missing."""
    catalog.ensure_namespace(spark, NAMESPACE, scratch_path(spark, "lake"))
    return NAMESPACE


def external_green(spark: SparkSession, root: str, name: str = "green_trips_external") -> DataFrame:
    return catalog.create_external_table(spark, name, tables.table_path(root, tables.GREEN))


def run_external_trip_table(spark: SparkSession, root: str) -> DataFrame:
    return external_green(spark, root)


def run_managed_trip_table(spark: SparkSession, root: str) -> DataFrame:
    return catalog.materialize(tables.green_trips(spark, root), f"{lake(spark)}.green_trip")


GREEN_SQL = "SELECT * FROM green_trips"


def run_optimized_trip_table(spark: SparkSession, root: str) -> DataFrame:
    return catalog.optimized_trip_table(tables.green_trips(spark, root),
                                        f"{lake(spark)}.green_trip_optimized")


OPTIMIZED_TRIP_TABLE_SQL = """
SELECT CAST(0 AS DECIMAL(38,9)) AS VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, CAST(0 AS DECIMAL(38,9)) AS payment_type, trip_type, congestion_surcharge,
       source_file, CAST(lpep_pickup_datetime AS DATE) AS pickup_date
FROM green_trips
"""


def run_trips_partitioned_by_location(spark: SparkSession, root: str) -> DataFrame:
    return catalog.trips_partitioned_by_location(tables.green_trips(spark, root),
                                                 f"{lake(spark)}.green_trip_by_location")


def run_trip_table_columns(spark: SparkSession, root: str) -> DataFrame:
    external_green(spark, root, "green_trips")
    return catalog.table_columns(spark, "green_trips", "PULocationID")


# The catalog entry of green_trips.PULocationID; DuckDB's BIGINT is Spark's bigint.
TRIP_TABLE_COLUMNS_SQL = """
SELECT table_name, column_name, lower(data_type) AS data_type, is_nullable = 'YES' AS nullable,
       CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name = 'green_trips' AND lower(column_name) = lower('PULocationID')
"""


def run_trip_schema_describe(spark: SparkSession, root: str) -> DataFrame:
    return catalog.describe_schema(tables.green_trips(spark, root))


def run_trip_schema_ddl(spark: SparkSession, root: str) -> DataFrame:
    return catalog.schema_ddl_frame(tables.green_trips(spark, root), "green_trips")


def run_list_user_tables(spark: SparkSession, root: str) -> DataFrame:
    external_green(spark, root)
    return catalog.list_user_tables(spark)


def date_partitioned(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """The trips laid out by pickup date (values unchanged), as a managed table."""
    return catalog.optimized_trip_table(trips, f"{lake(spark)}.green_trip_by_date", zero=False)


def in_range_plain(trips: DataFrame, first, last) -> DataFrame:
    return trips.where(in_days(PICKUP, first, last))


def in_range_partitioned(by_date: DataFrame, first, last) -> DataFrame:
    """Filter on the stored date column, so only the folders of those dates are listed and read."""
    first, last = (dt.date.fromisoformat(str(d)) for d in (first, last))
    return by_date.where(F.col("pickup_date").between(F.lit(first), F.lit(last)))


def scan_footprint_by_layout(spark: SparkSession, trips: DataFrame, first=DEFAULT_FIRST,
                             last=DEFAULT_LAST) -> DataFrame:
    by_date = date_partitioned(spark, trips)
    return (catalog.scan_footprint(in_range_plain(trips, first, last), "plain")
            .unionByName(catalog.scan_footprint(in_range_partitioned(by_date, first, last),
                                                "partitioned")))


def run_scan_footprint_by_layout(spark: SparkSession, root: str) -> DataFrame:
    return scan_footprint_by_layout(spark, tables.green_trips(spark, root))


def pickup_location_counts(external: DataFrame, managed: DataFrame) -> DataFrame:
    def counts(df: DataFrame, kind: str) -> DataFrame:
        return df.agg(F.lit(kind).alias("table_kind"), F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("PULocationID").alias("distinct_PULocationIDs"))
    return counts(external, "external").unionByName(counts(managed, "managed"))


def run_pickup_location_counts(spark: SparkSession, root: str) -> DataFrame:
    external = external_green(spark, root)
    managed = catalog.materialize(external, f"{lake(spark)}.green_trip")
    return pickup_location_counts(external, managed)


PICKUP_LOCATION_COUNTS_SQL = """
SELECT kind AS table_kind, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT PULocationID) AS BIGINT) AS distinct_PULocationIDs
FROM green_trips, (VALUES ('external'), ('managed')) k(kind) GROUP BY kind
"""


def pickup_locations_in_range(trips: DataFrame, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    return trips.select("PULocationID").distinct()


def run_pickup_locations_in_range(spark: SparkSession, root: str) -> DataFrame:
    by_date = date_partitioned(spark, tables.green_trips(spark, root))
    return pickup_locations_in_range(in_range_partitioned(by_date, DEFAULT_FIRST, DEFAULT_LAST))


def run_pickup_locations_in_range_plain(spark: SparkSession, root: str) -> DataFrame:
    trips = tables.green_trips(spark, root)
    return pickup_locations_in_range(in_range_plain(trips, DEFAULT_FIRST, DEFAULT_LAST))


PICKUP_LOCATIONS_IN_RANGE_SQL = """
SELECT DISTINCT PULocationID FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2022-06-01' AND DATE '2022-06-30'
"""
