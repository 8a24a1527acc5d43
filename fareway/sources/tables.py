"""The trip dataset as a folder of named Parquet tables.

A dataset root holds one Parquet file or folder per table:
``green_trips``, ``yellow_trips``, ``fhv_trips``, ``taxi_zones`` and
``person_feed``. Every job in :mod:`fareway.plans` reads its inputs through
:func:`read_table`, so a job is pointed at a dataset by its root alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GREEN = "green_trips"
YELLOW = "yellow_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"
PEOPLE = "person_feed"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a dataset root; the schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(root, name))


def green_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GREEN)


def yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, YELLOW)


def fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FHV)


def taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ZONES)


def person_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PEOPLE)
