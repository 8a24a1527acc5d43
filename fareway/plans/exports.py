"""Trips written to Parquet and CSV, previews, and typed for-hire text.

Each writer job reads its output back, so the result shows what landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.session import scratch_path
from fareway.sources import files, tables

# Declared types of the for-hire text columns; others stay text.
FHV_TYPES = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "PULocationID": "int",
    "DOLocationID": "int",
    "SR_Flag": "int",
}


def trips_to_parquet(trips: DataFrame, path: str, codec: str | None = None,
                     mode: str = "error") -> DataFrame:
    files.write_parquet(trips, path, codec, mode)
    return trips.sparkSession.read.parquet(path)


def run_trips_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    return trips_to_parquet(tables.green_trips(spark, root), scratch_path(spark, "parquet"), "gzip")


def trips_to_csv(trips: DataFrame, path: str) -> DataFrame:
    """Write header CSV, then read it back with the trips' schema declared."""
    files.write_csv(trips, path)
    return files.read_csv_with_schema(trips.sparkSession, path, trips.schema)


def run_trips_to_csv(spark: SparkSession, root: str) -> DataFrame:
    return trips_to_csv(tables.green_trips(spark, root), scratch_path(spark, "csv"))


GREEN_AS_WRITTEN_SQL = "SELECT * FROM green_trips"


def run_preview_trip_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return files.preview(spark, tables.table_path(root, tables.YELLOW), n)


def fhv_typed(fhv_text: DataFrame, quarantine_path: str) -> tuple[DataFrame, int]:
    """For-hire text in declared types; rows that do not convert go to ``quarantine_path``."""
    return files.quarantine(fhv_text, FHV_TYPES, quarantine_path)


def run_fhv_typed_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = fhv_typed(tables.fhv_trips(spark, root), scratch_path(spark, "fhv-quarantine"))
    return accepted


_TS = ("CASE WHEN nullif({c}, '') IS NULL THEN NULL "
       "WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
       "THEN try_cast({c} AS TIMESTAMP) END")
_INT = ("CASE WHEN nullif({c}, '') IS NULL THEN NULL "
        "WHEN regexp_full_match({c}, '[0-9]+') THEN try_cast({c} AS INTEGER) END")


def _fhv_typed_sql() -> str:
    conv = {c: (_TS if t == "timestamp_ntz" else _INT).format(c=c) for c, t in FHV_TYPES.items()}
    ok = " AND ".join(f"(nullif({c}, '') IS NULL OR ({e}) IS NOT NULL)" for c, e in conv.items())
    return f"""
SELECT dispatching_base_num, {conv['pickup_datetime']} AS pickup_datetime,
       {conv['dropoff_datetime']} AS dropoff_datetime, {conv['PULocationID']} AS PULocationID,
       {conv['DOLocationID']} AS DOLocationID, {conv['SR_Flag']} AS SR_Flag,
       Affiliated_base_number, source_file
FROM fhv_trips WHERE {ok}
"""


FHV_TYPED_WITH_QUARANTINE_SQL = _fhv_typed_sql()
