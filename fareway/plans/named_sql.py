"""A caller's own SQL over tables under names of the caller's choice."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.plans.exports import FHV_TYPED_WITH_QUARANTINE_SQL, FHV_TYPES
from fareway.sources import files, tables


def sql_over(spark: SparkSession, text: str, named: Mapping[str, DataFrame]) -> DataFrame:
    """The result of a SQL query that may use all of ``named`` by name, beside the catalog's tables.

    The names hold for this query alone. One that is a temporary view already is an error.
    """
    taken = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
    if clash := sorted(name for name in named if name.lower() in taken):
        raise ValueError(f"names in use: {clash}")
    try:
        for name, frame in named.items():
            frame.createTempView(name)
        return spark.sql(text)
    finally:
        for name in named:
            spark.catalog.dropTempView(name)


SHARED_RIDES_SQL = """
SELECT zone.Borough, count(*) AS trips, count_if(trips.SR_Flag = 1) AS shared_trips,
       count_if(trips.SR_Flag = 1) / count(*) AS shared_share
FROM trips LEFT JOIN zone ON zone.LocationID = CAST(trips.PULocationID AS STRING)
GROUP BY zone.Borough
"""


def run_sql_over_named_tables(spark: SparkSession, root: str) -> DataFrame:
    """Shared rides among the for-hire trips of each borough, asked in SQL."""
    trips = files.convert_or_quarantine(tables.fhv_trips(spark, root), FHV_TYPES).accepted
    zone = tables.taxi_zones(spark, root)
    return sql_over(spark, SHARED_RIDES_SQL, {"trips": trips, "zone": zone.select(*[F.col(c).cast("string") for c in zone.columns])})


#: The same question for DuckDB, over the stored tables.
SHARED_RIDES_REFERENCE_SQL = f"""
SELECT Borough, count(*) AS trips, count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips,
       count(*) FILTER (WHERE SR_Flag = 1) / count(*) AS shared_share
FROM ({FHV_TYPED_WITH_QUARANTINE_SQL}) trips LEFT JOIN taxi_zones ON LocationID = PULocationID GROUP BY Borough
"""
