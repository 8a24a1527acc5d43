"""Check of the zone lookup against the trips of all feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_WHOLE_NUMBER = r"^(0|[1-9][0-9]*)\z"


def location_code(name: str) -> Column:
    """A code from a number, or from text in plain decimal form; other text is NULL."""
    text = F.col(name).cast("string")
    return F.when(text.rlike(PLAIN_WHOLE_NUMBER), text.try_cast("bigint"))


def zone_code_audit(zones: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Trips that start and end at every code of the lookup or of any feed.

    ``zones`` holds text columns, as read from CSV. Each feed is read once and reduced
    to one row per code before anything is joined. A code that the lookup repeats takes
    its least borough and zone.
    """
    counts = [f"{feed}_{end}" for end in ("pickups", "dropoffs") for feed in feeds]
    place = F.struct(F.nullif("Borough", F.lit("")).alias("Borough"), F.nullif("Zone", F.lit("")).alias("Zone"))
    parts = [zones.select(location_code("LocationID").alias("location_id"), place.alias("place"))]
    for feed, trips in feeds.items():
        ends = F.explode(F.array(*[F.struct(location_code(column).alias("code"), F.lit(end).alias("end"))
                                   for column, end in (("PULocationID", "pickups"), ("DOLocationID", "dropoffs"))]))
        parts.append(trips.select(ends.alias("at")).groupBy(F.col("at.code").alias("location_id"))
                     .agg(*[F.count_if(F.col("at.end") == end).alias(f"{feed}_{end}") for end in ("pickups", "dropoffs")]))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return (rows.where("location_id is not null").groupBy("location_id")
            .agg(F.min("place").alias("place"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
            .select("location_id", F.col("place").isNotNull().alias("in_lookup"), "place.Borough", "place.Zone", *counts))


def _count_sql(table: str, column: str) -> str:
    return (f"(SELECT count(*) FROM {table} t WHERE regexp_full_match(CAST(t.{column} AS VARCHAR), '0|[1-9][0-9]*') "
            f"AND TRY_CAST(t.{column} AS BIGINT) = c.code)")


_FEED_TABLES = ("green_trips", "yellow_trips", "fhv_trips")
_CODES_SQL = " UNION ".join(f"SELECT CAST({column} AS VARCHAR) AS code FROM {table}" for table, column in
                            [("taxi_zones", "LocationID"), *((t, c) for t in _FEED_TABLES for c in ("PULocationID", "DOLocationID"))])

ZONE_CODE_AUDIT_SQL = f"""
WITH c AS (SELECT DISTINCT TRY_CAST(code AS BIGINT) AS code FROM ({_CODES_SQL}) WHERE regexp_full_match(code, '0|[1-9][0-9]*'))
SELECT c.code AS location_id, z.LocationID IS NOT NULL AS in_lookup, nullif(z.Borough, '') AS Borough, nullif(z.Zone, '') AS Zone,
       {", ".join(_count_sql(t, c) for c in ("PULocationID", "DOLocationID") for t in _FEED_TABLES)}
FROM c LEFT JOIN taxi_zones z ON z.LocationID = c.code
"""
