"""Every version of each person's record, kept over any number of feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.session import scratch_path
from fareway.sources import tables

VALUES = ("Name", "Age", "City", "Occupation")


def store_feed(records: DataFrame, path: str) -> None:
    """Add a feed's records to the store; a feed that is loaded again replaces itself."""
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(path)


def versions(records: DataFrame) -> DataFrame:
    """One row per version of each ID, with the time from and to which it held.

    Records follow each other by ``loaded_at``, then ``source``. One that equals the
    record before it in all values (text exactly, NULL equal to NULL) starts no version.
    """
    in_order = Window.partitionBy("ID").orderBy("loaded_at", "source")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in VALUES])
    starts = records.withColumn("starts", (F.row_number().over(in_order) == 1) | ~same).where("starts")
    until = F.lead("loaded_at").over(in_order)
    return starts.select("ID", F.row_number().over(in_order).cast("bigint").alias("version"), *VALUES, "source", F.col("loaded_at").alias("valid_from"),
                         until.alias("valid_to"), F.lead("ID").over(in_order).isNull().alias("is_current"))


def run_people_history(spark: SparkSession, root: str) -> DataFrame:
    """Load both person feeds into a new store, and read the history."""
    feed, path = tables.person_feed(spark, root), scratch_path(spark, "people-history")
    store_feed(feed, path)
    return versions(spark.read.schema(feed.schema).parquet(path))


PEOPLE_HISTORY_SQL = """
WITH marked AS (
  SELECT *, (Name, Age, City, Occupation) IS DISTINCT FROM lag((Name, Age, City, Occupation)) OVER w AS starts
  FROM person_feed WINDOW w AS (PARTITION BY ID ORDER BY loaded_at, source))
SELECT ID, CAST(row_number() OVER w AS BIGINT) AS version, Name, Age, City, Occupation, source, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(ID) OVER w IS NULL AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY ID ORDER BY loaded_at, source)
"""
