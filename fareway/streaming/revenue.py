"""Revenue by pickup day and zone, kept current as monthly files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareway.functions.money import MONEY, exact_sum
from fareway.session import path_exists
from fareway.streaming.ingest import BATCH_COL, file_stream

SUMMARY = f"pickup_date date, PULocationID bigint, source_file string, trips bigint, total_amount {MONEY}"


def update_revenue(spark: SparkSession, source: str, schema: StructType, summary: str, checkpoint: str, max_bytes: int | None = None) -> None:
    """Add the files of ``source`` that no earlier run has counted to the table ``summary``.

    The checkpoint remembers the counted files. Each batch adds one row per day, zone and
    file under its own id, so one that is repeated after a stop replaces itself. No trip
    is too late to count: the day is that of its pickup, whatever its file's month.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "PULocationID", "source_file")
         .agg(F.count("*").alias("trips"), exact_sum("total_amount").alias("total_amount"))
         .write.mode("overwrite").parquet(f"{summary}/{BATCH_COL}={batch_id}"))

    (file_stream(spark, source, schema, max_bytes=max_bytes).writeStream.foreachBatch(add)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_revenue(spark: SparkSession, summary: str) -> DataFrame:
    """(pickup_date, PULocationID, trips, total_amount, source_files) over all files counted so far.

    Reads the summary and no trips. ``source_files`` is the number of files that the trips came in.
    """
    found = spark.read.schema(SUMMARY).parquet(summary) if path_exists(spark, summary) else spark.createDataFrame([], SUMMARY)
    return found.groupBy("pickup_date", "PULocationID").agg(
        F.sum("trips").alias("trips"), exact_sum("total_amount").alias("total_amount"), F.count_distinct("source_file").alias("source_files"))
