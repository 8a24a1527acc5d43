"""Resumable loads of landing folders with Structured Streaming.

Every load reads a folder of files as a file stream and stops when the
files present at start are consumed (``availableNow``), so a daily run is
an ordinary batch job that remembers what it already loaded. The
checkpoint folder holds that memory: a rerun or a restart after a crash
starts from the last committed batch and rereads no committed file.

Outputs are exactly once. The plain load uses Spark's file sink, which
commits each batch's files in its own log. Loads with several outputs run
``foreachBatch`` and write each batch to folders keyed by its batch id
with overwrite, so a batch replayed after a failure
replaces its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareway.functions.formatting import file_month, file_year
from fareway.operators.quality import all_positive, not_accepted
from fareway.plans.monthly import GREEN, Feed, kept_trips
from fareway.sources import files

BATCH_COL = "batch_id"


@dataclass
class BatchMetric:
    batch_id: int
    rows: int
    seconds: float


@dataclass
class Load:
    """What one run of a load did: its batches, and files it refused."""

    batches: list[BatchMetric] = field(default_factory=list)
    rejected_files: list[str | None] = field(default_factory=list)
    rejected_rows: int = 0


def _metrics(query) -> list[BatchMetric]:
    """One entry per batch this run executed; idle checks for new files are left out."""
    by_batch: dict[int, BatchMetric] = {}
    for p in query.recentProgress:
        if "addBatch" not in p.durationMs:
            continue
        seconds = float(p.durationMs.get("triggerExecution", 0)) / 1000.0
        by_batch[int(p.batchId)] = BatchMetric(int(p.batchId), int(p.numInputRows), seconds)
    return [by_batch[k] for k in sorted(by_batch)]


def _run(stream_writer, spark: SparkSession) -> list[BatchMetric]:
    # Keep the progress of every batch of this run: the largest number that the setting takes.
    previous = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates", None)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(2**31 - 1))
    try:
        query = stream_writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(str(query.exception()))
        return _metrics(query)
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
        else:
            spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", previous)


def file_stream(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet",
                max_bytes: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """New files of a folder as a stream; ``max_bytes`` bounds a batch, else it takes all that wait."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source)


def ingest(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
           transform: Callable[[DataFrame], DataFrame] | None = None,
           max_bytes: int | None = None, partition_by: tuple[str, ...] = ()) -> Load:
    """Append the transformed rows of every new file in ``source`` to Parquet at ``target``.

    A batch takes all waiting files, or about ``max_bytes`` of them. The file sink commits
    each batch once; readers of ``target`` see only committed batches.
    """
    stream = file_stream(spark, source, schema, "parquet", max_bytes)
    if transform:
        stream = transform(stream)
    writer = (stream.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return Load(batches=_run(writer, spark))


def read_target(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The committed rows of a load's target, in the given column order."""
    return spark.read.parquet(target).select(*columns)


# --- text with a declared schema, rejected rows set aside -------------------

def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def ingest_text_with_quarantine(spark: SparkSession, source: str, columns: list[str],
                                types: dict[str, str], target: str, rejected: str,
                                checkpoint: str, max_bytes: int | None = None) -> Load:
    """Stream header CSV text; converted rows go to ``target``, the rest unchanged to ``rejected``.

    Each batch writes ``<target>/batch_id=N`` and ``<rejected>/batch_id=N``
    with overwrite, so a replayed batch replaces its first attempt.
    """
    load = Load()
    stream = file_stream(spark, source, text_schema(columns), "csv", max_bytes,
                         {"header": "true", **files.KEEP_SPACES})

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = files.convert_or_quarantine(batch, types)
        typed.accepted.write.mode("overwrite").parquet(f"{target}/{BATCH_COL}={batch_id}")
        typed.rejected.write.mode("overwrite").parquet(f"{rejected}/{BATCH_COL}={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    load.batches = _run(writer, spark)
    load.rejected_rows = count_rows(spark, rejected)
    return load


def count_rows(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(path).count()
    except Exception as exc:  # no batch has written there yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise


# --- incremental monthly load with per-file validation ----------------------

def clean_batch(batch: DataFrame, pickup: str,
                accepted_vendors=(1, 2)) -> tuple[DataFrame, list[str | None]]:
    """Cleaned rows of the files in a batch that pass validation, and the files that do not.

    Validation is per file: a file with a kept row whose vendor is not
    accepted is refused whole. One small aggregation names those files.
    """
    kept = all_positive(("passenger_count", "trip_distance"))
    bad = {r.source_file for r in (batch.where(kept & not_accepted("VendorID", accepted_vendors))
                                   .select("source_file").distinct().collect())}
    named = sorted(f for f in bad if f is not None)
    # Rows without a file name form one group of their own; it is refused as a whole too.
    refused = named + ([None] if None in bad else [])
    keep = ~F.coalesce(F.col("source_file").isin(*named), F.lit(False)) if named else F.lit(True)
    if None in bad:
        keep = keep & F.col("source_file").isNotNull()
    good = batch.where(keep) if bad else batch
    feed = GREEN if pickup == GREEN.pickup else Feed("trips", pickup, pickup)
    cleaned = kept_trips(good, feed).withColumns({"year": file_year("source_file"),
                                                   "month": file_month("source_file")})
    return cleaned, refused


def loaded_schema(spark: SparkSession, schema: StructType,
                  pickup: str = "lpep_pickup_datetime") -> StructType:
    """Columns an incremental load writes for input files of ``schema``; runs no job."""
    feed = GREEN if pickup == GREEN.pickup else Feed("trips", pickup, pickup)
    empty = spark.createDataFrame([], schema)
    return kept_trips(empty, feed).withColumns({"year": file_year("source_file"),
                                                 "month": file_month("source_file")}).schema


def read_loaded(spark: SparkSession, target: str, schema: StructType,
                pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Every row an incremental load has written to ``target``.

    When no file has been loaded yet (none arrived, or every one was
    refused) the result is empty, with the columns a load writes.
    """
    columns = loaded_schema(spark, schema, pickup)
    try:
        return spark.read.parquet(target).select(*columns.fieldNames())
    except Exception as exc:  # nothing written there yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], columns)


def incremental_ingest(spark: SparkSession, source: str, schema: StructType, target: str,
                       checkpoint: str, report: str, pickup: str = "lpep_pickup_datetime",
                       max_bytes: int | None = None) -> Load:
    """Clean and append only files not loaded before, partitioned by the file's year and month.

    A month may arrive in any number of files, at once or over several runs.
    Below year and month, each batch writes a folder of its own id, so a
    replayed batch replaces itself and a later part adds its rows. Refused
    files are written to ``report``. Parts of a file that arrive together are
    checked together, unless ``max_bytes`` parts them.
    """
    load = Load()
    stream = file_stream(spark, source, schema, "parquet", max_bytes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned, refused = clean_batch(batch, pickup)
        # A task sorts its rows by folder before it writes them, so a large month is dealt to several tasks.
        (cleaned.hint("rebalance", "year", "month").withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", BATCH_COL).parquet(target))
        rows = [(batch_id, f) for f in refused]
        (spark.createDataFrame(rows, "batch_id long, source_file string").write.mode("overwrite")
         .parquet(f"{report}/{BATCH_COL}={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    load.batches = _run(writer, spark)
    try:
        found = {r.source_file for r in spark.read.parquet(report).select("source_file").distinct().collect()}
        load.rejected_files = sorted(f for f in found if f is not None) + ([None] if None in found else [])
    except Exception as exc:  # no batch ran
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    return load
