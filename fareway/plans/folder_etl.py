"""The monthly ETL of a metered feed over a folder of gzip CSV files, with steps of the caller's own."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fareway.functions.formatting import monthly_file_name
from fareway.functions.names import lower_name
from fareway.functions.timestamps import duration_minutes
from fareway.operators.quality import not_accepted
from fareway.plans.monthly import ACCEPTED_VENDORS, ALL_MONTHS, GREEN, Feed, kept_trips, month_list
from fareway.session import path_exists, run_together, scratch_path, task_count
from fareway.sources import files

Step = Callable[[DataFrame], DataFrame]


@dataclass
class FolderRun:
    """The published rows (None if no month was written), and each requested month's status."""

    rows: DataFrame | None
    status: dict[int, str]


def folder_etl(spark: SparkSession, folder: str, schema: StructType, destination: str, year: int,
               months: Iterable[int] = ALL_MONTHS, steps: Sequence[Step] = (), feed: Feed = GREEN) -> FolderRun:
    """Clean, validate, transform and publish each month's file as gzip Parquet under year and month.

    A month is ``missing`` without a file, ``invalid`` if its file cannot be read, a value is
    malformed or a kept row's vendor is not accepted, and else ``written``, replacing an earlier
    run's. ``steps`` are applied in order to each month's cleaned rows. Empty text is NULL.

    A gzip file can only be unpacked by one task, so all months are read side by side, each once:
    its cleaned rows go to a staging folder, with the bad vendors counted in the same pass. Steps
    and publishing run on the staged rows in parallel, month by month, and a month that fails
    leaves nothing at the destination. A step that fails stops the run, as it would fail for every month.
    """
    paths, stage, wanted = [], scratch_path(spark, "folder-etl"), month_list(months)
    texts = [f.name for f in schema if isinstance(f.dataType, StringType)]

    def staged(month: int) -> str:
        source = f"{folder.rstrip('/')}/{monthly_file_name(feed.color, year, month, 'csv.gz')}"
        if not path_exists(spark, source):
            return "missing"
        trips = files.read_csv_with_schema(spark, source, schema).withColumns({c: F.nullif(c, F.lit("")) for c in texts})
        seen = Observation()
        kept = kept_trips(trips, feed)
        bad = F.count_if(not_accepted(lower_name("VendorID"), ACCEPTED_VENDORS)).alias("bad")
        try:
            # As many tasks as the session shuffles with can go on with the rows. Dealing them by their
            # values spares the reading task the sort that an even deal needs.
            kept.observe(seen, bad).repartition(task_count(kept), *kept.columns).write.parquet(f"{stage}/{month}")
        except (PySparkException, Py4JJavaError) as error:
            if not _is_about_the_file(error):
                raise
            return "invalid"
        return "invalid" if seen.get["bad"] else "written"

    status = dict(zip(wanted, run_together(spark, staged, wanted), strict=True))
    for month in [m for m in wanted if status[m] == "written"]:
        rows = spark.read.parquet(f"{stage}/{month}")
        for step in steps:
            rows = step(rows)
        paths.append(f"{destination.rstrip('/')}/year={year}/month={month}")
        files.write_parquet(rows, paths[-1], "gzip", "overwrite")
    return FolderRun(spark.read.option("basePath", destination).parquet(*paths) if paths else None, status)


def _is_about_the_file(error: Exception) -> bool:
    """Whether a failed read is due to what the file holds, and not to the cluster."""
    return any(sign in str(error) for sign in ("MALFORMED_RECORD", "FAILED_READ_FILE", "ZipException", "not a gzip file", "EOFException", "incorrect header check"))


def add_trip_minutes(trips: DataFrame) -> DataFrame:
    """Add the minutes from pickup to drop-off of cleaned green trips."""
    return trips.withColumn("trip_minutes", duration_minutes(GREEN.pickup, GREEN.dropoff))


def keep_timed(trips: DataFrame) -> DataFrame:
    """Keep trips that took any time."""
    return trips.where("trip_minutes > 0")
