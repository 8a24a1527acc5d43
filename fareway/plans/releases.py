"""Monthly trips published as numbered versions: a file that fails its checks never replaces a good month."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareway.operators.quality import all_positive, not_accepted
from fareway.plans.monthly import ACCEPTED_VENDORS, GREEN, POSITIVE_COLUMNS, Feed, kept_trips, month_list, months_of
from fareway.sources import versions


@dataclass
class Delivery:
    """The version a delivery made, each month's status, and the bad rows of those that failed."""

    version: int
    status: dict[int, str]
    bad_rows: dict[int, int]


def deliver(files: DataFrame, root: str, year: int, months: Iterable[int], feed: Feed = GREEN) -> Delivery:
    """Check and publish the monthly files of a delivery as the next version of the table in ``root``.

    ``files`` holds the rows of all files, named by ``source_file``. Each month is ``published``,
    ``missing`` without a row, or ``invalid`` if a kept row's vendor is not accepted. Missing and
    invalid months stay as they were. The rows are read once: Spark counts the bad ones while it
    writes, and only then are the new files made part of a version.
    """
    wanted, seen = month_list(months), Observation()
    kept = all_positive(POSITIVE_COLUMNS)
    bad = kept & not_accepted("VendorID", ACCEPTED_VENDORS)
    counts = [F.count_if((F.col("month") == month) & rule).alias(f"{name}_{month}")
              for month in wanted for name, rule in (("read", F.lit(True)), ("kept", kept), ("bad", bad))]
    rows = kept_trips(months_of(files, feed, year, wanted).observe(seen, *counts), feed)
    load, seen = versions.write_parts(rows, root, ["year", "month"]), seen.get
    status = {m: "missing" if not seen[f"read_{m}"] else "invalid" if seen[f"bad_{m}"] else "published" for m in wanted}
    changed = {f"year={year}/month={m}": (f"{load}/year={year}/month={m}" if seen[f"kept_{m}"] else None, seen[f"kept_{m}"])
               for m in wanted if status[m] == "published"}
    return Delivery(versions.publish(files.sparkSession, root, changed), status, {m: seen[f"bad_{m}"] for m in wanted if status[m] == "invalid"})


def published_months(spark: SparkSession, root: str) -> DataFrame:
    """(version, year, month, rows, delivery) for every month of every version."""
    number = lambda name: F.regexp_extract("part", rf"{name}=(\d+)", 1).cast("int").alias(name)
    return versions.history(spark, root).select("version", number("year"), number("month"), "rows", F.col("since").alias("delivery"))
