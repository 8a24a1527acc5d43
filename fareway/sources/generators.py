"""Generated sequences: square roots of 1..limit, their running total, and per-row generators.

Nothing here loops on the driver. A sequence is cut into fixed slices of
consecutive numbers; one small row per slice is hash-partitioned by slice
and expanded inside its task with ``explode(sequence(lo, hi))``, so the
numbers are generated where they are used and never shuffled. The running
total adds, to a window sum within each slice, the totals of all earlier
slices; those come from a second, aggregate-only pass over the same
deterministic slices (one row per slice), so no row of the sequence is
ever moved or gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from fareway.functions.formatting import fixed

# Numbers generated per slice: one array of this many longs lives in a task at a time.
SLICE_SIZE = 1 << 20
# Numbers generated per chunk when a table row carries its own limit.
CHUNK_SIZE = 1 << 16


def _slices(spark: SparkSession, limit: int, slice_size: int) -> DataFrame:
    """One row per slice of 1..limit: ``slice``, ``lo``, ``hi``, hash-partitioned by slice."""
    count = max(0, -(-limit // slice_size))
    parts = max(1, count)
    return (spark.range(0, count, numPartitions=parts).withColumnRenamed("id", "slice")
            .select("slice",
                    (F.col("slice") * slice_size + 1).alias("lo"),
                    F.least((F.col("slice") + 1) * slice_size, F.lit(limit)).alias("hi"))
            .repartition(parts, "slice"))


def _expanded(slices: DataFrame) -> DataFrame:
    return slices.select("slice", F.explode(F.sequence("lo", "hi")).alias("n"))


def square_root_sequence(spark: SparkSession, limit: int) -> DataFrame:
    """``n`` from 1 to ``limit`` inclusive with ``root`` = sqrt(n); empty when limit < 1."""
    if limit < 1:
        return spark.range(0).select(F.col("id").alias("n"), F.sqrt("id").alias("root"))
    parts = -(-limit // SLICE_SIZE)
    return spark.range(1, limit + 1, numPartitions=parts).select(
        F.col("id").alias("n"), F.sqrt("id").alias("root"))


def square_root_running_sum(spark: SparkSession, limit: int,
                            slice_size: int = SLICE_SIZE) -> DataFrame:
    """Each n in 1..limit with ``root``, ``running_sum`` over 1..n, and a three-decimal ``line``.

    ``line`` is ``'<root>,  <running_sum>'``, each written with exactly three
    decimals, rounded half to even from the exact binary value.
    """
    if limit < 1:
        empty = spark.range(0).select(F.col("id").alias("n"), F.sqrt("id").alias("root"))
        return empty.select("n", "root", F.col("root").alias("running_sum"),
                            F.lit("").alias("line"))
    slices = _slices(spark, limit, slice_size)
    rows = _expanded(slices).withColumn("root", F.sqrt("n"))
    totals = rows.groupBy("slice").agg(F.sum("root").alias("total"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice, so this unpartitioned window orders only the slice totals.
    offsets = totals.select("slice", F.coalesce(F.sum("total").over(earlier), F.lit(0.0))
                            .alias("offset"))
    within = Window.partitionBy("slice").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    summed = (rows.withColumn("local", F.sum("root").over(within))
              .join(F.broadcast(offsets), "slice")
              .withColumn("running_sum", F.col("offset") + F.col("local")))
    return summed.select("n", "root", "running_sum",
                         F.concat(fixed("root"), F.lit(",  "), fixed("running_sum")).alias("line"))


def square_root_nth(spark: SparkSession, n: int, limit: int) -> DataFrame:
    """One row with ``n`` and sqrt(n) when 1 <= n <= limit, else no row."""
    found = spark.range(n, n + 1).select(F.col("id").alias("n"), F.sqrt("id").alias("root"))
    return found.where(F.lit(1 <= n <= limit))


def square_roots_per_row(rows: DataFrame, limit_col: str, chunk_size: int = CHUNK_SIZE,
                         num_partitions: int | None = None) -> DataFrame:
    """For every input row with limit L, rows (limit, n, sqrt(n)) for n in 1..L.

    Equal limits on several rows each give their own rows again; a NULL
    or non-positive limit gives none. A row's range is first split into
    chunks of ``chunk_size`` numbers, and the chunks are spread evenly over
    tasks before they are expanded, so one row with a huge limit, or many
    rows sharing one limit, still splits over the cluster.
    """
    spark = rows.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    limits = rows.select(F.col(limit_col).cast("bigint").alias("limit")).where(F.col("limit") >= 1)
    chunks = (limits.select("limit", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                          F.floor((F.col("limit") - 1) / chunk_size)
                                                          .cast("bigint"))).alias("chunk"))
              # Round-robin, so the spread does not depend on how limits hash.
              .repartition(parts))
    lo = F.col("chunk") * chunk_size + 1
    hi = F.least((F.col("chunk") + 1) * chunk_size, F.col("limit"))
    return (chunks.select("limit", F.explode(F.sequence(lo, hi)).alias("n"))
            .select("limit", "n", F.sqrt("n").alias("root")))


@udtf(returnType="limit: bigint, n: bigint, root: double")
class SquareRoots:
    """A user generator as a SQL table function: ``LATERAL square_roots(limit)``.

    This is the per-row Python route for generators that expressions cannot
    state; :func:`square_roots_per_row` computes the same rows JVM-side.
    """

    def eval(self, limit):
        if limit is None:
            return
        for n in range(1, limit + 1):
            yield limit, n, math.sqrt(n)


def register_square_roots(spark: SparkSession, name: str = "square_roots") -> str:
    """Register :class:`SquareRoots` as a SQL table function under ``name``."""
    spark.udtf.register(name, SquareRoots)
    return name
