"""Few large files in place of the many small ones that daily loads leave in a month."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_BYTES = 128 * 2**20


def register_months(spark: SparkSession, table: str, path: str) -> None:
    """Name the Parquet files in year and month folders below ``path`` as a catalog table."""
    columns = spark.read.parquet(path).schema.toDDL()
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (year, month) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)


def month_files(rows: DataFrame) -> DataFrame:
    """Rows, data files and their bytes for each year and month; reads no column."""
    each = rows.groupBy("year", "month", "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("n"))
    return each.groupBy("year", "month").agg(F.sum("n").alias("rows"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact_months(spark: SparkSession, table: str, folder: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of every month of ``table`` that has more than its bytes need.

    Returns (year, month, rows, files_before, files_after). A merged month is written to a
    new folder below ``folder``, and only then does the catalog point the month to it, in
    one step. So a job that stops part way leaves each month whole, in its old files or
    its new ones, and the next run does the rest. Old files stay where they are, for
    readers that still use them. Compact months and rows without a year or month are left
    alone. Do not load rows into a month while it is merged.
    """
    def needed(size: int) -> int:
        return max(1, math.ceil(size / target_bytes))

    # One row a month.
    before = month_files(spark.table(table)).collect()
    for month in before:
        files, size = month.files, month.bytes
        if None in (month.year, month.month) or files <= needed(size):
            continue
        rows = spark.table(table).where((F.col("year") == month.year) & (F.col("month") == month.month))
        # Merged files can be smaller than they were; go on until they are as few as their own bytes need.
        while files > needed(size):
            path = f"{folder}/{month.year:04d}-{month.month:02d}-{uuid.uuid4().hex[:12]}"
            # Without a shuffle: neighbouring days stay together in a file.
            rows.drop("year", "month").coalesce(needed(size)).write.parquet(path)
            merged = month_files(spark.read.parquet(path).withColumns({"year": F.lit(month.year), "month": F.lit(month.month)})).first()
            files, size = merged.files, merged.bytes
        spark.sql(f"ALTER TABLE {table} PARTITION (year = {month.year}, month = {month.month}) SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    known = spark.createDataFrame([(m.year, m.month, m.files) for m in before], "year int, month int, files_before bigint")
    after = month_files(spark.table(table)).withColumnsRenamed({"year": "y", "month": "m"})
    return (known.join(after, F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m")))
            .select("year", "month", "rows", "files_before", F.col("files").alias("files_after")))
