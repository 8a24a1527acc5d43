"""Catalog tables and layouts: external, managed, partitioned and clustered; schema metadata.

Layouts are written with Spark's writers. A layout partitioned on a column
is first range-partitioned on that column, its cluster key and a row hash,
so one busy partition value (a day, a zone) is split over several tasks
instead of landing in one, and each task writes only a few partition folders; rows are
then sorted within each task, so every file is stored in cluster order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from fareway.session import task_count

SYSTEM_NAMESPACES = ("global_temp", "information_schema", "sys")


def quote(name: str) -> str:
    """A dotted table name with each part in backquotes."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Define (or redefine) ``name`` over existing files; nothing is copied.

    Dropping such a table later removes only the definition, not the files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(f"CREATE TABLE {quote(name)} USING {fmt} LOCATION '{path}'")
    return spark.table(name)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)}{where}")


def materialize(df: DataFrame, name: str, namespace_location: str | None = None) -> DataFrame:
    """Write ``df`` as the managed table ``namespace.name``, replacing it; create the namespace."""
    spark = df.sparkSession
    namespace, _, _ = name.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace, namespace_location)
    df.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def write_clustered(df: DataFrame, name: str, partition_col: str, cluster_col: str,
                    path: str | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` partitioned by one column, sorted by another within it.

    With ``path`` the table is external at that location, else managed.
    Clustering by sort is used because Spark's ``CLUSTER BY`` cannot be
    combined with ``PARTITIONED BY``.
    """
    spark = df.sparkSession
    # A hash of the whole row breaks ties among equal (partition, cluster) keys,
    # so even one pair holding a large share of the rows is spread over several
    # tasks. It is deterministic, so a retried task sends every row where it went.
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    laid_out = (df.repartitionByRange(task_count(df), F.col(partition_col), F.col(cluster_col), tie)
                .sortWithinPartitions(partition_col, cluster_col))
    writer = laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col)
    if path:
        writer = writer.option("path", path)
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    writer.saveAsTable(name)
    return spark.table(name)


def zero_codes(trips: DataFrame, columns=("VendorID", "payment_type")) -> DataFrame:
    """Replace each listed column by 0 as ``decimal(38,9)``, keeping column order."""
    return trips.withColumns({c: F.lit(0).cast("decimal(38,9)") for c in columns})


def optimized_trip_table(trips: DataFrame, name: str, pickup: str = "lpep_pickup_datetime",
                         zero: bool = True, path: str | None = None) -> DataFrame:
    """Trips partitioned by pickup date and sorted by pickup zone within each date.

    ``zero=True`` also sets VendorID and payment_type to 0 as decimals in
    every row, as the warehouse rewrite this layout comes from did.
    """
    df = zero_codes(trips) if zero else trips
    df = df.withColumn("pickup_date", F.to_date(pickup))
    return write_clustered(df, name, "pickup_date", "PULocationID", path)


def trips_partitioned_by_location(trips: DataFrame, name: str, pickup: str = "lpep_pickup_datetime",
                                  path: str | None = None) -> DataFrame:
    """Trips partitioned by pickup zone, sorted by pickup time within each; columns in input order."""
    written = write_clustered(trips, name, "PULocationID", pickup, path)
    return written.select(*trips.columns)


# --- metadata ----------------------------------------------------------------

SCHEMA_ROWS = StructType([
    StructField("position", IntegerType()), StructField("column_name", StringType()),
    StructField("data_type", StringType()), StructField("nullable", BooleanType()),
])


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position from 1, name, Spark type name, nullability."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(rows, SCHEMA_ROWS)


def schema_ddl(df: DataFrame, name: str) -> str:
    """The ``CREATE TABLE`` statement for ``name`` with ``df``'s columns and types; not run."""
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString().upper()}"
                     + ("" if f.nullable else " NOT NULL") for f in df.schema.fields)
    return f"CREATE TABLE {quote(name)} ({cols})"


def schema_ddl_frame(df: DataFrame, name: str) -> DataFrame:
    return df.sparkSession.createDataFrame([(schema_ddl(df, name),)], "ddl string")


COLUMN_ROWS = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("data_type", StringType()), StructField("nullable", BooleanType()),
    StructField("position", IntegerType()),
])


def table_columns(spark: SparkSession, table: str, column: str) -> DataFrame:
    """Catalog metadata of the columns of ``table`` named ``column``, ignoring case."""
    cols = spark.catalog.listColumns(table)
    rows = [(table, c.name, c.dataType, c.nullable, i)
            for i, c in enumerate(cols, start=1) if c.name.lower() == column.lower()]
    return spark.createDataFrame(rows, COLUMN_ROWS)


TABLE_ROWS = StructType([
    StructField("namespace", StringType()), StructField("table_name", StringType()),
    StructField("table_type", StringType()), StructField("is_temporary", BooleanType()),
])


def list_user_tables(spark: SparkSession) -> DataFrame:
    """Tables and views of every user namespace, leaving out system namespaces."""
    rows = []
    for db in spark.catalog.listDatabases():
        if db.name.lower() in SYSTEM_NAMESPACES:
            continue
        for t in spark.catalog.listTables(db.name):
            if t.namespace and t.namespace[0].lower() in SYSTEM_NAMESPACES:
                continue
            namespace = ".".join(t.namespace) if t.namespace else None
            rows.append((namespace, t.name, t.tableType, t.isTemporary))
    unique = sorted(set(rows), key=lambda r: (r[0] or "", r[1]))
    return spark.createDataFrame(unique, TABLE_ROWS)


# --- what a query touches ----------------------------------------------------

FOOTPRINT_ROWS = StructType([
    StructField("layout", StringType()), StructField("files", LongType()),
    StructField("bytes", LongType()), StructField("matching_rows", LongType()),
])


def scan_footprint(matching: DataFrame, layout: str) -> DataFrame:
    """Files holding at least one matching row, their total size, and the matching rows.

    Counts per file come from the hidden ``_metadata`` column of the scan,
    so this measures what the filtered scan actually produced, file by file.
    """
    per_file = (matching.select(F.col("_metadata.file_path").alias("path"),
                                F.col("_metadata.file_size").alias("size"))
                .groupBy("path").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")))
    return per_file.agg(F.lit(layout).alias("layout"),
                        F.count(F.lit(1)).cast("bigint").alias("files"),
                        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
                        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("matching_rows"))
