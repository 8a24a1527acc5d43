"""Incremental monthly loads: refused files and reading back an empty target."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fareway.sources import tables
from fareway.streaming import ingest

LOADED_COLUMNS = [
    "vendorid", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "ratecodeid", "pulocationid", "dolocationid", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge", "source_file", "lpep_pickup_date", "pickup_year", "pickup_month",
    "year", "month",
]


def test_every_file_refused_reads_back_empty(spark, root_tiny, workdir):
    green = tables.green_trips(spark, root_tiny)
    src = os.path.join(workdir, "landing")
    # Made-up vendor code 9 on every row, so that each monthly file fails validation.
    (green.withColumn("VendorID", F.lit(9).cast("bigint"))
     .repartition("source_file").write.partitionBy("source_file").parquet(src))
    files = sorted(r.source_file for r in green.select("source_file").distinct().collect())
    target = os.path.join(workdir, "target")
    load = ingest.incremental_ingest(spark, src, green.schema, target,
                                     os.path.join(workdir, "checkpoint"),
                                     os.path.join(workdir, "refused"))
    assert load.rejected_files == files
    loaded = ingest.read_loaded(spark, target, green.schema)
    assert loaded.columns == LOADED_COLUMNS
    assert loaded.count() == 0


def test_read_loaded_before_any_run(spark, root_tiny, workdir):
    green = tables.green_trips(spark, root_tiny)
    loaded = ingest.read_loaded(spark, os.path.join(workdir, "never-written"), green.schema)
    assert loaded.columns == LOADED_COLUMNS
    assert dict(loaded.dtypes)["year"] == "int" and loaded.count() == 0


def test_rows_without_a_file_name_are_checked_as_their_own_group(spark, root_tiny):
    green = tables.green_trips(spark, root_tiny)
    files = sorted(r.source_file for r in green.select("source_file").distinct().collect())
    first, second = files[0], files[1]
    # Made-up changes: one file gets a NULL vendor on every row, and a copy of the
    # other file's rows loses its file name and gets vendor 9.
    batch = (green.where(F.col("source_file").isin(first, second))
             .withColumn("VendorID", F.when(F.col("source_file") == first, F.lit(None))
                         .otherwise(F.col("VendorID")).cast("bigint")))
    nameless = (green.where(F.col("source_file") == second)
                .withColumn("source_file", F.lit(None).cast("string"))
                .withColumn("VendorID", F.lit(9).cast("bigint")))
    cleaned, refused = ingest.clean_batch(batch.unionByName(nameless), "lpep_pickup_datetime")
    assert refused == [first, None]
    kept_files = {r.source_file for r in cleaned.select("source_file").distinct().collect()}
    assert kept_files == {second}
    expected = (green.where((F.col("source_file") == second) & (F.col("passenger_count") > 0)
                            & (F.col("trip_distance") > 0)).count())
    assert cleaned.count() == expected


def test_a_month_is_written_by_as_many_tasks_as_its_size_needs(spark, root_tiny, workdir):
    green = tables.green_trips(spark, root_tiny)
    month = green.where(F.col("source_file") == "green_tripdata_2022-03.parquet")
    month.repartition(8).write.parquet(f"{workdir}/landing")

    def files_written(name: str) -> int:
        target = f"{workdir}/{name}"
        ingest.incremental_ingest(spark, f"{workdir}/landing", green.schema, f"{target}/t", f"{target}/c", f"{target}/r")
        return spark.read.parquet(f"{target}/t").select(F.input_file_name()).distinct().count()

    assert files_written("small") == 1
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "2KB")  # makes the month a large one
    try:
        assert files_written("large") > 1
    finally:
        spark.conf.set(size, before)
