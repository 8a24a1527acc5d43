"""The lake of all feeds, merged monthly files and the running revenue summary."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from fareway.plans import compaction, lake
from fareway.sources import tables
from fareway.streaming import revenue
from tests.compare import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lake_matches_reference_sql(spark, root_small, root_odd, folder):
    root = root_odd if folder == "odd" else root_small
    assert_matches(lake.run_trip_lake_load(spark, root), root, lake.TRIP_LAKE_LOAD_SQL)


def test_lake_sets_aside_what_does_not_convert_and_a_rerun_replaces_it(spark, root_tiny, workdir):
    green, yellow = tables.green_trips(spark, root_tiny), tables.yellow_trips(spark, root_tiny)
    columns = ["dispatching_base_num", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "source_file"]
    time = "2022-01-01 10:00:00"
    rows = [(" b1 ", time, "", "7", None, "f"), (" b1 ", time, "", "7", None, "f"), ("b2", None, time, "1", "1", "f"),
            ("b3", time + "\n", time, "1", "1", "f"), ("b4", time, "2022-02-30 10:00:00", "x", "1", "f"), ("b5", time, time, "99999999999", "1", "f")]
    fhv = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    lake.load_lake(green, yellow, fhv, workdir)
    found = lake.load_lake(green.limit(0), yellow.limit(0), fhv, workdir)
    assert sorted((r.base_num, r.PULocationID, r.pickup_date) for r in found.trips.collect()) == [
        ("B1", 7, dt.date(2022, 1, 1)), ("B5", 99999999999, dt.date(2022, 1, 1))]
    assert {r.dispatching_base_num: r.reject_reason for r in found.rejected.collect()} == {
        "b2": "pickup_datetime is missing", "b3": "pickup_datetime does not convert",
        "b4": "dropoff_datetime does not convert; PULocationID does not convert"}


def test_merging_keeps_all_rows_and_a_second_run_changes_no_file(spark, root_small, workdir):
    green = tables.green_trips(spark, root_small).withColumns({"year": F.lit(2022), "month": F.lit(1)})
    table = f"merged_{uuid.uuid4().hex[:12]}"
    green.repartition(9).write.partitionBy("year", "month").parquet(f"{workdir}/in")
    green.withColumn("month", F.lit(2)).coalesce(1).write.mode("append").partitionBy("year", "month").parquet(f"{workdir}/in")
    compaction.register_months(spark, table, f"{workdir}/in")

    def files():
        return {r.file_path for r in spark.table(table).select("_metadata.file_path").distinct().collect()}

    small, size = files(), compaction.month_files(spark.table(table).where("month = 1")).first().bytes
    report = {r.month: r for r in compaction.compact_months(spark, table, f"{workdir}/out", size // 2).collect()}
    large = files()
    assert report[1].files_before == 9 and 1 < report[1].files_after < 9 and report[1].rows == green.count()
    assert report[2].files_before == report[2].files_after == 1 and len(small & large) == 1
    assert_matches(spark.table(table).where("month = 1").drop("year", "month"), root_small, "SELECT * FROM green_trips")
    compaction.compact_months(spark, table, f"{workdir}/out", size // 2).collect()
    assert files() == large
    spark.sql(f"DROP TABLE {table}")


def test_revenue_is_the_same_for_files_that_come_in_parts_over_several_runs(spark, root_tiny, workdir):
    green = tables.green_trips(spark, root_tiny)
    source, summary = f"{workdir}/in", f"{workdir}/summary"
    assert revenue.read_revenue(spark, summary).count() == 0
    for part in (0, 1, None):
        if part is not None:
            green.where(F.pmod(F.hash("lpep_pickup_datetime", "total_amount"), F.lit(2)) == part).write.mode("append").parquet(source)
        revenue.update_revenue(spark, source, green.schema, summary, f"{workdir}/checkpoint")
    assert_matches(revenue.read_revenue(spark, summary), root_tiny, """
        SELECT CAST(lpep_pickup_datetime AS DATE), PULocationID, count(*), sum(CAST(total_amount AS DECIMAL(18, 2))), count(DISTINCT source_file)
        FROM green_trips GROUP BY ALL""")
