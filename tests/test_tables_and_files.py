"""File sinks, typed text, catalog tables and layouts: round trips, plans and failure modes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from fareway.plans import exports as e
from fareway.plans import layouts as lay
from fareway.sources import catalog, files, tables
from tests.compare import assert_matches, bag_difference

CASES = [
    (e.run_trips_to_parquet, e.GREEN_AS_WRITTEN_SQL),
    (e.run_trips_to_csv, e.GREEN_AS_WRITTEN_SQL),
    (e.run_fhv_typed_with_quarantine, e.FHV_TYPED_WITH_QUARANTINE_SQL),
    (lay.run_external_trip_table, lay.GREEN_SQL),
    (lay.run_managed_trip_table, lay.GREEN_SQL),
    (lay.run_optimized_trip_table, lay.OPTIMIZED_TRIP_TABLE_SQL),
    (lay.run_trips_partitioned_by_location, lay.GREEN_SQL),
    (lay.run_pickup_location_counts, lay.PICKUP_LOCATION_COUNTS_SQL),
    (lay.run_pickup_locations_in_range, lay.PICKUP_LOCATIONS_IN_RANGE_SQL),
    (lay.run_pickup_locations_in_range_plain, lay.PICKUP_LOCATIONS_IN_RANGE_SQL),
    (lay.run_trip_table_columns, lay.TRIP_TABLE_COLUMNS_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root_small, func, sql):
    assert_matches(func(spark, root_small), root_small, sql)


@pytest.mark.parametrize("func,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_reference_sql_on_odd_rows(spark, root_odd, func, sql):
    assert_matches(func(spark, root_odd), root_odd, sql)


def test_parquet_error_mode_leaves_existing_path(spark, root_tiny, workdir):
    trips = tables.green_trips(spark, root_tiny)
    path = f"{workdir}/out"
    e.trips_to_parquet(trips, path, "gzip")
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        e.trips_to_parquet(trips, path)
    assert sorted(os.listdir(path)) == before
    assert e.trips_to_parquet(trips, path, mode="overwrite").count() == trips.count()
    assert any(".gz." in f for f in before)


def test_csv_has_header_and_no_index(spark, root_tiny, workdir):
    trips = tables.green_trips(spark, root_tiny)
    e.trips_to_csv(trips, f"{workdir}/csv")
    part = next(f for f in sorted(os.listdir(f"{workdir}/csv")) if f.endswith(".csv"))
    with open(f"{workdir}/csv/{part}") as fh:
        assert fh.readline().strip() == ",".join(trips.columns)


def test_microseconds_survive_csv(spark, workdir):
    df = spark.createDataFrame([("2022-01-01 10:00:00.123456",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    back = e.trips_to_csv(df, f"{workdir}/us")
    assert back.collect() == df.collect()


def test_preview_reads_first_rows(spark, root_small):
    got = e.run_preview_trip_rows(spark, root_small, 7)
    assert got.count() == 7
    assert got.schema == tables.yellow_trips(spark, root_small).schema


def test_quarantine_accounts_for_every_row(spark, root_odd, workdir):
    text = tables.fhv_trips(spark, root_odd)
    accepted, rejected = e.fhv_typed(text, f"{workdir}/q")
    assert accepted.count() + rejected == text.count()
    assert bag_difference(spark.read.parquet(f"{workdir}/q").toArrow(),
                          e.files.convert_or_quarantine(text, e.FHV_TYPES).rejected.toArrow()) == (0, 0)


def test_converters_on_made_up_text(spark):
    # Made-up text values covering each conversion outcome.
    rows = [("12", "2022-01-01 00:00:00"), ("", ""), (None, None), ("x1", "01/02/2022 10:00"),
            ("99999999999", "0000-00-00 00:00:00"), (" 7", "2022-01-01 00:00:00 ")]
    df = spark.createDataFrame(rows, "n string, t string")
    typed = files.convert_or_quarantine(df, {"n": "int", "t": "timestamp_ntz"})
    assert typed.accepted.count() == 3 and typed.rejected.count() == 3


def test_external_table_drop_keeps_files(spark, root_tiny, workdir):
    path = f"{workdir}/ext"
    tables.green_trips(spark, root_tiny).write.parquet(path)
    catalog.create_external_table(spark, "ext_probe", path)
    assert catalog.create_external_table(spark, "ext_probe", path).count() > 0
    spark.sql("DROP TABLE ext_probe")
    assert spark.read.parquet(path).count() > 0


def test_layouts_are_sorted_within_files(spark, root_small):
    by_zone = lay.run_trips_partitioned_by_location(spark, root_small)
    per_file = by_zone.select(F.input_file_name().alias("f"), "PULocationID", lay.PICKUP)
    rows = per_file.collect()
    seen: dict[str, list] = {}
    for r in rows:
        seen.setdefault(r.f, []).append(r[lay.PICKUP])
    assert all(v == sorted(v) for v in seen.values())
    assert all(f"PULocationID={r.PULocationID}" in r.f for r in rows)


def test_partitioned_range_query_prunes(spark, root_small):
    by_date = lay.date_partitioned(spark, tables.green_trips(spark, root_small))
    plan = lay.in_range_partitioned(by_date, "2022-06-01", "2022-06-30")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    rows = {r.layout: r for r in lay.run_scan_footprint_by_layout(spark, root_small).collect()}
    assert rows["plain"].matching_rows == rows["partitioned"].matching_rows > 0
    assert rows["partitioned"].bytes > 0 and rows["plain"].files >= 1


def test_plain_scan_pushes_the_range(spark, root_small):
    plan = lay.in_range_plain(tables.green_trips(spark, root_small), "2022-06-01", "2022-06-30") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_schema_metadata(spark, root_small):
    trips = tables.green_trips(spark, root_small)
    ddl = lay.run_trip_schema_ddl(spark, root_small).first().ddl
    cols = ddl[ddl.index("(") + 1:-1]
    assert _parse_datatype_string(cols) == trips.schema
    described = lay.run_trip_schema_describe(spark, root_small).collect()
    assert [r.column_name for r in described] == trips.columns
    found = lay.run_trip_table_columns(spark, root_small).collect()
    assert [(r.column_name, r.data_type, r.position) for r in found] == [("PULocationID", "bigint", 6)]
    assert catalog.table_columns(spark, "green_trips", "pulocationid").count() == 1
    assert catalog.table_columns(spark, "green_trips", "nope").count() == 0


def test_user_tables_leave_out_system_namespaces(spark, root_small):
    listed = lay.run_list_user_tables(spark, root_small).collect()
    assert any(r.table_name == "green_trips_external" for r in listed)
    assert all((r.namespace or "") not in catalog.SYSTEM_NAMESPACES for r in listed)


def test_path_exists_with_and_without_a_scheme(spark, root_tiny, workdir):
    from fareway.session import path_exists
    folder = os.path.join(workdir, "written")
    spark.range(3).write.parquet(folder)
    one_file = next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    assert path_exists(spark, folder)
    assert path_exists(spark, one_file)
    assert path_exists(spark, "file:" + folder)
    assert path_exists(spark, tables.table_path(root_tiny, tables.GREEN))
    assert not path_exists(spark, os.path.join(workdir, "absent"))
    assert not path_exists(spark, "file:" + os.path.join(workdir, "absent"))
