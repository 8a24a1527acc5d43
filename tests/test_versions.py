"""Tables in versions: monthly releases, a keyed store, and months that fail in a folder of CSV files."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from fareway.plans import people_store, releases
from fareway.plans.folder_etl import folder_etl
from fareway.plans.people import base_feed, incoming_feed, run_people_upsert
from fareway.sources import tables, versions
from tests.compare import assert_matches


def test_store_changes_match_reference_sql(spark, root_small):
    assert_matches(people_store.run_people_store_changes(spark, root_small), root_small, people_store.PEOPLE_STORE_CHANGES_SQL)


def test_readers_see_no_version_before_it_is_complete(spark, workdir):
    assert versions.latest(spark, workdir) == 0 and versions.read_version(spark, workdir) is None
    versions.write_parts(spark.range(5).withColumn("part", F.lit(1)), workdir, ["part"])
    assert versions.latest(spark, workdir) == 0 and versions.read_version(spark, workdir) is None
    assert versions.publish(spark, workdir, {}) == 1 == versions.latest(spark, workdir)


def test_a_small_feed_rewrites_only_the_files_of_its_keys(spark, root_small, workdir):
    people = tables.person_feed(spark, root_small)
    base = base_feed(people).withColumn("Occupation", F.lit(None).cast("string"))
    people_store.create_store(base, workdir, "ID", 8)
    before = versions.parts_of(spark, workdir, 1)
    assert sum(rows for _, rows, _ in before.values()) == base.count()
    one = base.orderBy("ID").limit(1).withColumn("City", F.lit("Moved"))
    assert [r.change for r in people_store.apply_feed(one, workdir, "ID").collect()] == ["updated"]
    after = versions.parts_of(spark, workdir, 2)
    assert sum(before[part] != after[part] for part in before) == 1
    assert people_store.apply_feed(one, workdir, "ID").count() == 0 and versions.latest(spark, workdir) == 2
    with pytest.raises(ValueError):
        people_store.apply_feed(one.union(one), workdir, "ID")
    people_store.apply_feed(incoming_feed(people), workdir, "ID")
    people_store.apply_feed(base.join(one, "ID", "left_semi").join(incoming_feed(people), "ID", "left_anti"), workdir, "ID")
    want = run_people_upsert(spark, root_small)
    got = versions.read_version(spark, workdir).select(want.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_a_month_that_fails_stops_no_other_and_leaves_nothing(spark, workdir):
    """Malformed and damaged files, made up for the test."""
    head, row = "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,passenger_count,trip_distance\n", "{},2022-01-01 10:00:00,2022-01-01 10:10:00,1.0,{}\n"
    texts = {1: row.format(1, 2.5), 2: row.format(1, "2.5 miles"), 3: row.format(7, 2.5), 5: row.format(2, 1.5), 6: row.format(2, 1.5)}
    for month, text in texts.items():
        with open(f"{workdir}/green_tripdata_2022-{month:02d}.csv.gz", "wb") as file:
            file.write(b"no gzip" if month == 6 else gzip.compress((head + text).encode()))
    schema = spark.createDataFrame([], "VendorID long, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, passenger_count double, trip_distance double").schema
    run = folder_etl(spark, workdir, schema, f"{workdir}/out", 2022, range(1, 7))
    assert run.status == {1: "written", 2: "invalid", 3: "invalid", 4: "missing", 5: "written", 6: "invalid"}
    assert sorted(r.month for r in run.rows.collect()) == [1, 5] and sorted(os.listdir(f"{workdir}/out/year=2022")) == ["month=1", "month=5"]
