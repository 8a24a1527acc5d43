"""Generators over groups, open data, and records of streamed batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareway.plans import demand_periods, open_data
from fareway.sources import partition_functions, tables
from fareway.streaming.history import read_batches, recorded_batches
from fareway.streaming.ingest import file_stream
from tests.compare import assert_matches


@pytest.mark.parametrize("func,sql", [(demand_periods.run_zone_demand_periods, demand_periods.ZONE_DEMAND_PERIODS_SQL), (open_data.run_open_trip_release, open_data.OPEN_TRIP_RELEASE_SQL)])
def test_matches_reference_sql(spark, root_small, func, sql):
    assert_matches(func(spark, root_small), root_small, sql)


def test_released_and_withheld_trips_are_all(spark, root_tiny, workdir):
    trips = tables.green_trips(spark, root_tiny)
    found = open_data.release_trips(trips, tables.taxi_zones(spark, root_tiny), workdir)
    total, least = found.groups.agg(F.sum("trips"), F.min("trips")).first()
    assert total + found.withheld == trips.distinct().count() and least >= 5


def test_any_generator_runs_over_groups_in_order(spark):
    def climbs(step):
        before, row = None, (yield)
        while row is not None:
            done = [(row["name"], row["x"])] if before is not None and row["x"] - before >= step else []
            before = row["x"]
            row = yield done

    partition_functions.register(spark, "climbs", climbs, "name string, x bigint", ["name", "x"])
    rows = spark.createDataFrame([("a", 5), ("a", 1), ("a", 2), ("b", 9), ("b", 1), (None, 1)], "name string, x long")
    found = spark.sql("SELECT * FROM climbs(3, TABLE(SELECT * FROM {rows}) PARTITION BY name ORDER BY x)", rows=rows).collect()
    assert sorted(map(tuple, found)) == [("a", 5), ("b", 9)]
    with pytest.raises(Exception, match="needs the columns"):
        spark.sql("SELECT * FROM climbs(3, TABLE(SELECT x FROM {rows}) PARTITION BY x)", rows=rows)


def test_batches_stay_recorded_when_a_stream_fails(spark, workdir):
    assert read_batches(spark, f"{workdir}/batches").count() == 0
    for day in range(3):
        spark.range(10 * (day + 1)).coalesce(1).write.mode("append").parquet(f"{workdir}/in")

    def write(batch, number):
        if number == 2 and fails:
            raise RuntimeError("made up for the test")
        batch.write.mode("overwrite").parquet(f"{workdir}/out/{number}")

    for fails in (True, False):
        stream = file_stream(spark, f"{workdir}/in", spark.range(1).schema, "parquet", 1)
        with recorded_batches(spark, f"{workdir}/batches"):
            query = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{workdir}/c").trigger(availableNow=True).start()
            if fails:
                with pytest.raises(Exception, match="made up"):
                    query.awaitTermination()
            else:
                query.awaitTermination()
        found = {r.batch_id: r.rows for r in read_batches(spark, f"{workdir}/batches").collect()}
        assert len(found) == (2 if fails else 3)
    assert sum(found.values()) == 60
