"""Loads that stop and go on, parallel reads of skewed tables, and audits of what was loaded."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from fareway.sources import jdbc, tables


def test_a_stopped_load_goes_on_without_loss_or_repeats(spark, root_tiny, monkeypatch):
    url, name = jdbc.default_url(spark, "resumed"), uuid.uuid4().hex[:8].upper()
    trips = tables.green_trips(spark, root_tiny)
    trips = trips.union(trips.limit(7))  # repeated rows
    load = lambda: jdbc.load_files_once(trips, url, f"APP.T_{name}", f"APP.L_{name}", batch_size=50)
    moved, ledger_entry = [], jdbc.BatchLoad

    def stop_at_fifth(*values):
        moved.append(values)
        if len(moved) == 5:
            raise KeyboardInterrupt  # after the rows were inserted, before they are committed
        return ledger_entry(*values)

    monkeypatch.setattr(jdbc, "BatchLoad", stop_at_fifth)
    with pytest.raises(KeyboardInterrupt):
        load()
    monkeypatch.undo()
    ledger, loaded = jdbc.read_ledger(spark, url, f"APP.L_{name}"), jdbc.read_table(spark, url, f"APP.T_{name}")
    assert ledger.count() == 4 and ledger.agg(F.sum("rows")).first()[0] == loaded.count()
    assert len(load()) == ledger.count() - 4 and load() == []
    assert loaded.exceptAll(trips).count() == trips.exceptAll(loaded).count() == 0
    sizes = {}
    for r in ledger.orderBy("source_file", "batch").collect():
        sizes.setdefault(r.source_file, []).append((r.batch, r.rows))
    for file, count in trips.groupBy("source_file").count().collect():
        assert [b for b, _ in sizes[file]] == list(range(1, len(sizes[file]) + 1))
        assert all(n == 50 for _, n in sizes[file][:-1]) and sum(n for _, n in sizes[file]) == count
    with pytest.raises(ValueError, match="other rows"):
        jdbc.load_files_once(trips.union(trips.limit(1)), url, f"APP.T_{name}", f"APP.L_{name}", batch_size=49)


def test_parts_of_a_skewed_table_have_similar_sizes(spark):
    """Two thirds of all rows have one value, and some have none."""
    url = jdbc.default_url(spark, "skewed")
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 7).when(F.col("id") < 90, None).otherwise(F.col("id") % 100).cast("long").alias("zone"), (F.col("id") % 40).alias("other"))
    jdbc.replace(rows, url, "APP.SKEWED")
    read = jdbc.read_table_in_equal_parts(spark, url, "APP.SKEWED", ["zone", "other"], 10)
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert 8 <= len(sizes) <= 13 and max(sizes) < 450
    assert read.exceptAll(rows).count() == rows.exceptAll(read).count() == 0
    jdbc.replace_with_empty(rows, url, "APP.SKEWED")
    assert jdbc.read_table_in_equal_parts(spark, url, "APP.SKEWED", ["zone"], 10).count() == 0
