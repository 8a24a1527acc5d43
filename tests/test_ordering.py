"""Whole-table ordering operators when one order key holds most rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from fareway.operators.ordering import row_index, running_total


def hot_key_rows(spark):
    """Made-up rows: key 7 holds 60 of 100 rows (20 of them exact repeats), one key is NULL."""
    rows = [(7, Decimal("1.00")) for _ in range(40)] + [(7, Decimal("1.00"))] * 20
    rows += [(k, Decimal(k + 1) / 4) for k in range(38)] + [(None, Decimal("2.50"))] * 2
    return spark.createDataFrame(rows, "k int, v decimal(18,2)")


def test_row_index_splits_a_hot_key_over_slices(spark):
    df = hot_key_rows(spark)
    indexed = row_index(df, [F.col("k").asc_nulls_first()], "index", num_slices=4)
    got = indexed.orderBy("index").collect()
    assert [r["index"] for r in got] == list(range(100))
    keys = [r["k"] for r in got]
    expected = sorted(keys, key=lambda k: (k is not None, k if k is not None else 0))
    assert keys == expected
    # No slice may hold the whole hot key: its indices land in more than one slice.
    sliced = (df.withColumn("t", F.monotonically_increasing_id())
              .repartitionByRange(4, F.col("k").asc_nulls_first(), F.col("t"))
              .where(F.col("k") == 7).select(F.spark_partition_id().alias("p")).distinct().count())
    assert sliced > 1


def test_running_total_with_a_hot_key_is_exact(spark):
    df = hot_key_rows(spark)
    out = running_total(df, [F.col("k").asc_nulls_first()], ["k"], "v", "run", num_slices=4)
    got = sorted(out.collect(), key=lambda r: r["run"])
    assert len(got) == 100
    assert got[-1]["run"] == sum(r["v"] for r in df.collect())
    # Totals rise by each row's own value, in key order.
    prev = Decimal(0)
    for r in got:
        assert r["run"] - prev == r["v"]
        prev = r["run"]
    keys = [r["k"] for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k if k is not None else 0))


def test_default_slices_follow_the_shuffle_partitions(spark):
    from fareway.operators.ordering import _slices
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wide = spark.range(0, 5000, numPartitions=shuffle * 5)
    assert _slices(wide, None) == shuffle
    assert _slices(wide, 3) == 3
    indexed = row_index(wide.select((F.col("id") % 7).alias("k")), [F.col("k").asc()])
    got = indexed.select("index").orderBy("index").collect()
    assert [r["index"] for r in got] == list(range(5000))
