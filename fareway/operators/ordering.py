"""Operators that need one order over the whole table.

A window with no partition key moves every row into a single task. These
operators instead range-partition on the order key, so each task holds one
contiguous slice, freeze the slices with a reliable checkpoint (which also
cuts the lineage, so a lost executor recomputes from the checkpoint), and
combine a per-slice result with the totals of the slices before it. Only
one small row per slice is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.session import checkpoint_root, task_count

_PART = "__slice"
_POS = "__pos"
_OFFSET = "__offset"
_TIE = "__tie"


def _with_tie(df: DataFrame) -> DataFrame:
    """Add a per-row id that breaks ties between rows equal in every order column.

    With it as the last range key, a value shared by a large share of the
    rows (NULL, a busy second, repeated rows) is cut over several slices
    instead of filling one. The id depends only on the input split and the
    row's place in it, so a rerun task assigns every row as before.
    """
    return df.withColumn(_TIE, F.monotonically_increasing_id())


def _slices(df: DataFrame, num_slices: int | None) -> int:
    """Slices to cut the ordered table into: as asked, else :func:`task_count`."""
    return num_slices or task_count(df)


def _slice_offsets(sized: DataFrame, measure: Column) -> DataFrame:
    """For each slice, the sum of ``measure`` over all slices before it."""
    totals = sized.groupBy(_PART).agg(measure.alias("__total"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: the window runs over at most ``num_slices`` rows.
    return totals.select(_PART, F.coalesce(F.sum("__total").over(before), F.lit(0)).alias(_OFFSET))


def row_index(df: DataFrame, order: Sequence[Column], index_col: str = "index",
              num_slices: int | None = None) -> DataFrame:
    """Add a zero-based position in ``order`` over the whole table.

    Indices run 0..n-1, each once; rows equal in every order column take
    their indices in any order. ``order`` holds sort expressions such as
    ``F.col("ts").asc_nulls_first()``.
    """
    checkpoint_root(df.sparkSession)
    keys = [*order, F.col(_TIE)]
    ordered = (_with_tie(df).repartitionByRange(_slices(df, num_slices), *keys)
               .sortWithinPartitions(*keys)
               .withColumn(_PART, F.spark_partition_id())
               # The low 33 bits of monotonically_increasing_id count rows within a partition.
               .withColumn(_POS, F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    frozen = ordered.checkpoint(eager=True)
    offsets = _slice_offsets(frozen, F.count(F.lit(1)))
    return (frozen.join(F.broadcast(offsets), _PART)
            .withColumn(index_col, (F.col(_OFFSET) + F.col(_POS)).cast("long"))
            .select(*df.columns, index_col))


def running_total(df: DataFrame, order: Sequence[Column], order_cols: Sequence[str],
                  value: str, out_col: str, num_slices: int | None = None) -> DataFrame:
    """Add the inclusive running total of ``value`` in ``order``.

    ``order`` holds the sort expressions, ``order_cols`` the plain column
    names used to order rows within a slice. Rows with equal order keys get
    successive totals; give a unique order for a well-defined answer.
    The sum keeps the type of ``value``, so a decimal total stays exact.
    """
    checkpoint_root(df.sparkSession)
    sliced = (_with_tie(df).repartitionByRange(_slices(df, num_slices), *order, F.col(_TIE))
              .withColumn(_PART, F.spark_partition_id()))
    frozen = sliced.checkpoint(eager=True)
    offsets = _slice_offsets(frozen, F.sum(value))
    within = (Window.partitionBy(_PART).orderBy(*order_cols, _TIE)
              .rowsBetween(Window.unboundedPreceding, 0))
    offset = F.col(_OFFSET).cast(df.schema[value].dataType)
    return (frozen.join(F.broadcast(offsets), _PART)
            .withColumn(out_col, offset + F.sum(value).over(within))
            .select(*df.columns, out_col))
