"""Merging two keyed record sets.

All three policies run as one aggregation: both sides are tagged, unioned
by column name and grouped by the key. Before that, one aggregation over the
keys alone checks them: a NULL key or a key seen twice on one side is an error,
so no partial result is ever returned or written. Every aggregate used here
combines map-side, so a key holding many rows is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SIDE = "__side"
BASE, INCOMING = 0, 1


def append(base: DataFrame, incoming: DataFrame) -> DataFrame:
    """All rows of both sides, aligned by column name; a column missing on one side is NULL."""
    return base.unionByName(incoming, allowMissingColumns=True)


def _grouped(base: DataFrame, incoming: DataFrame, key: str):
    both = append(base.withColumn(_SIDE, F.lit(BASE)), incoming.withColumn(_SIDE, F.lit(INCOMING)))
    fields = [c for c in both.columns if c not in (key, _SIDE)]
    return both, fields


def _check_keys(both: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if a key is NULL or occurs twice on one side; reads only the keys."""
    bad = (both.groupBy(key, _SIDE).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col(key).isNull() | (F.col("n") > 1)).select(key).first())
    if bad:
        raise ValueError(f"merge key {key} is NULL or repeated on one side: {'NULL' if bad[0] is None else bad[0]}")


def _merge(base: DataFrame, incoming: DataFrame, key: str, pick_side: int,
           summed: Sequence[str] = ()) -> DataFrame:
    both, fields = _grouped(base, incoming, key)
    record = F.struct(*[F.col(c) for c in fields])
    pick = F.min_by(record, F.col(_SIDE)) if pick_side == BASE else F.max_by(record, F.col(_SIDE))
    aggs = [pick.alias("__record")]
    aggs += [F.sum(c).alias(f"__sum_{c}") for c in summed]
    _check_keys(both, key)
    grouped = both.groupBy(key).agg(*aggs)
    cols = [F.col(key)]
    for c in fields:
        if c in summed:
            cols.append(F.col(f"__sum_{c}").cast(both.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(f"__record.{c}").alias(c))
    return grouped.select(*cols)


def merge_keep_first(base: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """One row per key: the base row where there is one, else the incoming row."""
    return _merge(base, incoming, key, BASE)


def merge_upsert(base: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """One row per key: the incoming row where there is one, whole; else the base row."""
    return _merge(base, incoming, key, INCOMING)


def merge_accumulate(base: DataFrame, incoming: DataFrame, key: str,
                     measures: Sequence[str]) -> DataFrame:
    """One row per key: other fields from the first-loaded row, ``measures`` summed.

    A matched key keeps the base row's fields (so a field only the incoming
    side has stays NULL) and adds the two measures; a NULL measure adds
    nothing, and two NULLs give NULL.
    """
    return _merge(base, incoming, key, BASE, summed=measures)
