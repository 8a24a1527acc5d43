"""A large keyed table that small feeds change, rewriting only the files that hold a changed key.

Rows lie in parts by a hash of the key, one file each, and the table is kept in versions.
A feed is compared with the parts that its keys fall into, and the parts with a change
are written anew. Every change is listed, for systems that follow the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.merges import merge_upsert
from fareway.plans.people import KEY, OUTPUT_COLUMNS, base_feed, incoming_feed
from fareway.session import scratch_path
from fareway.sources import tables, versions

_PART = "part"


def _check_keys(rows: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if a key is NULL or repeated."""
    bad = rows.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).select(key).first()
    if bad:
        raise ValueError(f"{key} is NULL or repeated: {'NULL' if bad[0] is None else bad[0]}")


def _part(key: str, parts: int):
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _write(rows: DataFrame, root: str, names: list[int] | range) -> None:
    """Publish ``rows`` as the parts of these numbers, one file for each."""
    load = versions.write_parts(rows.repartition(_PART), root, [_PART], "snappy")
    spark = rows.sparkSession
    counts = dict(spark.read.schema(f"{_PART} int").parquet(f"{root}/data/{load}").groupBy(_PART).count().collect())
    versions.publish(spark, root, {f"{_PART}={i}": (f"{load}/{_PART}={i}" if i in counts else None, counts.get(i, 0)) for i in names})


def create_store(rows: DataFrame, root: str, key: str, parts: int) -> None:
    """Store ``rows`` as the first version in ``root``; a NULL or repeated key is an error.

    Choose ``parts`` so that one holds about 128 MB; their number stays.
    """
    _check_keys(rows, key)
    _write(rows.withColumn(_PART, _part(key, parts)), root, range(parts))


def apply_feed(feed: DataFrame, root: str, key: str) -> DataFrame:
    """Insert and update the feed's records, whole, and return the changes.

    A change has the key, ``change`` (``inserted`` or ``updated``), the feed's values, and the stored ones
    before it as ``old_...``. A record equal to the stored one is no change, so a repeated feed changes
    nothing. The feed has the columns of the store. If it has a NULL or repeated key, the run fails and
    the store stays as it is.
    """
    spark = feed.sparkSession
    _check_keys(feed, key)
    version = versions.latest(spark, root)
    known = versions.parts_of(spark, root, version)
    placed = feed.withColumn(_PART, _part(key, len(known)))
    touched = [f"{_PART}={r[0]}" for r in placed.select(_PART).distinct().collect()]
    fields = [c for c in feed.columns if c != key]
    stored = versions.read_version(spark, root, version, touched)
    stored = placed.limit(0) if stored is None else stored.select(placed.columns)
    old = stored.select(F.col(key).alias("__key"), *[F.col(c).alias(f"old_{c}") for c in fields])
    same = F.lit(True)
    for c in fields:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    path = f"{root}/changes/since={version}-{scratch_path(spark, 'c')[-12:]}"
    (placed.join(old, F.col(key) == F.col("__key"), "left").where(F.col("__key").isNull() | ~same)
     .select(key, F.when(F.col("__key").isNull(), "inserted").otherwise("updated").alias("change"), *fields, *[f"old_{c}" for c in fields], _PART)
     .write.parquet(path))
    changes = spark.read.parquet(path)
    changed = sorted(r[0] for r in changes.select(_PART).distinct().collect())
    if changed:
        merged = merge_upsert(stored.where(F.col(_PART).isin(changed)), changes.select(placed.columns), key)
        _write(merged, root, changed)
    return changes.drop(_PART)


def run_people_store_changes(spark: SparkSession, root: str) -> DataFrame:
    """Store the first person feed, apply the second, and return what it changed."""
    people, store = tables.person_feed(spark, root), scratch_path(spark, "people-store")
    create_store(base_feed(people).withColumn("Occupation", F.lit(None).cast("string")), store, KEY, 16)
    return apply_feed(incoming_feed(people), store, KEY).select("ID", "change", *OUTPUT_COLUMNS[1:], *[f"old_{c}" for c in OUTPUT_COLUMNS[1:]])


PEOPLE_STORE_CHANGES_SQL = """
WITH b AS (SELECT ID, Name, Age, City FROM person_feed WHERE source = 'feed_a'), i AS (SELECT * FROM person_feed WHERE source = 'feed_b')
SELECT i.ID, CASE WHEN b.ID IS NULL THEN 'inserted' ELSE 'updated' END AS change, i.Name, i.Age, i.City, i.Occupation,
       b.Name AS old_Name, b.Age AS old_Age, b.City AS old_City, CAST(NULL AS VARCHAR) AS old_Occupation
FROM i LEFT JOIN b ON i.ID = b.ID
WHERE b.ID IS NULL OR (i.Name, i.Age, i.City, i.Occupation) IS DISTINCT FROM (b.Name, b.Age, b.City, NULL)
"""
