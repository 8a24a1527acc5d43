"""Two keyed person feeds: append, total, three merge policies, and known/new split.

``person_feed`` holds both loads, told apart by ``source``. The first load
(``feed_a``) has no Occupation column; the second (``feed_b``) has one, so
appending them is a schema-evolving union by name. The merges run as one
key-grouped aggregation each (:mod:`fareway.operators.merges`), which also
fails the job on a NULL or repeated key before anything is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.joins import flag_known
from fareway.operators.merges import append, merge_accumulate, merge_keep_first, merge_upsert
from fareway.sources import tables

KEY = "ID"
BASE_COLUMNS = ["ID", "Name", "Age", "City"]
INCOMING_COLUMNS = ["ID", "Name", "Age", "City", "Occupation"]
OUTPUT_COLUMNS = INCOMING_COLUMNS


def base_feed(people: DataFrame) -> DataFrame:
    """The first load: ``feed_a`` rows, without Occupation."""
    return people.where(F.col("source") == "feed_a").select(*BASE_COLUMNS)


def incoming_feed(people: DataFrame) -> DataFrame:
    """The second load: ``feed_b`` rows, with Occupation."""
    return people.where(F.col("source") == "feed_b").select(*INCOMING_COLUMNS)


def _feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    people = tables.person_feed(spark, root)
    return base_feed(people), incoming_feed(people)


def people_append_evolving(base: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every row of both feeds, aligned by name; base rows get NULL Occupation."""
    return append(base, incoming).select(*OUTPUT_COLUMNS)


def people_total_age(base: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row: ``total_age`` over both feeds, NULL ages skipped, 0 when none."""
    return (people_append_evolving(base, incoming)
            .agg(F.coalesce(F.sum("Age"), F.lit(0)).cast("bigint").alias("total_age")))


def run_people_append_evolving(spark: SparkSession, root: str) -> DataFrame:
    return people_append_evolving(*_feeds(spark, root))


def run_people_total_age(spark: SparkSession, root: str) -> DataFrame:
    return people_total_age(*_feeds(spark, root))


def run_people_merge_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return merge_keep_first(*_feeds(spark, root), KEY).select(*OUTPUT_COLUMNS)


def run_people_merge_accumulate(spark: SparkSession, root: str) -> DataFrame:
    return merge_accumulate(*_feeds(spark, root), KEY, ["Age"]).select(*OUTPUT_COLUMNS)


def run_people_upsert(spark: SparkSession, root: str) -> DataFrame:
    return merge_upsert(*_feeds(spark, root), KEY).select(*OUTPUT_COLUMNS)


def run_split_known_new_people(spark: SparkSession, root: str) -> DataFrame:
    base, incoming = _feeds(spark, root)
    return flag_known(incoming, base, KEY, "is_known")


def generate_people(ids: DataFrame, feed: str) -> DataFrame:
    """Person records computed from their IDs alone.

    ``first``: Name ``Person_<ID>``, Age 25 + ID, City ``City_A``, no
    Occupation. ``second``: the same Name, Age 30 + ID, City ``City_B``,
    Occupation ``Job_<ID>``. One row per distinct non-NULL ID.
    """
    if feed not in ("first", "second"):
        raise ValueError(f"feed must be 'first' or 'second', not {feed!r}")
    first = feed == "first"
    distinct = ids.select(F.col(KEY).cast("bigint").alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    id_text = F.col(KEY).cast("string")
    return distinct.select(
        KEY,
        F.concat(F.lit("Person_"), id_text).alias("Name"),
        (F.col(KEY) + F.lit(25 if first else 30)).alias("Age"),
        F.lit("City_A" if first else "City_B").alias("City"),
        (F.lit(None).cast("string") if first else F.concat(F.lit("Job_"), id_text)).alias("Occupation"),
    )


def generated_range(spark: SparkSession, first_id: int, last_id: int, feed: str) -> DataFrame:
    """The generator over a plain ID range, ``first_id`` to ``last_id`` inclusive."""
    return generate_people(spark.range(first_id, last_id + 1).withColumnRenamed("id", KEY), feed)


def run_people_generate(spark: SparkSession, root: str, feed: str = "first") -> DataFrame:
    """Generated records for the IDs of ``feed_a`` (``first``) or ``feed_b`` (``second``)."""
    people = tables.person_feed(spark, root)
    ids = base_feed(people) if feed == "first" else incoming_feed(people)
    return generate_people(ids, feed)


# Reference SQL for DuckDB, over a view named person_feed.
_FEEDS_SQL = """
WITH base AS (SELECT ID, Name, Age, City FROM person_feed WHERE source = 'feed_a'),
     incoming AS (SELECT ID, Name, Age, City, Occupation FROM person_feed WHERE source = 'feed_b')
"""

PEOPLE_APPEND_EVOLVING_SQL = _FEEDS_SQL + """
SELECT ID, Name, Age, City, CAST(NULL AS VARCHAR) AS Occupation FROM base
UNION ALL
SELECT ID, Name, Age, City, Occupation FROM incoming
"""

PEOPLE_TOTAL_AGE_SQL = _FEEDS_SQL + """
SELECT CAST(coalesce(sum(Age), 0) AS BIGINT) AS total_age
FROM (SELECT Age FROM base UNION ALL SELECT Age FROM incoming)
"""

PEOPLE_MERGE_KEEP_FIRST_SQL = _FEEDS_SQL + """
SELECT ID, Name, Age, City, CAST(NULL AS VARCHAR) AS Occupation FROM base
UNION ALL
SELECT i.* FROM incoming i WHERE i.ID NOT IN (SELECT ID FROM base)
"""

PEOPLE_MERGE_ACCUMULATE_SQL = _FEEDS_SQL + """
SELECT b.ID, b.Name,
       CASE WHEN b.Age IS NULL AND i.Age IS NULL THEN NULL
            ELSE coalesce(b.Age, 0) + coalesce(i.Age, 0) END AS Age,
       b.City, CAST(NULL AS VARCHAR) AS Occupation
FROM base b LEFT JOIN incoming i ON b.ID = i.ID
UNION ALL
SELECT i.* FROM incoming i WHERE i.ID NOT IN (SELECT ID FROM base)
"""

PEOPLE_UPSERT_SQL = _FEEDS_SQL + """
SELECT * FROM incoming
UNION ALL
SELECT ID, Name, Age, City, CAST(NULL AS VARCHAR) FROM base b
WHERE b.ID NOT IN (SELECT ID FROM incoming)
"""

SPLIT_KNOWN_NEW_PEOPLE_SQL = _FEEDS_SQL + """
SELECT i.*, coalesce(i.ID IN (SELECT ID FROM base WHERE ID IS NOT NULL), false) AS is_known
FROM incoming i
"""

PEOPLE_GENERATE_FIRST_SQL = """
SELECT ID, 'Person_' || CAST(ID AS VARCHAR) AS Name, ID + 25 AS Age, 'City_A' AS City,
       CAST(NULL AS VARCHAR) AS Occupation
FROM (SELECT DISTINCT ID FROM person_feed WHERE source = 'feed_a' AND ID IS NOT NULL)
"""

PEOPLE_GENERATE_SECOND_SQL = """
SELECT ID, 'Person_' || CAST(ID AS VARCHAR) AS Name, ID + 30 AS Age, 'City_B' AS City,
       'Job_' || CAST(ID AS VARCHAR) AS Occupation
FROM (SELECT DISTINCT ID FROM person_feed WHERE source = 'feed_b' AND ID IS NOT NULL)
"""
