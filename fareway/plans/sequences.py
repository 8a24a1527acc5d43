"""Square-root sequences sized by the data.

The sequence limit defaults to the row count of ``green_trips`` (one
count, the only value read from it), so the generated work grows with the
table; the per-row generator takes each ``person_feed`` row's Age as its
limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.sources import generators, tables

DEFAULT_NTH = 13


def trips_limit(spark: SparkSession, root: str) -> int:
    return tables.green_trips(spark, root).count()


def run_square_root_sequence(spark: SparkSession, root: str) -> DataFrame:
    return generators.square_root_sequence(spark, trips_limit(spark, root))


def run_square_root_running_sum(spark: SparkSession, root: str) -> DataFrame:
    return generators.square_root_running_sum(spark, trips_limit(spark, root))


def run_square_root_nth(spark: SparkSession, root: str) -> DataFrame:
    return generators.square_root_nth(spark, DEFAULT_NTH, trips_limit(spark, root))


def run_square_roots_per_limit(spark: SparkSession, root: str) -> DataFrame:
    return generators.square_roots_per_row(tables.person_feed(spark, root), "Age")


# Reference SQL for DuckDB; the limit is the green_trips row count.
SQUARE_ROOT_SEQUENCE_SQL = """
SELECT n, sqrt(n) AS root FROM range(1, (SELECT count(*) FROM green_trips) + 1) t(n)
"""

SQUARE_ROOT_NTH_SQL = """
SELECT CAST(13 AS BIGINT) AS n, sqrt(13) AS root
WHERE 13 <= (SELECT count(*) FROM green_trips)
"""

SQUARE_ROOTS_PER_LIMIT_SQL = """
SELECT p.Age AS "limit", g.n, sqrt(g.n) AS root
FROM person_feed p, LATERAL (SELECT * FROM range(1, p.Age + 1) r(n)) g
WHERE p.Age >= 1
"""

SQUARE_ROOT_RUNNING_SUM_SQL = """
SELECT n, root, running_sum, printf('%.3f,  %.3f', root, running_sum) AS line
FROM (SELECT n, sqrt(n) AS root,
             sum(sqrt(n)) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS running_sum
      FROM range(1, (SELECT count(*) FROM green_trips) + 1) t(n))
"""
