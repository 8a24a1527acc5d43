"""Database tables over JDBC: replace, append in batches, create once, atomic append, parallel reads.

Writes run on the executors, one connection per partition. Spark commits each
partition on its own, so an all-or-nothing load first writes a staging table in
parallel and then moves the rows with one ``INSERT ... SELECT`` in a single
transaction on one connection, which the database commits or rolls back
as a whole. Loads in batches move each batch so, together with its entry in a
ledger where one is kept. No row passes through the driver. Reads of a large
table take parts with about equal numbers of rows, each read by its own task.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.ordering import row_index

# Session setting that names the database of the registered database jobs.
URL_SETTING = "spark.fareway.jdbc.url"


def default_url(spark: SparkSession, name: str = "fareway") -> str:
    """The database URL from the session, or an in-process database in local mode.

    The in-process database lives in the driver JVM's memory, so it is only
    reachable from a local-mode session; a cluster must name a real one.
    """
    configured = spark.conf.get(URL_SETTING, None)
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        return f"jdbc:derby:memory:{name};create=true"
    raise RuntimeError(f"set {URL_SETTING} to the JDBC URL of the trip database")


def _is_derby(url: str) -> bool:
    return url.startswith("jdbc:derby:")


def read_options(url: str) -> dict[str, str]:
    # Timestamps come back without a zone. Derby stores text as CLOB, which
    # cannot be compared in a pushed-down filter, so filters stay in Spark.
    opts = {"url": url, "preferTimestampNTZ": "true"}
    if _is_derby(url):
        opts["pushDownPredicate"] = "false"
    return opts


def read_table(spark: SparkSession, url: str, table: str) -> DataFrame:
    return spark.read.format("jdbc").options(**read_options(url)).option("dbtable", table).load()


def read_query(spark: SparkSession, url: str, query: str) -> DataFrame:
    """Rows of a SQL query run inside the database, read by one task."""
    return spark.read.format("jdbc").options(**read_options(url)).option("query", query).load()


def read_table_in_ranges(spark: SparkSession, url: str, table: str, column: str,
                         num_partitions: int) -> DataFrame:
    """A whole table read by ``num_partitions`` tasks, each taking one range of ``column``.

    The bounds come from one ``MIN``/``MAX`` query run in the database;
    rows outside them and NULLs still land in the first or last range.
    """
    bounds = read_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").first()
    if bounds is None or bounds[0] is None:
        return read_table(spark, url, table)
    return (spark.read.format("jdbc").options(**read_options(url))
            .option("dbtable", table).option("partitionColumn", column)
            .option("lowerBound", str(bounds[0])).option("upperBound", str(int(bounds[1]) + 1))
            .option("numPartitions", str(num_partitions)).load())


def equal_parts(counts: Sequence[tuple], num_parts: int) -> list[list]:
    """Neighbouring values of (value, rows) gathered into parts with about equal numbers of rows."""
    total, parts, held = sum(n for _, n in counts), [[]], 0
    for value, n in counts:
        # A value goes to the part in which the middle of its rows lies.
        while parts[-1] and held + n / 2 > total * len(parts) / num_parts:
            parts.append([])
        parts[-1].append(value)
        held += n
    return parts


def read_table_in_equal_parts(spark: SparkSession, url: str, table: str, columns: Sequence[str], num_parts: int) -> DataFrame:
    """A whole table read by about ``num_parts`` tasks with similar numbers of rows, however skewed its values are.

    The database counts the rows of each value of the first of ``columns`` (whole numbers, with up to
    some thousand values). A value that holds more rows than a part is cut further by the next column.
    """
    def cut(columns: Sequence[str], where: str, parts: int) -> list[str]:
        column, found = f'"{columns[0]}"', []
        counts = read_query(spark, url, f"SELECT {column} AS v, COUNT(*) AS n FROM {table} WHERE {where} GROUP BY {column}").collect()
        rows = sorted(((r[0], r[1]) for r in counts if r[0] is not None), key=lambda x: x[0])
        most = max(1.0, sum(r[1] for r in counts) / parts)
        if any(r[0] is None for r in counts):
            found.append(f"{where} AND {column} IS NULL")
        run: list[tuple] = []
        for value, n in [*rows, (None, 0)]:
            large = value is None or n > 1.5 * most and len(columns) > 1
            if large and run:
                found += [f"{where} AND {column} BETWEEN {part[0]} AND {part[-1]}" for part in equal_parts(run, max(1, round(sum(x[1] for x in run) / most)))]
                run = []
            if large and value is not None:
                found += cut(columns[1:], f"{where} AND {column} = {value}", round(n / most))
            elif value is not None:
                run.append((value, n))
        return found

    predicates = cut(columns, "1 = 1", num_parts)
    if not predicates:
        return read_table(spark, url, table)
    return spark.read.jdbc(url, table, predicates=predicates, properties={k: v for k, v in read_options(url).items() if k != "url"})


def replace_with_empty(df: DataFrame, url: str, table: str) -> None:
    """Drop and recreate ``table`` with the frame's schema and no rows."""
    df.limit(0).write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite").save()


def append(df: DataFrame, url: str, table: str, batch_size: int = 200_000) -> None:
    """Append every row, each task committing JDBC batches of ``batch_size`` rows."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode("append").save())


def replace(df: DataFrame, url: str, table: str, batch_size: int = 200_000) -> None:
    """Replace ``table`` (a schema-qualified name is fine) with the rows of ``df``."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode("overwrite").save())


def create_once(df: DataFrame, url: str, table: str) -> None:
    """Create ``table`` and load it; fails, writing nothing, if the table exists."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).mode("errorifexists").save()


@contextmanager
def transaction(spark: SparkSession, url: str) -> Iterator[Callable[[str], int]]:
    """A function that runs statements and returns the rows each changed; all are committed at the end, or none."""
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.setAutoCommit(False)
        statement = conn.createStatement()
        try:
            yield statement.executeUpdate
            conn.commit()
        except BaseException:
            conn.rollback()
            raise
        finally:
            statement.close()
    finally:
        conn.close()


def _execute(spark: SparkSession, url: str, statements: list[str]) -> None:
    """Run statements in one transaction; roll back on any error."""
    with transaction(spark, url) as run:
        for sql in statements:
            run(sql)


# --- loads in batches ----------------------------------------------------------

@dataclass
class BatchLoad:
    """One batch of a load: its number from 1, its rows, and the seconds it took alone."""

    batch_id: int
    rows: int
    seconds: float


_BATCH = "__BATCH"


def numbered_batches(df: DataFrame, batch_size: int) -> DataFrame:
    """Deal the rows of ``df`` into batches of exactly ``batch_size`` rows, the last one smaller.

    The order follows from the rows' values alone, so a repeated run makes the same batches.
    """
    order = [F.xxhash64(*df.columns), *[F.col(c) for c in df.columns]]
    return row_index(df, order, "__row").withColumn(_BATCH, (F.floor(F.col("__row") / batch_size) + 1).cast("int")).drop("__row")


def _move_batches(numbered: DataFrame, url: str, table: str, numbers: Sequence[int],
                  entry: Callable[[BatchLoad], str] | None = None) -> Iterator[BatchLoad]:
    """Stage the rows in parallel, then move each batch into ``table`` in a transaction of its own.

    ``entry`` gives a statement that records the batch in the same transaction.
    """
    spark, (schema, _, name) = numbered.sparkSession, table.rpartition(".")
    staging, index = (f"{schema + '.' if schema else ''}{kind}_{uuid.uuid4().hex[:12].upper()}" for kind in ("STAGE", "STAGED"))
    columns = ", ".join(f'"{c}"' for c in numbered.columns if c != _BATCH)
    replace(numbered, url, staging)
    try:
        _execute(spark, url, [f'CREATE INDEX {index.rpartition(".")[2]} ON {staging} ("{_BATCH}")'])
        for number in numbers:
            with transaction(spark, url) as run:
                started = time.monotonic()
                rows = run(f'INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} WHERE "{_BATCH}" = {number}')
                batch = BatchLoad(number, rows, time.monotonic() - started)
                if entry:
                    run(entry(batch))
            yield batch
    finally:
        _execute(spark, url, [f"DROP TABLE {staging}"])


def load_in_batches(df: DataFrame, url: str, table: str, batch_size: int = 200_000) -> list[BatchLoad]:
    """Replace ``table`` with an empty one of ``df``'s schema, then append ``df`` batch by batch."""
    replace_with_empty(df, url, table)
    return list(_move_batches(numbered_batches(df, batch_size), url, table, range(1, -(-df.count() // batch_size) + 1)))


def read_ledger(spark: SparkSession, url: str, ledger: str) -> DataFrame:
    """(source_file, batch, rows, seconds) for every committed batch."""
    return read_table(spark, url, ledger).select("source_file", "batch", "rows", "seconds")


def load_files_once(df: DataFrame, url: str, table: str, ledger: str, batch_size: int = 200_000,
                    file_column: str = "source_file") -> list[BatchLoad]:
    """Append every file's rows to ``table`` in batches, each batch once over all runs; returns this run's.

    A batch and its row in the table ``ledger`` are committed together. So a run after a stop
    goes on with the first batch that was not committed, and a run with nothing left to load
    changes nothing. ``df`` holds the rows of all files, named by ``file_column``, whose rows
    must not change between runs, nor may ``batch_size`` while a file is part loaded. Missing
    tables are created. The ledger's key lets no second run add the same batch at the same time.
    """
    spark = df.sparkSession
    if not table_exists(spark, url, table):
        replace_with_empty(df, url, table)
    if not table_exists(spark, url, ledger):
        _execute(spark, url, [f'CREATE TABLE {ledger} ("source_file" VARCHAR(255) NOT NULL, "batch" INTEGER NOT NULL, '
                              '"rows" BIGINT NOT NULL, "seconds" DOUBLE PRECISION NOT NULL, PRIMARY KEY ("source_file", "batch"))'])
    done: dict[str, int] = {}
    loaded: dict[str, int] = {}
    for entry in read_ledger(spark, url, ledger).groupBy("source_file").agg(F.max("batch").alias("batch"), F.sum("rows").alias("rows")).collect():
        done[entry["source_file"]], loaded[entry["source_file"]] = entry["batch"], entry["rows"]
    batches = []
    # One row a file.
    for name, rows in sorted(df.where(F.col(file_column).isNotNull()).groupBy(file_column).count().collect()):
        if loaded.get(name, 0) == rows:
            continue
        first = done.get(name, 0) + 1
        if loaded.get(name, 0) != (first - 1) * batch_size:
            raise ValueError(f"{name} was loaded with other rows or another batch size")
        numbered = numbered_batches(df.where(F.col(file_column) == name), batch_size).where(F.col(_BATCH) >= first)
        key = "'" + name.replace("'", "''") + "'"
        record = lambda b, key=key: f"INSERT INTO {ledger} VALUES ({key}, {b.batch_id}, {b.rows}, {b.seconds!r})"
        batches += _move_batches(numbered, url, table, range(first, -(-rows // batch_size) + 1), record)
    return batches


def table_exists(spark: SparkSession, url: str, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        schema, _, name = table.rpartition(".")
        meta = conn.getMetaData()
        found = meta.getTables(None, schema.upper() or None, name.upper(), None)
        return bool(found.next())
    finally:
        conn.close()


def atomic_append(df: DataFrame, url: str, table: str, replace_rows: bool = False,
                  batch_size: int = 200_000) -> None:
    """Append (or with ``replace_rows`` replace) all rows of ``df`` as one transaction.

    The rows are first written in parallel to a fresh staging table; one
    transaction then moves them into ``table`` (deleting its rows first
    when replacing) and the staging table is dropped. If anything fails,
    ``table`` keeps exactly the rows it had.
    """
    spark = df.sparkSession
    if not table_exists(spark, url, table):
        df.limit(0).write.format("jdbc").option("url", url).option("dbtable", table).mode("append").save()
    schema, _, _ = table.rpartition(".")
    staging = f"{schema + '.' if schema else ''}STAGE_{uuid.uuid4().hex[:12].upper()}"
    replace(df, url, staging, batch_size)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    moves = ([f"DELETE FROM {table}"] if replace_rows else []) + [
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"]
    try:
        _execute(spark, url, moves)
    finally:
        _execute(spark, url, [f"DROP TABLE {staging}"])
