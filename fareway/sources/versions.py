"""Tables kept as numbered versions, of which readers always see one complete one.

A table's folder holds ``data``, where each change writes new files and none is ever
altered, and ``versions``, with one small list per version: the parts that make up the
table then, and the data folder of each. A version exists from the moment its list does,
which is a single file put in place as a whole. So a reader sees the old or the new
version, a run that stops part way leaves the old one, parts that did not change keep
their files, and every earlier version can still be read. Publish one version at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.session import path_exists

#: ``part`` is a folder such as ``year=2022/month=3``; ``folder`` lies below ``data`` and is null for a part without rows.
_LISTED = "part string, folder string, rows long, since int"


def history(spark: SparkSession, root: str) -> DataFrame:
    """(version, part, folder, rows, since) for every part of every version; ``since`` is the version that brought it."""
    if not path_exists(spark, f"{root}/versions"):
        return spark.createDataFrame([], f"version int, {_LISTED}")
    return spark.read.schema(f"{_LISTED}, version int").parquet(f"{root}/versions").select("version", "part", "folder", "rows", "since").where("part is not null")


def latest(spark: SparkSession, root: str) -> int:
    """The number of the newest version; 0 if there is none."""
    if not path_exists(spark, f"{root}/versions"):
        return 0
    return spark.read.schema(f"{_LISTED}, version int").parquet(f"{root}/versions").agg(F.max("version")).first()[0] or 0


def parts_of(spark: SparkSession, root: str, version: int) -> dict[str, tuple]:
    """(folder, rows, since) of each part of a version."""
    return {r.part: (r.folder, r.rows, r.since) for r in history(spark, root).where(F.col("version") == version).collect()}


def read_version(spark: SparkSession, root: str, version: int | None = None, parts: Iterable[str] | None = None) -> DataFrame | None:
    """The rows of a version, by default the newest, or only of some parts; None if these hold no rows."""
    listed = parts_of(spark, root, latest(spark, root) if version is None else version)
    wanted = listed if parts is None else listed.keys() & set(parts)
    paths = [f"{root}/data/{listed[part][0]}" for part in sorted(wanted) if listed[part][0]]
    return spark.read.option("basePath", f"{root}/data").parquet(*paths).drop("load") if paths else None


def write_parts(rows: DataFrame, root: str, by: Sequence[str], compression: str = "gzip") -> str:
    """Write ``rows`` as new parts named by the columns ``by``, which no reader sees yet; returns their folder."""
    load = f"load={uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*by).parquet(f"{root}/data/{load}", compression=compression)
    return load


def publish(spark: SparkSession, root: str, changed: dict[str, tuple[str | None, int]]) -> int:
    """Make the next version: the newest one with the parts ``changed`` (folder, rows) in place of its own."""
    before = latest(spark, root)
    version = before + 1
    listed = parts_of(spark, root, before) | {part: (folder, rows, version) for part, (folder, rows) in changed.items()}
    # A version without parts is one row without a name.
    rows = [(part, *known) for part, known in sorted(listed.items())] or [(None, None, None, version)]
    spark.createDataFrame(rows, _LISTED).coalesce(1).write.parquet(f"{root}/versions/version={version}")
    return version
