"""Session construction and the shared working folder.

Jobs that cut lineage or stage output need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never replaced. Only a local-mode session
without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fareway", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    context). A local-mode session without one gets a fresh temporary
    folder; any other session without one is an error, since a machine-local
    folder is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="fareway-checkpoint-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fareway/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on a local or any Hadoop filesystem.

    Only an explicit ``file:`` path is checked on the driver's own disk. Any
    other path, one without a scheme included, resolves against the
    session's default filesystem (HDFS on many clusters), so it is probed by
    listing it with the binary-file source, which reads no file contents.
    """
    if path.startswith("file:"):
        return os.path.exists(local_path(path))
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(0).collect()
        return True
    except Exception as exc:  # the reader reports a missing path as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def run_together[T, R](spark: SparkSession, job: Callable[[T], R], items: Iterable[T], at_once: int = 16) -> list[R]:
    """``job`` of every item, in the items' order, with up to ``at_once`` under way.

    For Spark jobs of few tasks each, such as those that read one gzip file, which leave most
    of a cluster idle one after another. If any fails, its error is raised after the others end.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(spark)(job), item) for item in items]]


def task_count(df: DataFrame) -> int:
    """Tasks to spread ``df`` over when it is range-partitioned for a sort or a layout.

    These are the session's shuffle partitions: sorts spill, so a task can take
    many input splits, and a shuffle with one task a split would move too many
    small blocks. Nothing is read or planned to find the number.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
