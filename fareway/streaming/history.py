"""The size and time of every batch of a stream, stored as soon as the batch ends."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

_SCHEMA = "rows long, seconds double, ended_at string"
#: Seconds to wait for the last events of a stream that has ended.
PATIENCE = 60


class _Recorder(StreamingQueryListener):
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.running, self.changed = spark, path, set(), threading.Condition()

    def onQueryStarted(self, event) -> None:
        with self.changed:
            self.running.add(event.runId)

    def onQueryProgress(self, event) -> None:
        batch = event.progress
        if "addBatch" in batch.durationMs:  # else only a look for new files
            row = (int(batch.numInputRows), batch.durationMs.get("triggerExecution", 0) / 1000, batch.timestamp)
            self.spark.createDataFrame([row], _SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/query={batch.id}/batch_id={batch.batchId}")

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.running.discard(event.runId)
            self.changed.notify_all()


@contextmanager
def recorded_batches(spark: SparkSession, path: str) -> Iterator[None]:
    """Record the batches of every stream that starts inside the block below ``path``.

    What was recorded stays when a stream fails or its program ends, and a later run of the same
    stream adds to it. A batch that runs again replaces its record.
    """
    recorder = _Recorder(spark, path)
    spark.streams.addListener(recorder)
    try:
        yield
    finally:
        with recorder.changed:
            recorder.changed.wait_for(lambda: not recorder.running, PATIENCE)
        spark.streams.removeListener(recorder)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """(query, batch_id, rows, seconds, ended_at) for every recorded batch."""
    schema = f"{_SCHEMA}, query string, batch_id long"
    try:
        return spark.read.schema(schema).parquet(path).select("query", "batch_id", "rows", "seconds", "ended_at")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).select("query", "batch_id", "rows", "seconds", "ended_at")
