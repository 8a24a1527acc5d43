"""Table functions that run a caller's own generator over each group of a table's rows, in order.

The generator receives one row after another and gives back the rows it has finished, so a
group of any length needs no more memory than the generator itself keeps:

    def gaps():
        before, row = None, (yield)
        while row is not None:
            done = [(row["zone"], row["at"] - before)] if before is not None else []
            before = row["at"]
            row = yield done

``row`` is None after the last row of a group; what is yielded then ends the group.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

Steps = Callable[..., Generator[Iterable[tuple] | None, Row | None, None]]


def register(spark: SparkSession, name: str, steps: Steps, columns: str, needed: Iterable[str] = ()) -> None:
    """Offer ``steps`` to SQL as ``name(TABLE(trips) PARTITION BY zone ORDER BY at)``.

    ``columns`` names the columns of the rows it yields, with their types. A table without one of the columns ``needed`` is
    refused before anything runs. Constants before the table go to ``steps``.
    """
    result, wanted = StructType.fromDDL(columns), tuple(needed)

    @udtf
    class OverGroups:
        @staticmethod
        def analyze(*given: AnalyzeArgument) -> AnalyzeResult:
            if not given or not given[-1].isTable:
                raise ValueError(f"the last argument of {name} must be a table")
            if missing := sorted(set(wanted) - set(given[-1].dataType.names)):
                raise ValueError(f"{name} needs the columns {missing}")
            return AnalyzeResult(schema=result)

        def __init__(self):
            self.running = None

        def eval(self, *given):
            *constants, row = given
            if self.running is None:
                self.running = steps(*constants)
                next(self.running)
            yield from self.running.send(row) or ()

        def terminate(self):
            if self.running is not None:
                try:
                    yield from self.running.send(None) or ()
                except StopIteration:
                    pass

    spark.udtf.register(name, OverGroups)
