"""What every column of a table holds: missing and distinct values, the most frequent one, and the range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, TimestampNTZType

from fareway.sources import tables
from fareway.sources.files import quote

_NUMBERS = "position int, column_name string, data_type string, rows bigint, nulls bigint, min_number double, max_number double, min_time timestamp_ntz, max_time timestamp_ntz, max_length int"


def _numbers(position: int, field) -> Column:
    """One column's counts and range, as a struct of aggregates."""
    value, kind = F.col(quote(field.name)), field.dataType
    known = F.when(~F.isnan(value), value) if isinstance(kind, (DoubleType, FloatType)) else value
    pair = lambda fits, type_: [(bound(known) if fits else F.lit(None)).cast(type_) for bound in (F.min, F.max)]
    length = F.max(F.length(value)) if isinstance(kind, StringType) else F.lit(None)
    return F.struct(F.lit(position), F.lit(field.name), F.lit(kind.simpleString()), F.count("*"), F.count_if(value.isNull()),
                    *pair(isinstance(kind, NumericType), "double"), *pair(isinstance(kind, TimestampNTZType), "timestamp_ntz"), length.cast("int")).cast(f"struct<{_NUMBERS.replace(' ', ':').replace(',:', ',')}>")


def profile(table: DataFrame) -> DataFrame:
    """One row per column of ``table``, in order.

    One pass takes counts and ranges. Distinct values are counted exactly: each task first counts the
    values it has, so a value that fills a column is one row from each task. NaN equals NaN and -0.0
    equals 0.0; text is compared as it is.
    """
    fields = list(enumerate(table.schema.fields, 1))
    numbers = table.agg(F.array(*[_numbers(i, f) for i, f in fields]).alias("all")).select(F.inline("all"))

    def text(field) -> Column:
        value = F.col(quote(field.name))
        return (value + F.lit(0.0).cast(field.dataType) if isinstance(field.dataType, (DoubleType, FloatType)) else value).cast("string")

    values = table.select(F.explode(F.array(*[F.struct(F.lit(i).alias("position"), text(f).alias("value")) for i, f in fields])).alias("one")).select("one.*")
    counts = (values.where("value is not null").groupBy("position", "value").agg(F.count("*").alias("n"))
              .groupBy("position").agg(F.count("*").alias("distinct_values"), F.max("n").alias("top_rows")))
    return (numbers.join(counts, "position", "left").fillna(0, ["distinct_values", "top_rows"])
            .select("position", "column_name", "data_type", "rows", "nulls", "distinct_values", "top_rows", "min_number", "max_number", "min_time", "max_time", "max_length"))


def run_feed_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile the green, yellow and for-hire feeds."""
    feeds = {"green": tables.green_trips, "yellow": tables.yellow_trips, "fhv": tables.fhv_trips}
    found = [profile(read(spark, root)).select(F.lit(feed).alias("feed"), "*") for feed, read in feeds.items()]
    return found[0].union(found[1]).union(found[2])
