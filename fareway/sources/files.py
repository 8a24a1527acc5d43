"""File sources and sinks: Parquet, CSV, monthly files, typed text with quarantine.

Readers declare or infer schemas through Spark's own readers; writers use
Spark's committers, so a failed write leaves no partial output behind.
Typed conversion of text is done with built-in expressions (a regular
expression guards each cast), so every row is converted JVM-side and a
bad value never stops the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareway.functions.timestamps import parse_exact_timestamp

# Microsecond text for zone-less timestamps; Spark's CSV default stops at milliseconds.
NTZ_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
NTZ_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DIGITS_PATTERN = r"^[0-9]+\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+(?=[eE]))([eE][+-]?[0-9]+)?\z"
# Spark's CSV writer trims spaces around values unless told not to; text is kept exactly.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# --- Parquet -----------------------------------------------------------------

def write_parquet(df: DataFrame, path: str, codec: str | None = None, mode: str = "error") -> None:
    """Write Parquet with ``codec`` (Spark's default when None).

    ``mode="error"`` fails, touching nothing, when the path exists;
    ``"overwrite"`` replaces it.
    """
    writer = df.write.mode(mode)
    if codec:
        writer = writer.option("compression", codec)
    writer.parquet(path)


def write_repartitioned(df: DataFrame, path: str, num_files: int, mode: str = "error") -> None:
    """Spread the rows evenly (round-robin) over exactly ``num_files`` Parquet files."""
    df.repartition(num_files).write.mode(mode).parquet(path)


def preview(spark: SparkSession, path: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of a Parquet file or folder; only the leading splits are read."""
    return spark.read.parquet(path).limit(n)


# --- CSV ---------------------------------------------------------------------

def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Header CSV with no index column; zone-less timestamps keep every microsecond."""
    (df.write.mode(mode).option("header", "true").options(**KEEP_SPACES)
     .option("timestampNTZFormat", NTZ_WRITE_FORMAT).csv(path))


def read_csv_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Header CSV read with a declared schema; malformed values fail the read."""
    return (spark.read.schema(schema).option("header", "true").options(**KEEP_SPACES)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", NTZ_TEXT_FORMAT).csv(path))


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column read as text; empty text is NULL."""
    return spark.read.option("header", "true").options(**KEEP_SPACES).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with types inferred from every value (one extra pass over the text).

    A column gets the first of int, bigint, double and ``timestamp_ntz`` that
    holds every non-empty value (timestamps as ``YYYY-MM-DD HH:MM:SS``). One value
    in another form, such as a date alone, ``true`` or a whole number too long for
    bigint, keeps the column text, as does a column without values.
    """
    text = read_csv_strings(spark, path)

    def forms(name: str) -> dict[str, Column]:
        c = F.col(quote(name))
        whole = c.rlike(WHOLE_PATTERN)
        return {"int": whole & c.try_cast("int").isNotNull(), "bigint": whole & c.try_cast("bigint").isNotNull(),
                "double": whole & c.try_cast("bigint").isNotNull() | c.rlike(DECIMAL_PATTERN),
                "timestamp_ntz": parse_exact_timestamp(c).isNotNull()}

    checks = [F.min(F.when(F.col(quote(name)).isNotNull(), form)).alias(f"{i}_{kind}")
              for i, name in enumerate(text.columns) for kind, form in forms(name).items()]
    held = text.agg(*checks).first().asDict() if checks else {}
    kinds = [next((kind for kind in forms(name) if held[f"{i}_{kind}"]), "string") for i, name in enumerate(text.columns)]
    return text.select(*[F.col(quote(name)).cast(kind).alias(name) for name, kind in zip(text.columns, kinds, strict=True)])


def quote(name: str) -> str:
    """A column name that may hold dots, for use in :func:`F.col`."""
    return "`" + name.replace("`", "``") + "`"


def csv_to_parquet_view(spark: SparkSession, csv_path: str, parquet_path: str, view: str,
                        num_files: int = 6) -> DataFrame:
    """Infer a CSV's types, rewrite it as ``num_files`` Parquet files, and name the result as a view."""
    write_repartitioned(read_csv_inferred(spark, csv_path), parquet_path, num_files, mode="overwrite")
    spark.read.parquet(parquet_path).createOrReplaceTempView(view)
    return spark.table(view)


# --- typed text with quarantine --------------------------------------------

@dataclass
class Typed:
    """Rows whose every value converted, the rows that did not (unchanged), and their number."""

    accepted: DataFrame
    rejected: DataFrame


def _blank_is_null(c: Column) -> Column:
    return F.when(c != "", c)


def to_int(c: str | Column, kind: str = "int") -> Column:
    """Decimal digits to int or another whole type; anything else, or a value too large, is NULL."""
    c = _blank_is_null(F.col(c) if isinstance(c, str) else c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast(kind))


def to_bigint(c: str | Column) -> Column:
    return to_int(c, "bigint")


def to_timestamp_exact(c: str | Column) -> Column:
    return parse_exact_timestamp(_blank_is_null(F.col(c) if isinstance(c, str) else c))


CONVERTERS = {"int": to_int, "bigint": to_bigint, "timestamp_ntz": to_timestamp_exact}


def convert_or_quarantine(text: DataFrame, types: dict[str, str]) -> Typed:
    """Convert the text columns named in ``types``; split rows by whether all converted.

    Columns not named stay text. A value converts when it is NULL or empty,
    or when its converted value is not NULL. ``accepted`` has the converted
    columns in the input's order; ``rejected`` is the input rows unchanged.
    """
    converted = {c: CONVERTERS[t](c) for c, t in types.items()}
    ok = F.lit(True)
    for c, value in converted.items():
        ok = ok & (_blank_is_null(F.col(c)).isNull() | value.isNotNull())
    flagged = text.withColumn("__ok", ok)
    accepted = flagged.where("__ok").select(
        *[converted[c].alias(c) if c in converted else F.col(c) for c in text.columns])
    rejected = flagged.where(~F.col("__ok")).drop("__ok")
    return Typed(accepted, rejected)


def quarantine(text: DataFrame, types: dict[str, str], quarantine_path: str) -> tuple[DataFrame, int]:
    """Write rejected rows unchanged to ``quarantine_path``; return accepted rows and the reject count."""
    typed = convert_or_quarantine(text, types)
    typed.rejected.write.mode("overwrite").parquet(quarantine_path)
    rejected = text.sparkSession.read.parquet(quarantine_path).count()
    return typed.accepted, rejected
