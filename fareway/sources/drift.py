"""Parquet files whose columns were added, dropped, respelled or retyped over time, read as one table.

Files with the same columns are read together, so a plan has one branch for each layout and
not for each file. Columns match by name whatever their case. A column gets the narrowest type
that keeps the values of all files; whole numbers that meet fractions are checked one by one,
as very large ones would lose digits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DateType, DoubleType, FloatType, IntegerType, LongType, NullType, ShortType, StructType,
                               TimestampNTZType)

from fareway.sources.files import quote

_WHOLE = [ByteType(), ShortType(), IntegerType(), LongType()]
_FRACTIONS = [FloatType(), DoubleType()]


def common_type(one: DataType, other: DataType) -> DataType | None:
    """The narrowest type that holds the values of both, or None."""
    if one == other or isinstance(other, NullType):
        return one
    if isinstance(one, NullType):
        return other
    if one in _WHOLE and other in _WHOLE:
        return max(one, other, key=_WHOLE.index)
    if one in _WHOLE + _FRACTIONS and other in _WHOLE + _FRACTIONS:
        return DoubleType()
    if {type(one), type(other)} == {DateType, TimestampNTZType}:
        return TimestampNTZType()
    return None


def _widened(name: str, own: DataType, wide: DataType) -> Column:
    value = F.col(quote(name))
    if own == LongType() and wide == DoubleType():
        exact = value.isNull() | (F.abs(value) <= 1 << 53)
        return F.when(exact, value.cast(wide)).otherwise(F.raise_error(F.concat(F.lit(f"{name} has a whole number too large for a double: "), value.cast("string"))))
    return value.cast(wide)


@dataclass
class Drift:
    """All rows, and (file, column, change) for each column that a file lacks, respells or types differently."""

    rows: DataFrame
    changes: list[tuple[str, str, str]]


def read_drifted(spark: SparkSession, files: Mapping[str, str], columns: Sequence[str] = (), file_column: str = "source_file") -> Drift:
    """Read ``files`` (path by name) as one table, with each file's name as ``file_column``.

    ``columns`` sets the spelling and order of columns; others follow, spelled as in the first file by
    name that has them. A column that a file lacks is NULL in its rows. Two types without a common one
    are an error that names the file and the column. The name of a file or of the folder that
    holds its parts must end in ``.parquet``.
    """
    schemas = {name: spark.read.parquet(files[name]).schema for name in sorted(files)}
    spelled = {c.lower(): c for c in columns if c != file_column}
    types: dict[str, DataType] = {}
    for name, schema in schemas.items():
        for field in schema:
            key = field.name.lower()
            spelled.setdefault(key, field.name)
            wide = common_type(types.get(key, NullType()), field.dataType)
            if wide is None:
                raise ValueError(f"{name}: column {field.name} is {field.dataType.simpleString()}, which has no common type with {types[key].simpleString()}")
            types[key] = wide
    changes, layouts = [], {}
    for name, schema in schemas.items():
        own = {f.name.lower(): f for f in schema}
        layouts.setdefault(tuple((f.name, f.dataType) for f in schema), []).append(name)
        for key, column in spelled.items():
            if key not in own:
                changes.append((name, column, "lacks"))
                continue
            if own[key].name != column:
                changes.append((name, column, f"spells {own[key].name}"))
            if own[key].dataType != types[key]:
                changes.append((name, column, f"types {own[key].dataType.simpleString()}"))
    rows = None
    for names in layouts.values():
        part = _as_one(spark, schemas[names[0]], [files[n] for n in names], spelled, types, file_column)
        rows = part if rows is None else rows.union(part)
    order = list(columns) if file_column in columns else [file_column]
    return Drift(rows.select(*[c for c in order if c in rows.columns], *[c for c in rows.columns if c not in order]), changes)


def _as_one(spark: SparkSession, schema: StructType, paths: list[str], spelled: dict[str, str], types: dict[str, DataType], file_column: str) -> DataFrame:
    own = {f.name.lower(): f for f in schema}
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+\.parquet)(?:/|$)", 1)
    return spark.read.schema(schema).parquet(*paths).select(
        *[(_widened(own[key].name, own[key].dataType, types[key]) if key in own else F.lit(None).cast(types.get(key, NullType()))).alias(column) for key, column in spelled.items()],
        F.url_decode(name).alias(file_column))
