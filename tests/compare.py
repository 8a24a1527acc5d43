"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Both results are moved as Arrow tables and compared inside DuckDB as bags
of rows (``EXCEPT ALL`` both ways) after rounding floating and decimal
values, so large results compare quickly. Ordered results are compared
row by row in Python.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pyarrow as pa

TABLES = ["green_trips", "yellow_trips", "fhv_trips", "taxi_zones", "person_feed"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, places: int = 6):
    return [tuple(_norm(v, places) for v in row) for row in rows]


def _normalised_select(columns: list[tuple[str, pa.DataType]], places: int) -> str:
    parts = []
    for i, (name, typ) in enumerate(columns):
        quoted = '"' + name.replace('"', '""') + '"'
        if pa.types.is_floating(typ) or pa.types.is_decimal(typ):
            parts.append(f"round(CAST({quoted} AS DOUBLE), {places}) AS c{i}")
        elif pa.types.is_timestamp(typ):
            parts.append(f"CAST({quoted} AS TIMESTAMP) AS c{i}")
        else:
            parts.append(f"{quoted} AS c{i}")
    return ", ".join(parts)


def bag_difference(got: pa.Table, expected: pa.Table, places: int = 6) -> tuple[int, int]:
    """Rows only in ``got`` and rows only in ``expected``, compared positionally by column."""
    assert got.num_columns == expected.num_columns, (got.schema, expected.schema)
    con = duckdb.connect()
    con.register("got_t", got)
    con.register("exp_t", expected)
    g = _normalised_select(list(zip(got.column_names, got.schema.types)), places)
    e = _normalised_select(list(zip(expected.column_names, expected.schema.types)), places)
    extra = con.execute(f"SELECT count(*) FROM (SELECT {g} FROM got_t EXCEPT ALL SELECT {e} FROM exp_t)").fetchall()[0][0]
    missing = con.execute(f"SELECT count(*) FROM (SELECT {e} FROM exp_t EXCEPT ALL SELECT {g} FROM got_t)").fetchall()[0][0]
    return extra, missing


def assert_matches(df, root: str, sql: str, ordered: bool = False, places: int = 6):
    """Assert a Spark DataFrame holds the rows of a DuckDB query over ``root``."""
    con = duck(root)
    if ordered:
        expected = con.execute(sql).fetchall()
        got = [tuple(r) for r in df.collect()]
        assert normalise(got, places) == normalise(expected, places)
        return got
    got_t = df.toArrow()
    exp_t = con.sql(sql).to_arrow_table()
    assert got_t.num_rows == exp_t.num_rows, (got_t.num_rows, exp_t.num_rows)
    assert bag_difference(got_t, exp_t, places) == (0, 0)
    return got_t
