"""Row-for-row comparison of Spark results with DuckDB statements.

Timestamps are compared as epoch microseconds and binaries as hex, so that
neither engine's time-zone or byte rendering matters.
"""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_TABLES = ("behavior_lines", "access_lines", "login_lines", "order_lines", "login_records")


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.lower(F.hex(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(_norm(v) for v in r) for r in df.select(cols).collect()]
    return sorted(rows, key=_key)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LINE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    described = con.execute(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
    types = {name: typ for name, typ, *_ in described}
    select = []
    for c in columns:
        typ = types[c].upper()
        if typ.startswith("TIMESTAMP"):
            select.append(f'epoch_us("{c}") AS "{c}"')
        elif typ == "BLOB":
            select.append(f'lower(hex("{c}")) AS "{c}"')
        else:
            select.append(f'"{c}"')
    rows = con.execute(f"SELECT {', '.join(select)} FROM ({sql})").fetchall()
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=_key)


def assert_same(df: DataFrame, con, sql: str) -> int:
    """Assert equal rows (as multisets); returns the row count."""
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
    return len(got)
