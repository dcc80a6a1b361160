"""Helpers to compare a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from tillroll.sources.tables import SCHEMAS


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per extract in ``folder``."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits + 6}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def normalised(rows, digits: int = 9) -> list:
    keyed = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(keyed, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
