"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def norm(value):
    """A comparable, order-free form of one cell."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def rows_of(df):
    return sorted(repr(tuple(norm(v) for v in row)) for row in df.collect())


def duck_rows(tables_dir: str, tables: list[str], sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, sorted(repr(tuple(norm(v) for v in row)) for row in result.fetchall())
