"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import calendar
import datetime as dt
import math

import duckdb

SHOP_TABLES = ("transactions", "product", "category", "click_stream", "shoppers",
               "topic_messages", "product_cost", "returns")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the shop tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """A comparable form of one value: floats to 9 significant digits, instants to epoch."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return calendar.timegm(v.timetuple()) + v.microsecond / 1e6
        return v.timestamp()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def close(a, b, rel=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, limit=5):
    """Empty when both sides hold the same rows; else a short description."""
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}"
    bad = [(a, b) for a, b in zip(spark_rows, duck_rows) if not close(a, b)]
    return "" if not bad else f"{len(bad)} rows differ, e.g. {bad[:limit]}"
