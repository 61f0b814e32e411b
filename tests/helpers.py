"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("net_events", "net_events_text", "cell_export", "cell_export_nr", "cell_export_next",
              "cell_export_nr_next", "lau_features")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalized(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_key)


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con.execute(sql).fetchall()


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def as_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
