"""Helpers that compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb

LINE_TABLES = (
    "batting_lines", "price_lines", "dividend_lines", "listing_lines", "text_files",
    "passwd_lines", "cell_puts", "hit_deltas",
)


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, datetime):
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, data_dir: str, tables=LINE_TABLES) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in tables:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    if actual != expected:
        missing = expected - actual
        extra = actual - expected
        raise AssertionError(
            f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
            f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
        )
