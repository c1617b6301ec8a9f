"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = ("trending_rows", "category_docs", "landed_files", "step_log", "timed_steps")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def bag(rows, columns: list[str] | None = None, names: list[str] | None = None) -> Counter:
    out = Counter()
    for r in rows:
        if columns is not None and names is not None:
            r = [r[names.index(c)] for c in columns]
        out[tuple(norm(v) for v in r)] += 1
    return out


def spark_bag(df, columns: list[str]) -> Counter:
    return bag([tuple(row[c] for c in columns) for row in df.select(*columns).collect()])


def diff(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> tuple[Counter, Counter]:
    """Rows only Spark has, and rows only DuckDB has (as multisets)."""
    names, rows = duckdb_rows(folder, sql)
    columns = columns or names
    s = spark_bag(spark_df, columns)
    d = bag(rows, columns, names)
    return s - d, d - s
