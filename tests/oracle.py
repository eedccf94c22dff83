"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("product_lines", "type_lines", "vote_rows")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def compare(df, data_dir: str, sql: str) -> tuple[bool, str]:
    """Whether ``df`` and ``sql`` return the same columns and the same bag of rows."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck_rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = bag(spark_rows), bag(duck_rows)
    if a == b:
        return True, f"{len(spark_rows)} rows match"
    only_spark = list((a - b).items())[:3]
    only_duck = list((b - a).items())[:3]
    return False, f"{len(spark_rows)} vs {len(duck_rows)} rows; only spark {only_spark}; only duckdb {only_duck}"
