"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["snapshots", "csv_batches", "category_lists", "video_channels"]


def normalize(value):
    if isinstance(value, Row):
        return normalize(value.asDict(recursive=True))
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return normalize(float(value)) if value != int(value) else int(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def canonical(cols, rows):
    out = []
    for r in rows:
        out.append(tuple((c, normalize(v)) for c, v in zip(cols, r)))
    return sorted(out, key=repr)


def assert_same(df: DataFrame, sql: str, folder: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left, right = canonical(s_cols, s_rows), canonical(d_cols, d_rows)
    if left != right:
        only_left = [r for r in left if r not in right][:3]
        only_right = [r for r in right if r not in left][:3]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} reference rows\n"
            f"spark only: {only_left}\nreference only: {only_right}"
        )
    return len(left)
