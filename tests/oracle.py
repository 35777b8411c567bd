"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("customers_raw", "products_raw", "orders_raw", "order_updates", "price_changes")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 1):.1f}"))
        else:
            out.append((2, str(v)))
    return out


def close(a, b, rel=1e-9, cents=0.0100001) -> bool:
    """Equal up to the order of summation, which may also turn the last cent of a rounded amount."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        rounded = round(a, 2) == a and round(b, 2) == b
        return abs(a - b) <= rel * max(abs(a), abs(b)) + (cents if rounded else 1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False) -> None:
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp_cols, exp = duckdb_rows(sql, folder)
    exp = [tuple(_norm(v) for v in r) for r in exp]
    assert got_cols == exp_cols, (got_cols, exp_cols)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert all(close(a, b) for a, b in zip(g, e)), (g, e)
