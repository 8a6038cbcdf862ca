"""Comparison helpers: results of Spark and DuckDB as normalized multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm_value(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, places) for x in v)
    if hasattr(v, "tolist"):
        return norm_value(v.tolist(), places)
    return v


def norm_rows(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm_value(v, places) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.sql(sql).fetchall()


def diff_summary(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"only in first ({sum((a - b).values())}): {only_a}\nonly in second ({sum((b - a).values())}): {only_b}"
