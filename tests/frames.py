"""Comparing a Spark result with DuckDB reference rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for name in ("occurrences", "criticality", "occurrence_changes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in duckdb: {only_b}"


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def same(a: Counter, b: Counter) -> bool:
    """Equal as multisets, with floats equal up to a relative 1e-9."""
    if a == b:
        return True
    def key(row):
        # Sort on everything but floats, which may differ in the last bits.
        return tuple((v is None, str(type(v)), 0.0 if isinstance(v, float) else v) for v in row)

    left, right = sorted(a.elements(), key=key), sorted(b.elements(), key=key)
    return len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right))
