"""Comparing a DataFrame with the rows DuckDB returns for SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(folder: str, sql: str) -> Counter:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    out = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    con.close()
    return out


def assert_same_rows(df, folder: str, sql: str) -> None:
    got, want = rows_of(df), duckdb_rows(folder, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
