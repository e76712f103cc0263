"""Compare a DataFrame with the result of reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import fractions
import math
import os

import duckdb

TABLES = ["word_lines", "load_runs", "unit_attempts", "load_ledger", "session_log", "load_targets", "typed_rows",
          "documents", "region", "nation", "supplier", "customer", "part", "orders", "lineitem", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.15g}")
    if isinstance(v, decimal.Decimal):
        return fractions.Fraction(v)  # exact, whatever the scale
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=repr)


def diff(spark_df, sql: str, data_dir: str) -> str | None:
    """None when ``spark_df`` equals the SQL result as a multiset of rows, else a short description."""
    got = rows_of(spark_df.collect())
    want = rows_of(duck(data_dir).execute(sql).fetchall())
    if got == want:
        return None
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
