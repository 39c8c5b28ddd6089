"""Run reference SQL with DuckDB and compare it with a Spark result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = ("traffic_counts", "weather_log", "authorities", "regions")


def duck(location: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = f"{location}/{t}.parquet"
        if os.path.isdir(path):
            if not any(f.endswith(".parquet") for f in os.listdir(path)):
                continue
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def rows(records, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def _close(a, b, tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _pair_up(missing: Counter, extra: Counter):
    """Match leftover rows that differ only by float rounding."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if len(row) == len(other) and all(_close(a, b) for a, b in zip(row, other)):
                right.pop(i)
                break
        else:
            unmatched.append(row)
    return unmatched, right


def assert_matches_sql(df, location: str, sql: str, digits: int = 6):
    names, expected = duck(location, sql)
    got = df.select(*names).collect()
    exp_rows = rows(expected, digits)
    got_rows = rows([tuple(r) for r in got], digits)
    missing, extra = _pair_up(exp_rows - got_rows, got_rows - exp_rows)
    if missing or extra:
        exact_missing, exact_extra = _pair_up(
            rows(expected, 15) - rows([tuple(r) for r in got], 15),
            rows([tuple(r) for r in got], 15) - rows(expected, 15))
        missing, extra = exact_missing, exact_extra
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} extra; "
        f"e.g. missing {missing[:3]} extra {extra[:3]}")
    return len(got)
