"""Helpers to compare a job's result with a result statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ("home_values", "campus_results", "district_results", "geo_points", "forecast_requests", "value_revisions")


def duckdb_result(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, digits: int) -> bool:
    """Equal, but for doubles that rounding put on two sides of a tie."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5 * 10**-digits)


def compare(spark_df, data_dir: str, sql: str, digits: int = 6) -> tuple[bool, str]:
    """True when the job and the statement give the same rows (as multisets, doubles rounded)."""
    cols, expected = duckdb_result(data_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    exp = normalise(expected, digits)
    if _close(tuple(got), tuple(exp), digits):
        return True, f"{len(got)} rows"
    missing = [r for r in exp if r not in set(got)][:3]
    extra = [r for r in got if r not in set(exp)][:3]
    return False, f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}"
