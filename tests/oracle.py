"""Compare a Spark result with reference SQL run by DuckDB over the same landing tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDING_TABLES = ["status_pages", "information_pages", "region_responses", "weather_responses", "trip_pages"]


def run_sql(folder: str, sql: str, views: dict | None = None):
    """Rows of ``sql`` with the landing tables of ``folder`` (and other frames) registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDING_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (views or {}).items():
        con.register(name, frame)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(x, tuple) for x in v):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized(rows, columns):
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    cols = df.columns
    return cols, [r.asDict(recursive=True) for r in df.collect()]


def compare(df, folder: str, sql: str, views: dict | None = None) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against reference SQL."""
    cols, srows = spark_rows(df)
    names, drows = run_sql(folder, sql, views)
    if [n.lower() for n in names] != [c.lower() for c in cols]:
        return False, f"columns differ: {cols} vs {names}"
    a = normalized(srows, cols)
    b = normalized([dict(zip(cols, r)) for r in drows], cols)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; spark-only {list(sa - sb)[:2]}; sql-only {list(sb - sa)[:2]}"
