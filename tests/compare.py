"""Comparing a Spark result with the rows of a reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duckdb_rows(tables_dir: str, sql: str, tables) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over views of the tables; return column names and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        r = float(f"{v:.{digits}g}")
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 12):
    """Rows as comparable tuples: floats to ``digits`` significant digits, ints as floats, UTC timestamps, sorted."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    """Collect a Spark DataFrame as plain tuples."""
    return [tuple(r) for r in df.collect()]


def diff(a, b, limit: int = 5) -> str:
    """A short description of how two normalised row lists differ."""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows; only in first: {only_a}; only in second: {only_b}"
