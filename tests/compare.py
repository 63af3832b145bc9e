"""Compare a Spark query result with the reference SQL result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from solarledger.tables import INPUT_SCHEMAS


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def diff(spark_df, sql: str, base_dir: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} sql={d_cols}"
    a, b = normalized(spark_df.collect()), normalized(d_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows spark={len(a)} sql={len(b)}; only in spark: {only_a}; only in sql: {only_b}"
