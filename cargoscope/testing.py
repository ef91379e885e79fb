"""Helpers for checking jobs against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from cargoscope.schema import LOAD_ORDER

TABLE_NAMES = [*LOAD_ORDER, "account_revisions"]


def duckdb_views(con, base_path: str) -> None:
    """Register each operational table's Parquet file as a view under its name."""
    for name in TABLE_NAMES:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{base_path}/{name}.parquet')")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple(_rounded(x) for x in row)


def _rounded(x):
    if isinstance(x, tuple) and len(x) == 2 and x[0] == "n" and isinstance(x[1], float):
        return ("n", round(x[1], 6) if math.isfinite(x[1]) else x[1])
    if isinstance(x, tuple):
        return tuple(_rounded(y) for y in x)
    return x


def normalized(rows) -> Counter:
    return Counter(_key([_norm(v) for v in r]) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty if both sides hold the same multiset of rows, else a short description."""
    a, b = normalized(spark_rows), normalized(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
