"""Helpers to compare a Spark result with DuckDB SQL over the same datasets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

DATASETS = [
    "order_messages", "bulk_orders", "map_restaurants", "map_cuisines", "map_payment_methods",
    "map_order_statuses", "map_delivery_zones", "map_cancellation_reasons", "zone_snapshots",
    "order_resends",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each dataset under ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in DATASETS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def diff(got: list[tuple], want: list[tuple], ordered: bool) -> str | None:
    """None when equal; else a short description of the difference."""
    if ordered:
        if got == want:
            return None
        for i, (g, w) in enumerate(zip(got, want)):
            if g != w:
                return f"row {i}: got {g} want {w} (lengths {len(got)}/{len(want)})"
        return f"lengths differ: got {len(got)} want {len(want)}"
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return None
    extra = list((cg - cw).elements())[:3]
    missing = list((cw - cg).elements())[:3]
    return f"got {len(got)} want {len(want)} rows; extra {extra}; missing {missing}"
