"""Result comparison helpers: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LOGS = ["auth_events", "listen_events", "page_view_events", "status_change_events", "topic_messages"]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOGS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalize(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    if not ordered:
        out.sort(key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
    return out
