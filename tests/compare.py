"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "live_snapshots", "poll_log", "stream_ends", "video_listings", "earlier_listings", "video_fetches",
    "broadcaster_users", "broadcaster_channels",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when the Spark frame and the SQL agree as multisets of rows."""
    cols, expected = rows_of_duck(con, sql)
    if list(df.columns) != list(cols):
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = rows_of_spark(df)
    if got == expected:
        return None
    extra = list((got - expected).elements())[:limit]
    missing = list((expected - got).elements())[:limit]
    return (
        f"rows differ: spark {sum(got.values())} vs sql {sum(expected.values())}\n"
        f"  only in spark: {extra}\n  only in sql: {missing}"
    )
