"""Comparison helpers and plain-Python readings of the input tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pyarrow.parquet as pq

TABLES = ("shard_records", "feed_lines", "tracked_terms")


def table_file(root: str, name: str) -> str:
    single = os.path.join(root, f"{name}.parquet")
    return single if os.path.exists(single) else os.path.join(root, name, "*.parquet")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples: order-free, floats to 10 digits."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_file(root, name)}')")
    return con.execute(sql).fetchall()


def records(root: str) -> list[dict]:
    """shard_records as Python dicts, arrival times as naive UTC datetimes."""
    rows = pq.read_table(table_file(root, "shard_records").replace("*.parquet", "")).to_pylist()
    for row in rows:
        row["arrival_time"] = _norm(row["arrival_time"])
    return rows


def split_lines(payload: bytes) -> list[str]:
    """Message lines of a payload, stated directly in Python."""
    text = payload.decode("utf-8", errors="replace")
    if text == "":
        return [""]
    pieces = text.split("\n")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def floor_seconds(ts: dt.datetime, seconds: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=micros - micros % (seconds * 1_000_000))
