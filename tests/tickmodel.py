"""A plain-Python model of tick validation and arrival order (brute force)."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import duckdb

from tests.batchmodel import parse_time

DECIMAL_RE = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def check(value):
    """(reason or None, timestamp, close)."""
    if value is None:
        return "not_json", None, None
    try:
        obj = json.loads(value)
    except ValueError:
        return "not_json", None, None
    if not isinstance(obj, dict):
        return "not_json", None, None
    if "timestamp" not in obj:
        return "no_timestamp", None, None
    ts = parse_time(obj["timestamp"])
    if ts is None:
        return "bad_timestamp", None, None
    if "close" not in obj:
        return "no_close", ts, None
    c = obj["close"]
    close = None
    if isinstance(c, bool) or c is None:
        close = None
    elif isinstance(c, (int, float)):
        close = float(c)
    elif isinstance(c, str) and DECIMAL_RE.match(c.strip()):
        close = float(c.strip())
    if close is None or math.isnan(close) or math.isinf(close):
        return "bad_close", ts, None
    return None, ts, close


def records(data_dir):
    rows = duckdb.sql(f"SELECT DISTINCT msg_offset, series, received_at, value "
                      f"FROM read_parquet('{data_dir}/tick_messages.parquet')").fetchall()
    return rows


def valid(data_dir):
    out = []
    for o, s, r, v in records(data_dir):
        reason, ts, close = check(v)
        if reason is None:
            out.append((o, s, r, ts, close))
    return out


def by_series(good):
    out = {}
    for row in sorted(good, key=lambda x: (x[1], x[2], x[0])):
        out.setdefault(row[1], []).append(row)
    return out


def windows(data_dir, size=32):
    out = []
    for s, rows in by_series(valid(data_dir)).items():
        for i in range(size - 1, len(rows)):
            out.append((rows[i][0], s, rows[i][3], [r[4] for r in rows[i - size + 1: i + 1]]))
    return out
