"""A plain-Python model of the batch-topic rules, used as a brute-force check.

It walks the messages one by one with ``json.loads``; it is only meant for the
small table folders.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import statistics

import duckdb

VALUES = ["open", "high", "low", "close", "volume"]
TIME_RE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def num(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return float(v)


def messages(data_dir):
    rows = duckdb.sql(
        f"SELECT msg_offset, series, published_at, value FROM read_parquet('{data_dir}/bar_messages.parquet') "
        "ORDER BY msg_offset").fetchall()
    return [(o, s, p, json.loads(v)) for o, s, p, v in rows]


def bars(msg):
    """(row_index, text, timestamp, values...) sorted by row index."""
    ts = msg.get("timestamp") or {}
    out = []
    for key, text in ts.items():
        vals = [num(msg.get(c, {}).get(key)) for c in VALUES]
        out.append((int(key), text, parse_time(text), *vals))
    return sorted(out)


def manifest(data_dir):
    out = {}
    for o, s, p, m in messages(data_dir):
        b = bars(m)
        if b:
            last = b[-1][2]
            out[o] = (s, len(b), b[0][0], b[-1][0], b[0][2], last,
                      last.year if last else None, last.month if last else None, last.day if last else None)
        else:
            out[o] = (s, 0, None, None, None, None, None, None, None)
    return out


def landing(data_dir):
    landed = {}
    for o, s, p, m in messages(data_dir):
        b = bars(m)
        if not b or b[-1][2] is None:
            continue
        t = b[-1][2]
        key = (s, t.year, t.month, t.day)
        if key not in landed:
            landed[key] = (o, len(b))
    return landed


def lake_bars(data_dir):
    landed = {o: k for k, (o, n) in landing(data_dir).items()}
    out = []
    for o, s, p, m in messages(data_dir):
        if o in landed:
            for b in bars(m):
                out.append((landed[o], o, b))
    return out


def features(group):
    """group: list of (timestamp, open, high, low, close, volume) clean and sorted."""
    rows = []
    for i, (t, o, h, l, c, v) in enumerate(group):
        frame = [g[4] for g in group[max(0, i - 5): i + 1]]
        if len(frame) < 2 or i + 1 >= len(group):
            continue
        rows.append((t, o, h, l, c, v, (h + l) / 2, c - o, statistics.fmean(frame),
                     statistics.stdev(frame), group[i + 1][4]))
    return rows


def lake_features(data_dir, partitions=None):
    groups = {}
    for key, o, b in lake_bars(data_dir):
        if partitions is not None and key not in partitions:
            continue
        row_index, text, t, *vals = b
        if t is None or any(v is None for v in vals):
            continue
        g = groups.setdefault(key, {})
        if t not in g or g[t][0] > row_index:
            g[t] = (row_index, vals)
    out = []
    for key, g in groups.items():
        clean = [(t, *g[t][1]) for t in sorted(g)]
        for r in features(clean):
            out.append((key[0], r[0], key[1], key[2], key[3], *r[1:]))
    return out
