"""Price alerts and similar past moves against brute-force versions."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvault.operators.similar import similar_moves
from tickvault.plans import history
from tickvault.schemas import MINUTE_BARS, TICK_LOG
from tickvault.sources.tables import read_table
from tickvault.streaming.alerts import current_alerts, run_price_alerts
from tests.conftest import assert_same_rows, data_root, spark_rows
from tests.test_feed import expected_bars

ALERT = ["series", "direction", "started_at", "ended_at", "n_bars", "largest_move"]
MATCH = ["series", "rank", "match_series", "match_timestamp", "match_close", "next_close", "distance"]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def expected_alerts(bars, span=dt.timedelta(minutes=15), limit=0.01):
    closes = {(series, time): close for series, time, close in bars}
    runs = {}
    for (series, time), close in sorted(closes.items()):
        earlier = closes.get((series, time - span), 0)
        if earlier > 0 and close > 0 and abs(move := close / earlier - 1) >= limit:
            found = runs.setdefault((series, "up" if move > 0 else "down"), [])
            if found and time <= found[-1][-1][0] + span:
                found[-1].append((time, move))
            else:
                found.append([(time, move)])
    return [(*key, run[0][0], run[-1][0], len(run), max((m for _, m in run), key=abs)) for key, found in runs.items() for run in found]


def test_late_ticks_join_split_and_withdraw_alerts(spark, tmp_path):
    """Made-up ticks around midnight, in three deliveries with a restart before each."""
    topic, root, day = str(tmp_path / "topic"), str(tmp_path / "alerts"), dt.datetime(2024, 5, 2)
    first = {-20: 100, -5: 102, 10: 104, 40: 100, 55: 103, 56: 103, 200: 50, 215: 49}
    deliveries = [first, {25: 106, 41: 90}, {-20.5: 7, -5.5: 1, 200.5: 49, 40.5: 103}]
    held, offset = {}, 0
    for ticks in deliveries:
        rows = []
        for minute, close in ticks.items():
            time = day + dt.timedelta(minutes=minute)
            rows.append((offset, 0, "A", day, json.dumps({"timestamp": str(time), "close": close})))
            held[time] = float(close)
            offset += 1
        spark.createDataFrame(rows, TICK_LOG).coalesce(1).write.mode("append").parquet(topic)
        run_price_alerts(spark, topic, root)
        bars = {("A", t.replace(second=0)): c for t, c in sorted(held.items())}
        assert_same_rows(spark_rows(current_alerts(spark, root), ALERT), expected_alerts([(*k, c) for k, c in bars.items()]), 3)


def test_alerts_do_not_depend_on_how_the_stream_is_cut(spark, odd, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "alerts")
    read_table(spark, odd, "tick_log").repartition(4, F.rand(5)).write.parquet(topic)
    run_price_alerts(spark, topic, root, max_files_per_trigger=1)
    assert_same_rows(spark_rows(current_alerts(spark, root), ALERT), expected_alerts([(b[0], b[1], b[5]) for b in expected_bars(odd)]), 3)


def expected_matches(bars, size=32, top=10):
    """``bars``: clean (series, timestamp, close)."""
    series, out = {}, []
    for name, time, close in sorted(bars):
        series.setdefault(name, []).append((time, close))

    def shape(rows):
        closes = np.array([c for _, c in rows])
        if not np.isfinite(closes).all() or closes.min() == closes.max():
            return None
        return (closes - closes.mean()) / closes.std(ddof=1)

    windows = [(name, end, rows[end], rows[end + 1][1], shape(rows[end - size + 1:end + 1]))
               for name, rows in series.items() for end in range(size - 1, len(rows) - 1)]
    for name, rows in series.items():
        latest = shape(rows[-size:]) if len(rows) >= size else None
        if latest is None:
            continue
        days = {}
        for other, end, (time, close), after, form in windows:
            if form is not None and not (other == name and end >= len(rows) - size):
                distance = math.sqrt(((form - latest) ** 2).sum())
                found = (0.0 if distance < 1e-6 else distance, other, time, close, after)
                days[other, time.date()] = min(days.get((other, time.date()), found), found)
        out += [(name, rank, *m[1:], m[0]) for rank, m in enumerate(sorted(days.values())[:top], start=1)]
    return out


def test_similar_moves(spark, folder):
    want = expected_matches(spark_rows(history.clean_bars(spark, folder), ["series", "timestamp", "close"]))
    assert want
    assert_same_rows(spark_rows(history.similar_moves(spark, folder), MATCH), want, 2, rel=1e-7)


def test_similar_moves_of_copies_flat_and_short_series(spark):
    """Made-up bars: B repeats A's prices tenfold, C never moves, D is too short, E has just one window, F an infinite price."""
    prices = {"A": [10 + i * i % 7 for i in range(90)], "C": [5] * 60, "D": [1, 2, 3], "E": list(range(32))}
    prices["B"] = [10 * p for p in prices["A"]]
    prices["F"] = [*prices["A"][:60], math.inf, *range(20)]
    rows, bars = [], []
    for name, closes in prices.items():
        for i, close in enumerate(closes):
            time = dt.datetime(2024, 5, 1, 23) + dt.timedelta(minutes=i)
            bars.append((name, time, float(close)))
            rows.append({"row_id": len(bars), "series": name, "timestamp": time, "open": 1.0, "high": 1.0, "low": 1.0,
                         "close": float(close), "volume": 1.0})
    table = spark.createDataFrame(rows, MINUTE_BARS)
    assert_same_rows(spark_rows(similar_moves(table), MATCH), expected_matches(bars), 2, rel=1e-7)
    assert similar_moves(table.where("series = 'D'")).count() == similar_moves(table.limit(0)).count() == 0
