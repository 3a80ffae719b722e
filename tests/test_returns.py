"""The trading backtest and the return correlations against plain calculations."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

from tickvault.operators import serving, ticks

START = dt.datetime(2024, 5, 1, 23, 58)


def test_backtest_follows_rising_forecasts(spark):
    # made-up prices over midnight; minute 4 is missing and minute 7 has no positive price
    actual = {0: 10.0, 1: 12.0, 2: 9.0, 3: 18.0, 5: 20.0, 6: 30.0, 7: 0.0, 8: 5.0}
    predicted = {1: 11.0, 2: 12.0, 3: 10.0, 4: 50.0, 6: None}
    rows = [("A", START + dt.timedelta(minutes=m), actual.get(m), predicted.get(m)) for m in range(9)]
    pairs = spark.createDataFrame(rows, "series string, timestamp timestamp_ntz, actual_close double, predicted_close double")
    got = sorted(tuple(r) for r in serving.trading_backtest(pairs).collect())
    # Day one: 10 -> 12 is followed, 12 -> 9 not. Day two: 9 -> 18 is followed, 20 -> 30 has no forecast.
    assert [g[:4] for g in got] == [("A", dt.date(2024, 5, 1), 2, 1), ("A", dt.date(2024, 5, 2), 2, 1)]
    assert [x for g in got for x in g[4:]] == pytest.approx([1.2, 0.9, 2.4, 2.7])


def test_correlations_of_hourly_returns(spark):
    # made-up hourly prices: C never varies in its returns, D has too few hours, B lacks hour 3
    prices = {"A": [1, 2, 3, 5, 4, 7, 6], "B": [5, 4, 8, None, 9, 3, 4, 8], "C": [2.0 ** i for i in range(8)], "D": [1, 2, 3]}
    rows = []
    for s, values in prices.items():
        for hour, close in enumerate(values):
            if close is not None:
                at = START.replace(hour=0, minute=30) + dt.timedelta(hours=hour)
                rows += [(s, at, len(rows), at, float(close)), (s, at, len(rows) + 1000, at - dt.timedelta(minutes=5), 77.0)]
    good = spark.createDataFrame(rows, "series string, received_at timestamp_ntz, msg_offset long, timestamp timestamp_ntz, close double")
    returns = {s: {h: math.log(v[h] / v[h - 1]) for h in range(1, len(v)) if v[h] and v[h - 1]} for s, v in prices.items()}
    got = {(r["series_a"], r["series_b"]): (r["n_hours"], r["correlation"]) for r in ticks.return_correlations(good).collect()}
    hours = sorted(returns["A"].keys() & returns["B"].keys())
    want = statistics.correlation([returns["A"][h] for h in hours], [returns["B"][h] for h in hours])
    assert got.keys() == {("A", "B"), ("A", "C"), ("B", "C")}
    assert got["A", "B"] == (len(hours), pytest.approx(want)) and got["A", "C"] == (6, None)
