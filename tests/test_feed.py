"""Minute bars, daily candles, lake differences and corrected days against brute-force versions."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tickvault.plans import lake
from tickvault.schemas import CORRECTED_BARS
from tests import batchmodel as bm
from tests.conftest import assert_same_rows, data_root, spark_rows
from tests.tickmodel import check

PRICES = ["open", "high", "low", "close"]
BAR = ["series", "timestamp", *PRICES, "n_ticks"]
DAY = ["series", "year", "month", "day", "timestamp"]
FEATURES = [*bm.VALUES, "price_avg", "price_change", "moving_avg", "volatility", "future_close"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def stored(folder, table, columns="*"):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet')").fetchall()


def expected_bars(folder):
    minutes = {}
    for part, offset, series, received, value in set(stored(folder, "tick_log", "topic_partition, msg_offset, series, received_at, value")):
        reason, time, close = check(value)
        if reason is None:
            minutes.setdefault((series, time.replace(second=0)), []).append((time, received, part, offset, close))
    out = []
    for key, ticks in minutes.items():
        closes = [t[-1] for t in sorted(ticks)]
        out.append((*key, closes[0], max(closes), min(closes), closes[-1], len(closes)))
    return out


def test_lake_raw_differences(spark, folder):
    def first(rows):
        """The first complete bar of each instrument and time."""
        out = {}
        for series, offset, (_, _, time, *values) in rows:
            if time is not None and None not in values:
                out.setdefault((series, time), (offset, values))
        return out

    raw = first((s, o, b) for o, s, _, m in bm.messages(folder) for b in bm.bars(m))
    held = first((k[0], o, b) for k, o, b in bm.lake_bars(folder))
    want = []
    for key, (offset, values) in raw.items():
        if key not in held:
            want.append((*key, "missing", offset, None))
        elif held[key][1] != values:
            want.append((*key, "values", offset, held[key][0]))
    got = spark_rows(lake.lake_raw_differences(spark, folder), ["series", "timestamp", "difference", "raw_offset", "lake_offset"])
    assert_same_rows(got, want, 2)


def test_rerun_days(spark, folder):
    files = {}
    for _, *key, time, o, h, low, c, v in sorted(stored(
            folder, "corrected_bars", "row_id, series, year, month, day, timestamp, " + ", ".join(bm.VALUES)), key=lambda r: r[0]):
        bars = files.setdefault(tuple(key), {})
        if None not in (values := [bm.num(x) for x in (o, h, low, c, v)]):
            bars.setdefault(time, values)
    want = [r for r in stored(folder, "warehouse_features", ", ".join(DAY + FEATURES)) if r[:4] not in files]
    for key, bars in files.items():
        want += [(*key, *row) for row in bm.features([(t, *bars[t]) for t in sorted(bars)])]
    assert_same_rows(spark_rows(lake.rerun_days(spark, folder), DAY + FEATURES), want, 5, rel=1e-6)


def test_a_corrected_day_without_enough_bars_is_emptied_and_stays_so(spark, tmp_path):
    """Made-up files: day 1 shrinks to two bars, day 2 isn't corrected."""
    path = str(tmp_path / "warehouse")

    def files(day, bars):
        times = [dt.datetime(2024, 8, day, 9, i) for i in range(bars)]
        return spark.createDataFrame([(i, "007", 2024, 8, day, t, 1.0, 2.0, 0.5, 1.0 + i, 3.0) for i, t in enumerate(times)],
                                     CORRECTED_BARS)

    lake.rerun_corrected_days(files(1, 5).union(files(2, 4)), path)
    assert lake.read_warehouse(spark, path).count() == 3 + 2
    for _ in range(2):
        lake.rerun_corrected_days(files(1, 2), path)
        assert {(r["series"], r["day"]) for r in lake.read_warehouse(spark, path).collect()} == {("007", 2)}
