"""History queries against their SQL statements, plus the fixture cases."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from tickvault.plans import history as h
from tickvault.schemas import MINUTE_BARS
from tests.conftest import compare_with_sql

FEATURE_COLS = ["series", "timestamp", "open", "high", "low", "close", "volume", "price_avg",
                "price_change", "moving_avg", "volatility", "future_close"]

CASES = [
    (h.clean_bars, h.CLEAN_BARS_SQL, ["series", "timestamp", "row_id", "open", "high", "low", "close", "volume"], 2),
    (h.bar_features, h.BAR_FEATURES_SQL, FEATURE_COLS, 2),
    (h.bar_constraint_violations, h.BAR_CONSTRAINT_VIOLATIONS_SQL, ["row_id", "series", "timestamp", "violation"], 1),
    (h.series_time_bounds, h.SERIES_TIME_BOUNDS_SQL,
     ["series", "first_timestamp", "last_timestamp", "n_rows", "n_complete"], 1),
    (h.minute_gaps, h.MINUTE_GAPS_SQL,
     ["series", "date", "first_timestamp", "last_timestamp", "n_bars", "n_missing"], 2),
    (h.slice_batches, h.SLICE_BATCHES_SQL, ["row_id", "series", "row_index", "slice_index"], 1),
    (h.rebase_history, h.REBASE_HISTORY_SQL, ["row_id", "series", "original_timestamp", "timestamp"], 1),
    (h.pending_days, h.PENDING_DAYS_SQL, ["series", "date", "n_rows"], 2),
    (h.processed_table_append, h.PROCESSED_TABLE_APPEND_SQL, FEATURE_COLS, 2),
    (h.backfill_features, h.BACKFILL_FEATURES_SQL,
     ["series", "timestamp", "year", "month", "day", *FEATURE_COLS[2:]], 2),
]


@pytest.mark.parametrize("query,sql,cols,key_len", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_history_query_matches_sql(spark, query, sql, cols, key_len, folder):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    compare_with_sql(query(spark, data_dir), data_dir, sql, cols, key_len, rel=1e-7)


def _bars_df(spark, rows):
    from tickvault.schemas import MINUTE_BARS
    return spark.createDataFrame(rows, MINUTE_BARS)


def test_eight_bar_fixture(spark):
    from tickvault.operators.features import daily_bar_features
    start = dt.datetime(2024, 12, 1)
    ohlc = [(9, 12, 8, 10), (10, 14, 9, 12), (12, 14, 10, 11), (11, 15, 10, 13),
            (13, 17, 12, 15), (15, 17, 13, 14), (14, 18, 13, 16), (16, 20, 15, 18)]
    rows = [(i, "S", start + dt.timedelta(minutes=i), float(o), float(hi), float(lo), float(c), 1.0)
            for i, (o, hi, lo, c) in enumerate(ohlc)]
    got = sorted(daily_bar_features(_bars_df(spark, rows)).collect(), key=lambda r: r.timestamp)
    want = [(11.5, 2, 11.0, 1.414214, 11), (12.0, -1, 11.0, 1.0, 13), (12.5, 2, 11.5, 1.290994, 15),
            (14.5, 2, 12.2, 1.923538, 14), (15.0, -1, 12.5, 1.870829, 16), (15.5, 2, 13.5, 1.870829, 18)]
    assert len(got) == 6
    for r, (pa, pc, ma, vol, fc) in zip(got, want):
        assert r.price_avg == pa and r.price_change == pc and r.future_close == fc
        assert math.isclose(r.moving_avg, ma, abs_tol=1e-6) and math.isclose(r.volatility, vol, abs_tol=1e-6)


def test_cleaning_edge_cases(spark):
    from tickvault.operators.features import daily_bar_features
    t = dt.datetime(2024, 12, 1, 12, 0)
    m = dt.timedelta(minutes=1)
    nan = float("nan")
    rows = [
        (0, "A", t, 1.0, 1.0, 1.0, 5.0, 1.0),
        (1, "A", t + m, None, 1.0, 1.0, 5.0, 1.0),       # incomplete: dropped before de-duplication
        (2, "A", t + m, 1.0, 1.0, 1.0, 5.0, 1.0),        # the complete later copy survives
        (3, "A", t + 2 * m, 1.0, 1.0, 1.0, 5.0, 0.0),    # zero volume is kept
        (4, "A", t + 3 * m, 1.0, 1.0, 1.0, 5.0, nan),    # NaN: dropped
        (5, "A", t + 12 * 60 * m, 1.0, 1.0, 1.0, 5.0, 1.0),  # next day: a group of its own
        (6, "B", t, 1.0, 1.0, 1.0, 5.0, 1.0),
    ]
    out = daily_bar_features(_bars_df(spark, rows)).collect()
    assert [(r.series, r.timestamp, r.volatility, r.future_close) for r in out] == [("A", t + m, 0.0, 5.0)]


def test_publish_round_trips(spark, sf001):
    from tickvault.sources.tables import read_table
    bars = {r.row_id: r for r in read_table(spark, sf001, "minute_bars").collect()}
    ticks = h.publish_ticks(spark, sf001).collect()
    assert len(ticks) == len(bars)
    for t in ticks:
        obj = json.loads(t.value)
        src = bars[t.row_id]
        assert set(obj) == {"timestamp", "close"}
        assert obj["timestamp"] == src.timestamp.strftime("%Y-%m-%d %H:%M:%S")
        if src.close is None:
            assert obj["close"] is None
        elif math.isnan(src.close):
            assert math.isnan(obj["close"])
        else:
            assert obj["close"] == src.close
    messages = h.publish_batches(spark, sf001).collect()
    by_series = {}
    for r in sorted(bars.values(), key=lambda r: r.row_id):
        by_series.setdefault(r.series, []).append(r)
    seen = 0
    for msg in messages:
        obj = json.loads(msg.value)
        keys = sorted(obj["timestamp"], key=int)
        assert len(keys) == msg.n_rows <= 1440
        seen += msg.n_rows
        rows = by_series[msg.series][msg.slice_index * 1440: msg.slice_index * 1440 + msg.n_rows]
        assert rows[0].row_id == msg.first_row_id
        assert [int(k) for k in keys] == list(range(msg.slice_index * 1440, msg.slice_index * 1440 + msg.n_rows))
        for k, src in zip(keys, rows):
            assert obj["timestamp"][k] == src.timestamp.strftime("%Y-%m-%d %H:%M:%S")
            for name in ["open", "high", "low", "close", "volume"]:
                want, got = getattr(src, name), obj[name][k]
                if want is None or math.isnan(want):
                    assert math.isnan(got)
                else:
                    assert got == want
    assert seen == len(bars)
    full = [m for m in messages if m.n_rows < 1440]
    assert len(full) <= len(by_series)


def test_backfill_rerun_finds_nothing(spark, sf01, tmp_path):
    from tickvault.sources.tables import read_table
    bars = read_table(spark, sf01, "minute_bars")
    held = [read_table(spark, sf01, "warehouse_features")]
    wh, pr = str(tmp_path / "warehouse"), str(tmp_path / "processed")
    first = h.run_backfill(spark, bars, held, wh, pr)
    assert first > 0
    files = sorted(p.name for p in (tmp_path / "warehouse").rglob("*.parquet"))
    assert h.run_backfill(spark, bars, held, wh, pr) == 0
    assert sorted(p.name for p in (tmp_path / "warehouse").rglob("*.parquet")) == files
    assert spark.read.parquet(pr).count() == first


def test_pack_and_encode_special_numbers(spark):
    # made-up bars with infinite, NaN and missing prices
    inf, nan = float("inf"), float("nan")
    rows = [(i, "S", dt.datetime(2024, 12, 1, 0, i), o, 2.0, 1.0, c, 0.0)
            for i, (o, c) in enumerate([(inf, 1.0), (nan, -inf), (None, 3.0), (1.5e-05, 1.23456789e7)])]
    bars = _bars_df(spark, rows)
    msg = h.batch_messages_of(bars).collect()[0]
    obj = json.loads(msg.value)
    assert obj["open"]["0"] == inf and math.isnan(obj["open"]["1"]) and math.isnan(obj["open"]["2"])
    assert obj["close"]["1"] == -inf and obj["open"]["3"] == 1.5e-05 and obj["close"]["3"] == 1.23456789e7
    ticks = {r.row_id: json.loads(r.value) for r in h.tick_messages_of(bars).collect()}
    assert ticks[1]["close"] == -inf and ticks[0]["close"] == 1.0 and ticks[3]["close"] == 1.23456789e7


def test_backfill_is_done_with_days_too_short_for_features(spark, tmp_path):
    # made-up bars: a day of five bars and one of two, for an instrument named like a number
    start = [dt.datetime(2024, 9, 1, 10), dt.datetime(2024, 9, 2, 10)]
    times = [start[0] + dt.timedelta(minutes=i) for i in range(5)] + [start[1], start[1] + dt.timedelta(minutes=1)]
    bars = spark.createDataFrame([(i, "007", t, 1.0, 2.0, 0.5, 1.5, 3.0) for i, t in enumerate(times)], MINUTE_BARS)
    paths = str(tmp_path / "warehouse"), str(tmp_path / "processed")
    assert h.run_backfill(spark, bars, [], *paths) == 3
    assert h.run_backfill(spark, bars, [], *paths) == 0
    assert spark.read.parquet(paths[0] + "_days").count() == 2
