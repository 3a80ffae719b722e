"""Batch-topic and lake queries against a brute-force model of the rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickvault.plans import lake
from tests import batchmodel as bm
from tests.conftest import assert_same_rows, data_root, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return f"{data_root()}/{request.param}"


def test_unpack_batches(spark, folder):
    want = []
    for o, s, p, m in bm.messages(folder):
        for b in bm.bars(m):
            want.append((o, b[0], s, b[2], *b[3:]))
    got = spark_rows(lake.unpack_batches(spark, folder),
                     ["msg_offset", "row_index", "series", "timestamp", *bm.VALUES])
    assert_same_rows(got, want, 2)


def test_batch_manifest(spark, folder):
    want = [(o, *v) for o, v in bm.manifest(folder).items()]
    cols = ["msg_offset", "series", "n_rows", "first_index", "last_index", "first_timestamp",
            "last_timestamp", "year", "month", "day"]
    assert_same_rows(spark_rows(lake.batch_manifest(spark, folder), cols), want, 1)


def test_lake_landing(spark, folder):
    want = [(*k, o, n, f"{k[1]}/{k[2]}/data_{k[3]}.csv") for k, (o, n) in bm.landing(folder).items()]
    cols = ["series", "year", "month", "day", "msg_offset", "n_rows", "path"]
    assert_same_rows(spark_rows(lake.lake_landing(spark, folder), cols), want, 4)


def test_lake_contents_and_csv(spark, folder):
    want = [(o, b[0], *k, b[2], *b[3:]) for k, o, b in bm.lake_bars(folder)]
    cols = ["msg_offset", "row_index", "series", "year", "month", "day", "timestamp", *bm.VALUES]
    assert_same_rows(spark_rows(lake.lake_contents(spark, folder), cols), want, 2)
    lines = spark_rows(lake.render_lake_csv(spark, folder), ["series", "year", "month", "day", "line_no", "line"])
    by_part = {}
    for s, y, m, d, n, line in lines:
        by_part.setdefault((s, y, m, d), {})[n] = line
    expect = {}
    for k, o, b in bm.lake_bars(folder):
        expect.setdefault(k, []).append(b)
    assert set(by_part) == set(expect)
    for k, got in by_part.items():
        assert got[0] == "timestamp,open,high,low,close,volume"
        assert sorted(got) == list(range(len(expect[k]) + 1))
        for i, b in enumerate(sorted(expect[k]), start=1):
            parts = got[i].split(",")
            assert parts[0] == b[1]
            back = [None if p == "nan" else float(p) for p in parts[1:]]
            assert back == list(b[3:])


def test_resent_and_lost(spark, folder):
    msgs = bm.messages(folder)
    first_of = {}
    want = []
    for o, s, p, m in msgs:
        b = bm.bars(m)
        if not b:
            continue
        key = (s, tuple((r[0], r[2], *r[3:]) for r in b))
        if key in first_of:
            want.append((o, s, first_of[key], len(b)))
        else:
            first_of[key] = o
    got = spark_rows(lake.resent_batches(spark, folder), ["msg_offset", "series", "original_offset", "n_rows"])
    assert_same_rows(got, want, 1)
    seen, prev, gaps = {}, {}, []
    for o, s, p, m in msgs:
        b = bm.bars(m)
        if not b:
            continue
        if s in seen and b[0][0] > seen[s] + 1:
            gaps.append((s, o, prev[s], seen[s] + 1, b[0][0] - 1))
        seen[s] = max(seen.get(s, b[-1][0]), b[-1][0])
        prev[s] = o
    got = spark_rows(lake.lost_slices(spark, folder),
                     ["series", "after_offset", "before_offset", "missing_from", "missing_to"])
    assert_same_rows(got, gaps, 2)


def test_conflicts_and_ingest(spark, folder):
    first, conflicts, raw = {}, [], {}
    for o, s, p, m in bm.messages(folder):
        for b in bm.bars(m):
            t = b[2]
            if t is None:
                continue
            key = (s, t)
            if key in first:
                conflicts.append((o, b[0], s, t, *first[key]))
            else:
                first[key] = (o, b[0])
            if all(v is not None for v in b[3:]) and key not in raw:
                raw[key] = (*b[3:], o, b[0])
    got = spark_rows(lake.raw_load_conflicts(spark, folder),
                     ["msg_offset", "row_index", "series", "timestamp", "first_offset", "first_index"])
    assert_same_rows(got, conflicts, 2)
    want = [(*k, *v) for k, v in raw.items()]
    cols = ["series", "timestamp", *bm.VALUES, "msg_offset", "row_index"]
    assert_same_rows(spark_rows(lake.ingest_batches(spark, folder), cols), want, 2)


def test_ingest_rerun_changes_nothing(spark, sf01, tmp_path):
    from tickvault.sinks.lake import LakeLayout
    from tickvault.sources.tables import table_path
    layout = LakeLayout(str(tmp_path / "ingest"))
    lake.run_ingest(spark, table_path(sf01, "bar_messages"), layout)
    first = sorted(spark_rows(lake.read_raw(spark, layout), ["series", "timestamp", "msg_offset"]))
    files = sorted(p.name for p in (tmp_path / "ingest" / "lake").rglob("*.csv"))
    lake.run_ingest(spark, table_path(sf01, "bar_messages"), layout)
    assert sorted(spark_rows(lake.read_raw(spark, layout), ["series", "timestamp", "msg_offset"])) == first
    assert sorted(p.name for p in (tmp_path / "ingest" / "lake").rglob("*.csv")) == files


FEATURE_COLS = ["series", "timestamp", "year", "month", "day", "open", "high", "low", "close", "volume",
                "price_avg", "price_change", "moving_avg", "volatility", "future_close"]


def test_daily_and_backfill_features(spark, folder):
    landed = bm.landing(folder)
    latest = max(dt.date(y, m, d) for (s, y, m, d) in landed)
    day_parts = {k for k in landed if dt.date(*k[1:]) == latest}
    got = spark_rows(lake.daily_features(spark, folder), FEATURE_COLS)
    assert_same_rows(got, bm.lake_features(folder, day_parts), 2, rel=1e-9)
    import duckdb
    held = set(duckdb.sql(f"SELECT DISTINCT series, year, month, day FROM "
                          f"read_parquet('{folder}/warehouse_features.parquet')").fetchall())
    pending = {k for k in landed if k not in held}
    got = spark_rows(lake.lake_backfill_features(spark, folder), FEATURE_COLS)
    assert_same_rows(got, bm.lake_features(folder, pending), 2, rel=1e-9)


def test_ingest_quarantine(spark, folder):
    want = []
    for o, s, p, m in bm.messages(folder):
        for b in bm.bars(m):
            if b[2] is None:
                want.append((o, b[0], s, b[1], None, "bad_timestamp"))
            elif any(v is None for v in b[3:]):
                want.append((o, b[0], s, b[1], b[2], "missing_value"))
    got = spark_rows(lake.ingest_quarantine(spark, folder),
                     ["msg_offset", "row_index", "series", "ts_text", "timestamp", "reason"])
    assert_same_rows(got, want, 2)


def test_lake_backfill_rerun_finds_nothing(spark, sf01, tmp_path):
    from tickvault.sinks.lake import LakeLayout
    from tickvault.sources.tables import read_table, table_path
    layout = LakeLayout(str(tmp_path / "ingest"))
    lake.run_ingest(spark, table_path(sf01, "bar_messages"), layout)
    held = [read_table(spark, sf01, "warehouse_features")]
    wh, pr = str(tmp_path / "warehouse"), str(tmp_path / "processed")
    first = lake.run_lake_backfill(spark, layout, held, wh, pr).count()
    assert first > 0
    assert lake.run_lake_backfill(spark, layout, held, wh, pr).count() == first
    assert spark.read.parquet(pr).count() == first
