"""A publisher that stops anywhere and starts again sends everything once, in order."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickvault.plans import history
from tickvault.sinks import outbox


@pytest.fixture
def bars(spark):
    # made-up history rows: two slices and a bit of A, one short slice of B, with a missing price
    start = dt.datetime(2024, 1, 1)
    rows = [(i, "A" if i < 3000 else "B", start + dt.timedelta(minutes=i), *[float(i)] * 4, None if i == 7 else 1.0) for i in range(3010)]
    return spark.createDataFrame(rows, "row_id long, series string, timestamp timestamp_ntz, open double, high double, low double, "
                                       "close double, volume double")


def test_slices_are_sent_once_whatever_was_noted(spark, bars, tmp_path, monkeypatch):
    topic, log = str(tmp_path / "topic"), str(tmp_path / "log")
    history.send_batches(bars.where("row_id < 1440"), topic, log, 0)
    os.rename(log, str(tmp_path / "lost"))  # it broke off before noting anything
    history.send_batches(bars, topic, log, 1)
    monkeypatch.setattr(outbox, "publish", lambda *a, **k: pytest.fail("sent again"))
    history.send_batches(bars, topic, log, 2)
    got = spark.read.parquet(topic)
    assert sorted((r["series"], r["slice_index"], r["n_rows"], r["run"]) for r in got.collect()) == [
        ("A", 0, 1440, 0), ("A", 1, 1440, 1), ("A", 2, 120, 1), ("B", 0, 10, 1)]
    want = {(r["series"], r["slice_index"]): r["value"] for r in history.batch_messages_of(bars).collect()}
    assert {(r["series"], r["slice_index"]): r["value"] for r in got.collect()} == want


def test_tick_messages_resume_in_the_same_way(spark, bars, tmp_path):
    topic, log = str(tmp_path / "topic"), str(tmp_path / "log")
    history.send_ticks(bars.where("row_id % 3 = 0"), topic, log, 0)
    history.send_ticks(bars, topic, log, 1)
    history.send_ticks(bars, topic, log, 2)
    rows = spark.read.parquet(topic).collect()
    assert sorted((r["row_id"], r["run"]) for r in rows) == [(i, int(i % 3 != 0)) for i in range(3010)]
    assert {r["value"] for r in rows} == {r["value"] for r in history.tick_messages_of(bars).collect()}


def test_an_empty_history_sends_nothing(spark, bars, tmp_path):
    history.send_batches(bars.limit(0), str(tmp_path / "topic"), str(tmp_path / "log"), 0)
    assert not os.listdir(tmp_path)
