"""The bucketed ordering operators against brute force, with one hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickvault.operators.sequence import ordered_positions, prior_max, trailing_values


def _rows(n=3000, seed=7):
    # made-up rows: key "HOT" holds most of them; order values repeat within a key
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        out.append((i, key, rnd.randrange(0, 500), float(rnd.randrange(-1000, 1000))))
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "id long, key string, t long, v double")


def _brute(rows):
    by = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by.setdefault(r[1], []).append(r)
    return by


def test_positions_windows_and_prior_max(spark):
    rows = _rows()
    df = _df(spark, rows)
    pos = ordered_positions(df, ["key"], ["t", "id"], "p", partitions=5)
    got = {r.id: r.p for r in pos.collect()}
    want = {}
    for key, rs in _brute(rows).items():
        for i, r in enumerate(rs):
            want[r[0]] = i
    assert got == want

    wins = trailing_values(pos, ["key"], "p", "v", 5, "w", chunk_rows=16)
    got = {r.id: list(r.w) for r in wins.collect()}
    want = {}
    for key, rs in _brute(rows).items():
        for i in range(4, len(rs)):
            want[rs[i][0]] = [x[3] for x in rs[i - 4: i + 1]]
    assert got == want

    pm = prior_max(df, ["key"], ["t", "id"], {"v": "before", "id": "prev_id_max"}, chunk_rows=16)
    got = {r.id: (r.before, r.prev_id_max) for r in pm.collect()}
    want = {}
    for key, rs in _brute(rows).items():
        best, best_id = None, None
        for r in rs:
            want[r[0]] = (best, best_id)
            best = r[3] if best is None else max(best, r[3])
            best_id = r[0] if best_id is None else max(best_id, r[0])
    assert got == want


def test_positions_without_checkpoint(spark):
    rows = _rows(500, seed=3)
    pos = ordered_positions(_df(spark, rows), ["key"], ["t", "id"], "p", checkpoint_input=False)
    assert sorted(r.p for r in pos.where("key = 'HOT'").collect()) == list(range(sum(r[1] == "HOT" for r in rows)))


def test_positions_for_any_partition_count(spark):
    rows = _rows(400, seed=11)
    want = {}
    for key, rs in _brute(rows).items():
        for i, r in enumerate(rs):
            want[r[0]] = i
    for n in (1, 3, 50):
        pos = ordered_positions(_df(spark, rows), ["key"], ["t", "id"], "p", checkpoint_input=False, partitions=n)
        assert {r.id: r.p for r in pos.collect()} == want


def test_aggregates_over_the_rows_of_each_window(spark):
    rows = spark.range(40).select(F.lit("k").alias("key"), F.col("id").alias("p"), (F.col("id") * 2).alias("v"))
    got = trailing_values(rows, ["key"], "p", "v", 5, "w", chunk_rows=16, also={"low": F.min("v"), "high": F.max("v")}).collect()
    assert len(got) == 36
    assert all((r["low"], r["high"]) == (r["w"][0], r["w"][-1]) == (2 * r["p"] - 8, 2 * r["p"]) for r in got)
