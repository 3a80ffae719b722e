"""Warehouse reads, the split and the models."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvault.models import training as M
from tickvault.models.trees import LEVELS
from tickvault.plans import training as tr
from tests.conftest import compare_with_sql, data_root, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


WAREHOUSE_COLS = ["series", "timestamp", "open", "high", "low", "close", "volume", "price_avg", "price_change",
                  "moving_avg", "volatility", "future_close", "year", "month", "day"]


def test_month_reads_match_sql(spark, folder):
    compare_with_sql(tr.warehouse_latest_month(spark, folder), folder, tr.WAREHOUSE_LATEST_MONTH_SQL,
                     WAREHOUSE_COLS, 2)
    from tests.conftest import duck_rows
    nulls = duck_rows(folder, tr.WAREHOUSE_LATEST_MONTH_SQL.replace(
        "SELECT * FROM rows", "SELECT count(*) AS n FROM rows WHERE moving_avg IS NULL OR price_avg IS NULL "
        "OR price_change IS NULL OR volatility IS NULL"), ["n"])[0][0]
    if nulls:
        with pytest.raises(Exception):
            tr.assemble_training_rows(spark, folder).collect()
    else:
        compare_with_sql(tr.assemble_training_rows(spark, folder), folder, tr.ASSEMBLE_TRAINING_ROWS_SQL,
                         ["series", "timestamp", "features", "label"], 2)
    compare_with_sql(tr.train_test_split(spark, folder), folder, tr.TRAIN_TEST_SPLIT_SQL,
                     ["series", "timestamp", "split"], 2)


def test_given_month_and_partition_pruning(spark, sf01):
    rows = tr.warehouse_latest_month(spark, sf01, 2024, 8)
    assert {(r.year, r.month) for r in rows.select("year", "month").distinct().collect()} == {(2024, 8)}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "year" in plan


def test_split_is_stable_and_near_a_fifth(spark, sf01):
    a = spark_rows(tr.train_test_split(spark, sf01).repartition(7), ["series", "timestamp", "split"])
    b = spark_rows(tr.train_test_split(spark, sf01).coalesce(1), ["series", "timestamp", "split"])
    assert sorted(a) == sorted(b)
    # made-up keys: many rows so the share is tight
    rows = [("S%d" % (i % 13), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)) for i in range(20000)]
    df = spark.createDataFrame(rows, "series string, timestamp timestamp_ntz")
    share = df.where(M.split_label() == "test").count() / len(rows)
    assert abs(share - 0.2) <= 0.01


def test_null_feature_fails(spark):
    from pyspark.errors import PySparkException
    df = spark.createDataFrame(
        [("S", dt.datetime(2024, 1, 1), 1.0, 1.0, None, 1.0, 2.0)],
        "series string, timestamp timestamp_ntz, price_avg double, price_change double, moving_avg double, "
        "volatility double, future_close double")
    with pytest.raises(Exception):
        M.training_rows(df).collect()


def _made_up_month(spark, n=600):
    # made-up warehouse rows whose label is a known function of the features
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        pa, pc, ma, vol = (rnd.uniform(10, 20), rnd.uniform(-1, 1), rnd.uniform(10, 20), rnd.uniform(0, 2))
        rows.append(("S", dt.datetime(2024, 3, 1) + dt.timedelta(minutes=i), pa, pc, ma, vol, pa + 2 * pc, 2024, 3))
    return spark.createDataFrame(rows, "series string, timestamp timestamp_ntz, price_avg double, "
                                       "price_change double, moving_avg double, volatility double, "
                                       "future_close double, year int, month int")


def test_monthly_model_learns_and_reloads(spark, tmp_path):
    rows = _made_up_month(spark)
    model, train, test = M.fit_month(rows, rounds=20)
    preds = model.transform(test)
    assert M.rmse(preds) < 1.0
    labels = [r.label for r in test.select("label").collect()]
    spread = math.sqrt(sum((x - sum(labels) / len(labels)) ** 2 for x in labels) / len(labels))
    assert M.rmse(preds) < spread / 2
    path = str(tmp_path / "model")
    M.save_model(model, path)
    again = M.load_model(path).transform(test).select("series", "timestamp", "prediction").collect()
    first = preds.select("series", "timestamp", "prediction").collect()
    assert sorted(again) == sorted(first)


def test_bar_windows_brute_force(spark, sf001):
    import duckdb
    from tickvault.sources.tables import read_table
    from tests.conftest import assert_same_rows
    from tickvault.plans.history import CLEAN_BARS_SQL
    clean = duckdb.sql(f"WITH minute_bars AS (SELECT * FROM read_parquet('{sf001}/minute_bars.parquet')) "
                       f"SELECT series, \"timestamp\", \"close\" FROM ({CLEAN_BARS_SQL}) ORDER BY series, \"timestamp\"").fetchall()
    by = {}
    for s, t, c in clean:
        by.setdefault(s, []).append((t, c))
    want = []
    for s, rows in by.items():
        for i in range(31, len(rows) - 1):
            want.append((s, rows[i][0], [c for _, c in rows[i - 31: i + 1]], rows[i + 1][1]))
    got = spark_rows(tr.bar_windows(read_table(spark, sf001, "minute_bars")), ["series", "timestamp", "closes", "label"])
    assert_same_rows(got, want, 2)


def test_lookback_forecaster_reloads(spark, sf001, tmp_path):
    from tickvault.sources.tables import read_table
    windows = tr.bar_windows(read_table(spark, sf001, "minute_bars"))
    model = M.fit_lookback(windows, rounds=5)
    path = str(tmp_path / "fc")
    M.save_model(model, path)
    a = M.score_windows(model, windows).select("series", "timestamp", "prediction").collect()
    b = M.score_windows(M.load_model(path), windows).select("series", "timestamp", "prediction").collect()
    assert sorted(a) == sorted(b)
    assert all(math.isfinite(r.prediction) for r in a)


def test_no_bar_is_on_both_sides_of_a_split_by_time(spark, sf001):
    from tickvault.sources.tables import read_table
    windows = tr.bar_windows(read_table(spark, sf001, "minute_bars"))
    times = sorted(r["timestamp"] for r in windows.select("timestamp").collect())
    border = times[len(times) // 2]
    train, test = M.split_by_time(windows, str(border))
    columns = ["series", "first_timestamp", "timestamp", "label_timestamp"]
    rows = spark_rows(windows, columns)
    assert all(first < newest < label for _, first, newest, label in rows)
    assert sorted(spark_rows(train, columns)) == sorted(r for r in rows if r[3] < border)
    assert sorted(spark_rows(test, columns)) == sorted(r for r in rows if r[1] >= border)
    assert 0 < train.count() + test.count() < len(rows)


def test_forecaster_query_scores_every_window(spark, sf001):
    got = tr.fit_lookback_model(spark, sf001, rounds=2).collect()
    from tickvault.sources.tables import read_table
    want = spark_rows(tr.bar_windows(read_table(spark, sf001, "minute_bars")), ["series", "timestamp", "label"])
    assert sorted((r.series, r.timestamp, r.label) for r in got) == sorted(want)
    mean = sum(r.label for r in got) / len(got)
    assert sum((r.prediction - r.label) ** 2 for r in got) < 0.5 * sum((r.label - mean) ** 2 for r in got)


def test_holdout_rmse_law(spark):
    # the held-out predictions of a fit give exactly the reported error
    rows = _made_up_month(spark, 400)
    model, train, test = M.fit_month(rows, rounds=8)
    preds = model.transform(test).select("label", "prediction").collect()
    by_hand = math.sqrt(sum((p.prediction - p.label) ** 2 for p in preds) / len(preds))
    assert math.isclose(M.rmse(model.transform(test)), by_hand, rel_tol=1e-12)
    again, _, test2 = M.fit_month(rows, rounds=8)
    assert sorted(again.transform(test2).select("prediction").collect()) == sorted(
        model.transform(test).select("prediction").collect())
    assert train.count() + test.count() == rows.count()


def test_warehouse_drift_matches_sql(spark, folder):
    cols = ["series", "year", "month", "n_rows"]
    for c in ["price_avg", "price_change", "moving_avg", "volatility"]:
        cols += [f"{c}_mean", f"{c}_sd", f"{c}_mean_change"]
    compare_with_sql(tr.warehouse_drift(spark, folder), folder, tr.WAREHOUSE_DRIFT_SQL, cols, 3, rel=1e-7)


def test_positions_of_a_window_share_the_levels_of_the_closes(spark):
    # made-up closes 0, 1, 2, ... in windows of 4
    windows = spark.range(997).select(F.transform(F.sequence(F.col("id"), F.col("id") + 3), lambda x: x.cast("double")).alias("closes"))
    data = M.as_vector(windows, "closes", "window")
    scaling = M.scaler("standard", "window", "scaled").fit(data)
    levels = M.window_levels(data, scaling)
    closes = levels * np.array(scaling.std)[:, None] + np.array(scaling.mean)[:, None]
    assert levels.shape == (4, LEVELS)
    assert np.allclose(closes, closes[0])
    assert np.allclose(closes[0], (np.arange(LEVELS) + 0.5) / LEVELS * 1000, atol=5)
