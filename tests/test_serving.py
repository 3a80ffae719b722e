"""Serving queries against their SQL statements."""

from __future__ import annotations

import pytest

from tickvault.plans import serving
from tests.conftest import compare_with_sql, data_root, spark_rows, duck_rows

CASES = [
    (serving.serving_current_rows, serving.SERVING_CURRENT_ROWS_SQL,
     ["table_name", "series", "row_key", "timestamp", "close", "put_id"], 3),
    (serving.latest_point, serving.LATEST_POINT_SQL, ["table_name", "series", "timestamp", "close"], 2),
    (serving.recent_points, serving.RECENT_POINTS_SQL, ["table_name", "series", "rank", "timestamp", "close"], 3),
    (serving.live_values, serving.LIVE_VALUES_SQL,
     ["series", "real_timestamp", "real_close", "pred_timestamp", "pred_close"], 1),
    (serving.actual_vs_predicted, serving.ACTUAL_VS_PREDICTED_SQL,
     ["series", "timestamp", "actual_close", "predicted_close"], 2),
    (serving.forecast_error_daily, serving.FORECAST_ERROR_DAILY_SQL,
     ["series", "date", "n_pairs", "mae", "rmse", "bias"], 2),
    (serving.forecast_coverage, serving.FORECAST_COVERAGE_SQL,
     ["series", "date", "n_real", "n_forecast", "coverage"], 2),
    (serving.forecast_lead_time, serving.FORECAST_LEAD_TIME_SQL,
     ["series", "date", "n_pairs", "mean_lead_seconds", "min_lead_seconds", "max_lead_seconds"], 2),
]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.mark.parametrize("query,sql,cols,key_len", CASES, ids=[c[0].__name__ for c in CASES])
def test_serving_matches_sql(spark, folder, query, sql, cols, key_len):
    compare_with_sql(query(spark, folder), folder, sql, cols, key_len, rel=1e-9)


def test_chart_payload(spark, folder):
    recent = duck_rows(folder, serving.RECENT_POINTS_SQL, ["table_name", "series", "rank", "timestamp", "close"])
    series = {r[0] for r in duck_rows(folder, "SELECT DISTINCT series FROM serving_puts", ["series"])}
    want = {s: ([], []) for s in series}
    for table, s, rank, ts, close in sorted(recent, key=lambda r: r[3]):
        want[s][0 if table == "real_stream" else 1].append((ts, close))
    got = {r.series: ([tuple(p) for p in r.data], [tuple(p) for p in r.predict_data])
           for r in serving.chart_payload(spark, folder).collect()}
    assert got == want


def test_price_cells_round_trip(spark):
    from pyspark.sql import functions as F
    from tickvault.functions.cells import decode_price_cell, encode_price_cell
    values = [101.23, 1.5e-05, 12345678.9, -0.0, 3e300, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "price double")
    out = df.select("price", decode_price_cell(encode_price_cell("price")).alias("back")).collect()
    for r in out:
        if r.price is None or r.price != r.price:
            assert r.back is None
        else:
            assert r.back == r.price
