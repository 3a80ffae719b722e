"""Sink rules: partition overwrite, keyed append, and daily reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tickvault.sinks import tables
from tickvault.sinks.tables import append_new_keys, overwrite_partitions
from tickvault.sinks.topics import publish


def _day_rows(spark, day, values):
    rows = [("S", dt.datetime(2024, 12, day, 0, i), float(v), 2024, 12, day) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, timestamp timestamp_ntz, close double, year int, month int, day int")


def test_overwrite_replaces_only_given_days(spark, tmp_path):
    path = str(tmp_path / "wh")
    parts = ["series", "year", "month", "day"]
    overwrite_partitions(_day_rows(spark, 1, [1, 2, 3]).unionByName(_day_rows(spark, 2, [4, 5])), path, parts)
    overwrite_partitions(_day_rows(spark, 1, [9]), path, parts)
    got = sorted((r.day, r.close) for r in spark.read.parquet(path).collect())
    assert got == [(1, 9.0), (2, 4.0), (2, 5.0)]


def test_append_new_keys_skips_stored_keys(spark, tmp_path):
    path = str(tmp_path / "processed")
    first = _day_rows(spark, 1, [1, 2]).drop("year", "month", "day")
    stored = _day_rows(spark, 2, [7]).drop("year", "month", "day")
    append_new_keys(spark, first, path, ["series", "timestamp"], stored=[stored])
    again = _day_rows(spark, 1, [5, 6, 7]).drop("year", "month", "day")
    added = append_new_keys(spark, again, path, ["series", "timestamp"]).count()
    assert added == 1
    got = sorted(r.close for r in spark.read.parquet(path).collect())
    assert got == [1.0, 2.0, 7.0]


def test_daily_features_rerun_replaces_the_day(spark, sf01, tmp_path):
    from tickvault.plans import lake
    from tickvault.sinks.lake import LakeLayout
    from tickvault.sources.tables import table_path
    layout = LakeLayout(str(tmp_path / "ingest"))
    lake.run_ingest(spark, table_path(sf01, "bar_messages"), layout)
    day = lake.latest_landed_day(spark, layout)
    wh, pr = str(tmp_path / "warehouse"), str(tmp_path / "processed")
    first = lake.run_daily_features(spark, layout, day, wh, pr).count()
    second = lake.run_daily_features(spark, layout, day, wh, pr).count()
    assert first == second > 0
    assert spark.read.parquet(wh).count() == first
    assert spark.read.parquet(pr).count() == first


def test_replaced_partitions_lose_old_rows_without_new_ones(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "series string, price double, day int"
    cols = ["series", "day"]
    first = spark.createDataFrame([("007", 1.0, 1), ("007", 2.0, 2), ("a b:c", 3.0, 1)], schema)
    stored = first.schema
    tables.replace_partitions(first, path, first, cols, stored)
    # Both series of day 1 are processed again, and only one still has a row.
    again = spark.createDataFrame([("007", 9.0, 1)], schema)
    tables.replace_partitions(again, path, first.where("day = 1"), cols, stored)
    got = {tuple(r) for r in tables.read_or_empty(spark, path, stored).collect()}
    assert got == {("007", 9.0, 1), ("007", 2.0, 2)}


def test_only_a_missing_path_reads_as_no_table(spark, tmp_path):
    assert tables.read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises((PySparkException, Py4JJavaError)):
        tables.read_if_exists(spark, str(tmp_path))


def test_a_busy_instrument_is_published_in_several_ordered_files(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("if(id % 10 = 0, 'B', 'A') AS series", "id AS n", "string(id) AS value")
    # Adaptive execution would join files as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish(rows, str(tmp_path / "topic"), ["n"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [[r["n"] for r in spark.read.parquet(str(p)).where("series = 'A'").collect()]
             for p in sorted((tmp_path / "topic").glob("part-*"))]
    files = [f for f in files if f]
    assert len(files) > 1
    assert [n for f in files for n in f] == [n for n in range(40_000) if n % 10]
