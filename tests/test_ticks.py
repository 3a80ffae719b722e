"""Tick queries against a brute-force model, plus crafted odd messages."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from tickvault.functions.ticks import decode_ticks
from tickvault.functions.timetext import format_time, parse_time_text
from tests import tickmodel as tm
from tests.conftest import assert_same_rows, data_root, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


# Made-up tick payloads covering each rejection rule and the unusual valid forms.
CRAFTED = [
    '{"timestamp": "2024-12-03 10:00:01", "close": 2834.12}',
    '{"close": " 12.5 ", "timestamp": "2024-12-3 9:5:7", "extra": 1}',
    '{"timestamp": "2024-12-03 10:00:01", "close": "1e-3"}',
    '{"timestamp": "2024-12-03 10:00:01", "close": 7}',
    '{"timestamp": "2024-12-03 10:00:01", "close": 1, "close": "x"}',
    None, '{bad', '[1, 2]', '"text"', 'plain text', '{"timestamp": "2024-12-03 10:00:01", "close": 1',
    '{}', '{"close": 5}',
    '{"timestamp": 1733220001, "close": 5}', '{"timestamp": "2024-12-03T10:00:01", "close": 5}',
    '{"timestamp": "03/12/2024 10:00:01", "close": 5}', '{"timestamp": "2024-12-03 10:00:01.5", "close": 5}',
    '{"timestamp": "2024-02-30 10:00:01", "close": 5}', '{"timestamp": "2024-12-03 24:00:00", "close": 5}',
    '{"timestamp": "", "close": 5}', '{"timestamp": null, "close": 5}', '{"timestamp": "2024-12-03 10:00:60", "close": 5}',
    '{"timestamp": "2024-12-03 10:00:01"}',
    '{"timestamp": "2024-12-03 10:00:01", "close": null}', '{"timestamp": "2024-12-03 10:00:01", "close": NaN}',
    '{"timestamp": "2024-12-03 10:00:01", "close": Infinity}', '{"timestamp": "2024-12-03 10:00:01", "close": -Infinity}',
    '{"timestamp": "2024-12-03 10:00:01", "close": "x"}', '{"timestamp": "2024-12-03 10:00:01", "close": "N/A"}',
    '{"timestamp": "2024-12-03 10:00:01", "close": "NaN"}', '{"timestamp": "2024-12-03 10:00:01", "close": true}',
    '{"timestamp": "2024-12-03 10:00:01", "close": [1]}', '{"timestamp": "2024-12-03 10:00:01", "close": 1e400}',
    '{"timestamp": "2024-12-03 10:00:01", "close": "0x10"}',
]


def test_crafted_messages(spark):
    from tickvault.operators.ticks import decoded
    rows = [(i, "S", dt.datetime(2024, 12, 3, 10, 0, i % 60), v) for i, v in enumerate(CRAFTED)]
    df = spark.createDataFrame(rows, "msg_offset long, series string, received_at timestamp_ntz, value string")
    got = {r.msg_offset: (r.reason, r.timestamp, r.close) for r in decoded(df).collect()}
    for i, v in enumerate(CRAFTED):
        want = tm.check(v)
        if want[0] is not None:
            assert got[i][0] == want[0], (v, got[i])
        else:
            assert got[i] == want, (v, got[i])


def test_small_chunks_give_the_same_windows(spark, sf001):
    from tickvault.operators import sequence, ticks as T
    from tickvault.sources.tables import read_table
    good = T.valid(read_table(spark, sf001, "tick_messages"))
    positioned = T.arrival_positions(good)
    small = sequence.trailing_values(positioned, ["series"], "position", "close", 32, "closes", chunk_rows=40)
    got = spark_rows(small, ["msg_offset", "series", "timestamp", "closes"])
    assert_same_rows(got, tm.windows(sf001), 1)


def test_text_that_is_not_one_json_object_is_rejected(spark):
    # made-up values for the test
    good = '{"timestamp": "2024-12-03 10:00:01", "close": 1.5}'
    bad = [good.replace('"', "'"), good + " junk", good + "}", good + good, "[" + good + "]", good + ",0"]
    rows = spark.createDataFrame(list(enumerate([good, f" {good} ", *bad])), "n int, value string")
    got = [r["reason"] for r in decode_ticks(rows).orderBy("n").collect()]
    assert got == [None, None] + ["not_json"] * len(bad)


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # This hour was skipped in New York.
        rows = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-3-10 2:30:60",)], "t string")
        got = [r[0] for r in rows.select(format_time(parse_time_text("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-03-10 02:30:00", None]


def test_times_are_parsed_once_where_ticks_are_filtered(spark):
    rows = spark.createDataFrame([("A", '{"timestamp": "2024-12-01 00:00:07", "close": 1.5}')], "series string, value string")
    good = decode_ticks(rows).where("reason is null")
    assert good._jdf.queryExecution().optimizedPlan().toString().count("[0-9]{4}-") == 1
