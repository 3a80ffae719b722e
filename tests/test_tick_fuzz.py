"""Property test: the tick decoder agrees with the plain-Python model on generated payloads."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tickvault.operators.ticks import decoded
from tests import tickmodel as tm

# Generated (made-up) tick payloads: well-formed and broken timestamps and closes.
digits = st.integers(min_value=0, max_value=99)
ts_text = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s, pad: (f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" if pad
                                              else f"{y}-{mo}-{d} {h}:{mi}:{s}"),
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61), st.booleans()),
    st.sampled_from(["", "2024-12-03T10:00:01", "03/12/2024 10:00:01", "2024-12-03 10:00:01.5",
                     "12345-01-01 00:00:00", " 2024-12-03 10:00:01", "2024-12-03  10:00:01"]),
)
close_value = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.integers(min_value=-10**20, max_value=10**20),
    st.builds(lambda f, pad: f"{pad}{f!r}{pad}", st.floats(allow_nan=False, allow_infinity=False),
              st.sampled_from(["", " ", "\t"])),
    st.sampled_from(["x", "N/A", "NaN", "Infinity", "1e400", "", "1.", ".5", "+3", "-0", "1e-3", "0x10",
                     None, True, [1], {"a": 1}]),
)


def _payload(ts, close, keys, extra):
    obj = {}
    if "timestamp" in keys:
        obj["timestamp"] = ts
    if "close" in keys:
        obj["close"] = close
    if extra:
        obj["volume"] = 1
    return json.dumps(obj)


payloads = st.one_of(
    st.builds(_payload, ts_text, close_value,
              st.sampled_from([("timestamp", "close"), ("close",), ("timestamp",), ()]), st.booleans()),
    st.sampled_from(['{"timestamp": "2024-12-03 10:00:01", "close": NaN}', "{bad", "[1]", "null", "3"]),
    st.text(max_size=30),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(payloads, min_size=50, max_size=200))
def test_decoder_matches_model(spark, values):
    rows = [(i, "S", dt.datetime(2024, 12, 3), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_offset long, series string, received_at timestamp_ntz, value string")
    got = {r.msg_offset: (r.reason, r.timestamp, r.close) for r in decoded(df).collect()}
    for i, v in enumerate(values):
        want = tm.check(v)
        if want[0] is None:
            assert got[i] == want, v
        else:
            assert got[i][0] == want[0], (v, got[i])
