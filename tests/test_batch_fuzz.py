"""Property test: unpacking and describing batch messages agree with the Python model."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tickvault.operators import lake as L
from tests import batchmodel as bm

VALUES = ["open", "high", "low", "close", "volume"]

# Generated (made-up) column-major slices: keys start anywhere and may skip,
# values may be NaN or missing, timestamps may be unpadded or invalid.
ts_text = st.one_of(
    st.builds(lambda m, d, h, mi, pad: (f"2024-{m:02d}-{d:02d} {h:02d}:{mi:02d}:00" if pad
                                        else f"2024-{m}-{d} {h}:{mi}:0"),
              st.integers(1, 12), st.integers(1, 31), st.integers(0, 23), st.integers(0, 59), st.booleans()),
    st.sampled_from(["2024-11-05T10:00:00", "bad", "2024-02-30 00:00:00"]),
)
number = st.one_of(st.floats(allow_nan=False, allow_infinity=False, width=64), st.just(float("nan")))


@st.composite
def message(draw):
    start = draw(st.integers(0, 5000))
    n = draw(st.integers(0, 25))
    keys = sorted(set(start + k for k in draw(st.lists(st.integers(0, 40), min_size=n, max_size=n))))
    payload = {"timestamp": {str(k): draw(ts_text) for k in keys}}
    for name in VALUES:
        payload[name] = {str(k): draw(number) for k in keys if draw(st.integers(0, 9)) > 0}
    items = list(payload.items())
    text = "{" + ", ".join(
        f'"{c}": ' + "{" + ", ".join(
            f'"{k}": ' + (json.dumps(v) if isinstance(v, str) else ("NaN" if math.isnan(v) else repr(v)))
            for k, v in sorted(m.items(), key=lambda kv: kv[0])) + "}"
        for c, m in items) + "}"
    return text


@settings(max_examples=6, deadline=None)
@given(st.lists(message(), min_size=3, max_size=12))
def test_unpack_and_manifest_match_model(spark, texts):
    rows = [(i, "S%d" % (i % 2), dt.datetime(2024, 11, 1), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "msg_offset long, series string, published_at timestamp_ntz, value string")
    parsed = L.with_payload(df)
    got = sorted((r.msg_offset, r.row_index, r.timestamp, *[r[c] for c in VALUES])
                 for r in L.bars_of(parsed).collect())
    want = []
    for i, t in enumerate(texts):
        for b in bm.bars(json.loads(t)):
            want.append((i, b[0], b[2], *b[3:]))
    assert got == sorted(want)
    man = {r.msg_offset: (r.n_rows, r.first_index, r.last_index, r.first_timestamp, r.last_timestamp)
           for r in L.manifest(parsed).collect()}
    for i, t in enumerate(texts):
        b = bm.bars(json.loads(t))
        expect = (len(b), b[0][0], b[-1][0], b[0][2], b[-1][2]) if b else (0, None, None, None, None)
        assert man[i] == expect
