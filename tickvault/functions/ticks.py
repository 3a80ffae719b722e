"""Tick message codec: decode, validate with a reason, and encode.

A tick message value is a JSON object ``{"timestamp": "...", "close": ...}``.
It is accepted when the timestamp is valid text (see ``timetext``) and the
close is a finite number, given either as a JSON number or as a JSON string
whose trimmed text is a decimal number. Everything is built-in JSON and
regular-expression functions, so validation stays inside whole-stage codegen.

Rejections carry the first failing check, in this order:

* ``not_json``      - null, not parseable, or not a JSON object
* ``no_timestamp``  - the key is absent
* ``bad_timestamp`` - not valid timestamp text (numbers, nulls and nested
  values are not text of that form)
* ``no_close``      - the key is absent
* ``bad_close``     - null, non-numeric text, NaN, infinite or another type
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.staging import with_computed
from tickvault.functions.timetext import format_time, parse_time_text

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same, allowing white space around the number.
DECIMAL_PATTERN_PADDED = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Reasons, in the order they are checked.
REJECT_REASONS = ("not_json", "no_timestamp", "bad_timestamp", "no_close", "bad_close")

# Parsing as a map of strings keeps the key set (absent vs null) and turns any
# JSON value into text: strings as themselves, numbers and nested values as
# JSON text. NaN and Infinity literals are accepted as numbers. In an array with
# an empty object behind it, text after the object breaks the parse or adds elements.
_AS_MAPS = "array<map<string,string>>"

_STRICT = {"allowSingleQuotes": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_close_text(text) -> Column:
    """Decimal text (trimmed of white space) to a finite double, else null.

    ``text`` should be a column reference: it is used more than once.
    """
    c = _col(text)
    value = F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast("double")
    return F.when(
        c.rlike(DECIMAL_PATTERN_PADDED) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))),
        value,
    )


def decode_ticks(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` (null for a valid tick), ``timestamp`` and ``close``.

    The work is staged as successive projections so that each expensive step
    (JSON parsing, pattern matching) runs once per record and later steps
    only refer to its output columns.
    """
    parsed = with_computed(df, {"_maps": F.from_json(F.concat(F.lit("["), value_col, F.lit(",{}]")), _AS_MAPS, _STRICT)})
    alone = (F.size("_maps") == 2) & (F.size(F.get("_maps", F.lit(1))) == 0)
    keys, last = F.map_keys("_fields"), F.reverse(F.map_values("_fields"))
    # Of repeated keys the last one counts.
    texts = with_computed(parsed.select(*df.columns, F.when(alone, F.get("_maps", F.lit(0))).alias("_fields")), {
        "_has_ts": F.array_contains(keys, "timestamp"),
        "_has_close": F.array_contains(keys, "close"),
        "_ts_text": F.get(last, F.array_position(F.reverse(keys), "timestamp") - 1),
        "_close_text": F.get(last, F.array_position(F.reverse(keys), "close") - 1),
    })
    values = with_computed(texts.select(*df.columns, F.col("_fields").isNull().alias("_not_json"), "_has_ts", "_has_close",
                                        "_ts_text", "_close_text"), {
        "timestamp": parse_time_text("_ts_text"),
        "close": parse_close_text("_close_text"),
    })
    reason = (
        F.when(F.col("_not_json"), F.lit("not_json"))
        .when(~F.col("_has_ts"), F.lit("no_timestamp"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(~F.col("_has_close"), F.lit("no_close"))
        .when(F.col("close").isNull(), F.lit("bad_close"))
    )
    return values.select(*df.columns, reason.alias("reason"), "timestamp", "close")


def encode_tick(ts, close) -> Column:
    """Encode a timestamp and close as the tick JSON object.

    ``close`` is a JSON number, ``null`` for a missing close and the literal
    ``NaN`` for NaN (the JSON writer quotes NaN, which is undone here).
    """
    payload = F.struct(format_time(ts).alias("timestamp"), _col(close).alias("close"))
    text = F.to_json(payload, {"ignoreNullFields": "false"})
    return F.regexp_replace(text, r'"close":"(NaN|-?Infinity)"', '"close":$1')
