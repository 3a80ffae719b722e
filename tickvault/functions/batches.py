"""Batch message codec: column-major JSON slices of bars.

A batch message value is ``{"timestamp": {"11520": "2024-11-01 00:00:00", ...},
"open": {...}, "high": {...}, "low": {...}, "close": {...}, "volume": {...}}``:
one map per column, keyed by the bar's row index as decimal text. Row indices
continue across an instrument's messages. Prices are JSON numbers and a missing
value is the literal ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.functions.timetext import format_time
from tickvault.schemas import BATCH_PAYLOAD


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(value, timestamps_only: bool = False) -> Column:
    """Parse a message value into a struct of six maps.

    With ``timestamps_only`` only the timestamp map is built; the parser skips
    the value maps, which message-level work (counts, first and last bar)
    does not need.
    """
    schema = BATCH_PAYLOAD
    if timestamps_only:
        schema = T.StructType([BATCH_PAYLOAD["timestamp"]])
    return F.from_json(_col(value), schema)


def clean_number(c: Column) -> Column:
    """NaN as null: both mean a missing value in a message."""
    return F.when(~F.isnan(c), c)


def bar_count(payload) -> Column:
    """Number of bars: keys of the timestamp map (0 for an empty or absent map)."""
    return F.coalesce(F.size(_col(payload).getField("timestamp")), F.lit(0)).cast("int")


def pack_slice(row_index, ts, values: dict) -> Column:
    """Aggregate expression: pack the bars of a group into one message value.

    ``values`` maps column name to column. Nulls and NaN are written as the
    literal ``NaN``, infinities as ``Infinity``; timestamps as
    ``yyyy-MM-dd HH:mm:ss`` text. Entries are ordered by row index.
    """
    rows = F.array_sort(
        F.collect_list(
            F.struct(
                _col(row_index).alias("i"),
                format_time(ts).alias("timestamp"),
                *[F.coalesce(c, F.lit(float("nan"))).alias(name) for name, c in values.items()],
            )
        )
    )

    def entries(name: str) -> Column:
        return F.transform(rows, lambda r: F.struct(r["i"].cast("string"), r[name]))

    maps = [F.map_from_entries(entries(name)).alias(name) for name in ["timestamp", *values.keys()]]
    text = F.to_json(F.struct(*maps))
    # The JSON writer quotes NaN and infinities; messages carry them as bare
    # literals so that they read back as numbers.
    return F.regexp_replace(text, r':"(NaN|-?Infinity)"', ":$1")
