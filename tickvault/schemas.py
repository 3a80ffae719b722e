"""Declared schemas of every table and message the pipeline reads or writes.

Reading with a declared schema avoids an inference pass and pins the types:
timestamps are zone-less (``TIMESTAMP_NTZ``), prices and volumes are doubles.
"""

from pyspark.sql import types as T

_D = T.DoubleType()
_NTZ = T.TimestampNTZType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The exported one-minute history; row_id is the line's position in the export.
MINUTE_BARS = _struct(
    ("row_id", _L), ("series", _S), ("timestamp", _NTZ),
    ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D),
)

# Feature rows of the warehouse, partitioned by series, year, month, day.
WAREHOUSE_FEATURES = _struct(
    ("series", _S), ("timestamp", _NTZ),
    ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D),
    ("price_avg", _D), ("price_change", _D), ("moving_avg", _D), ("volatility", _D),
    ("future_close", _D), ("year", _I), ("month", _I), ("day", _I),
)

# Records of the batch topic: one column-major JSON slice of bars per value.
BAR_MESSAGES = _struct(
    ("msg_offset", _L), ("series", _S), ("published_at", _NTZ), ("value", _S),
)

# Records of the live tick topic as read by the consumer.
TICK_MESSAGES = _struct(
    ("msg_offset", _L), ("series", _S), ("received_at", _NTZ), ("value", _S),
)

# Tick topic with several partitions; offsets repeat across them.
TICK_LOG = _struct(("msg_offset", _L), ("topic_partition", _L), ("series", _S), ("received_at", _NTZ), ("value", _S))

# Minute bars of the tick stream as stored: one part per minute and micro-batch.
_TICK = _struct(("timestamp", _NTZ), ("received_at", _NTZ), ("topic_partition", _L), ("msg_offset", _L), ("close", _D))
BAR_PARTS = _struct(("series", _S), ("timestamp", _NTZ), ("first", _TICK), ("last", _TICK), ("high", _D), ("low", _D),
                    ("n_ticks", _L), ("date", T.DateType()), ("batch_id", _I))
# Runs of strong bars as last found for each series and day (see tickvault.streaming.alerts).
_RUN = _struct(("direction", _S), ("started_at", _NTZ), ("ended_at", _NTZ), ("n_bars", _L), ("largest_move", _D))
DAILY_RUNS = _struct(("series", _S), ("date", T.DateType()), ("runs", T.ArrayType(_RUN)), ("batch_id", _I))
SEEN_RECORDS = _struct(("topic_partition", _L), ("msg_offset", _L), ("received_on", T.DateType()), ("batch_id", _I))

# Lake files written anew, one per (series, year, month, day).
CORRECTED_BARS = _struct(("row_id", _L), ("series", _S), ("year", _I), ("month", _I), ("day", _I), ("timestamp", _NTZ),
                         ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D))

# Put log of the two serving tables.
SERVING_PUTS = _struct(
    ("put_id", _L), ("table_name", _S), ("series", _S), ("row_key", _S),
    ("close_cell", _S), ("time_cell", _S), ("written_at", _NTZ),
)

# The parsed form of a batch message value: one map per column, keyed by row
# index text. Prices are JSON numbers; the literal NaN marks a missing value.
BATCH_PAYLOAD = T.StructType([
    T.StructField("timestamp", T.MapType(_S, _S), True),
    T.StructField("open", T.MapType(_S, _D), True),
    T.StructField("high", T.MapType(_S, _D), True),
    T.StructField("low", T.MapType(_S, _D), True),
    T.StructField("close", T.MapType(_S, _D), True),
    T.StructField("volume", T.MapType(_S, _D), True),
])

# Lake files: the bar columns as text and numbers, plus the row index and the
# message offset that landed them so that readers can order and trace bars.
LAKE_CSV = _struct(
    ("timestamp", _S), ("open", _D), ("high", _D), ("low", _D), ("close", _D),
    ("volume", _D), ("row_index", _L), ("msg_offset", _L),
)

TABLES = {
    "minute_bars": MINUTE_BARS,
    "warehouse_features": WAREHOUSE_FEATURES,
    "bar_messages": BAR_MESSAGES,
    "tick_messages": TICK_MESSAGES,
    "serving_puts": SERVING_PUTS,
    "tick_log": TICK_LOG,
    "corrected_bars": CORRECTED_BARS,
}

# Column lists used in outputs.
FEATURE_ROW_COLUMNS = [
    "series", "timestamp", "open", "high", "low", "close", "volume",
    "price_avg", "price_change", "moving_avg", "volatility", "future_close",
]

# Raw bar table written by the ingest job (partitioned by date and batch id).
RAW_BARS = _struct(
    ("series", _S), ("timestamp", _NTZ),
    ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D),
    ("msg_offset", _L), ("row_index", _L),
)

# Landing log of the lake: one row per landed partition.
LANDING_LOG = _struct(
    ("series", _S), ("year", _I), ("month", _I), ("day", _I),
    ("msg_offset", _L), ("n_rows", _I), ("path", _S), ("batch_id", _I),
)

# Feature rows of the processed table.
PROCESSED_FEATURES = _struct(*[(name, WAREHOUSE_FEATURES[name].dataType) for name in FEATURE_ROW_COLUMNS])

# Put logs written by the live jobs.
LOOKBACK_WINDOWS = T.StructType([
    T.StructField("msg_offset", _L), T.StructField("series", _S), T.StructField("timestamp", _NTZ),
    T.StructField("closes", T.ArrayType(_D)), T.StructField("batch_id", _I),
])
REAL_PUTS = _struct(
    ("series", _S), ("timestamp", _NTZ), ("close", _D), ("msg_offset", _L), ("received_at", _NTZ), ("batch_id", _I),
)
PRED_PUTS = REAL_PUTS
LATEST_POINTS = T.StructType(REAL_PUTS.fields[:-1])

# Streamed bars as stored, and the forecasts made from them.
STORED_BARS = T.StructType([*MINUTE_BARS.fields, T.StructField("date", T.DateType()), T.StructField("batch_id", _I)])
BAR_FORECASTS = T.StructType([
    T.StructField("series", _S), T.StructField("timestamp", _NTZ), T.StructField("model_year", _I), T.StructField("model_month", _I),
    T.StructField("last_close", _D), T.StructField("close", _D), T.StructField("batch_id", _I),
])
