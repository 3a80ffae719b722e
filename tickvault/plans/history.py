"""Queries over the exported minute-bar history (``minute_bars``).

Each query is a function of ``(spark, data_dir)`` that reads the tables under
``data_dir`` and returns a DataFrame. Jobs that write (the backfill, the
processed-table append, topic publishing) write into a fresh run folder under
the session's ``spark.checkpoint.dir`` and return what they wrote.

The ``*_SQL`` constants state the same results in plain SQL over the tables
as views; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.config import HISTORY_ANCHOR
from tickvault.functions.batches import pack_slice
from tickvault.functions.ticks import encode_tick
from tickvault.operators.clean import clean_bars as _clean
from tickvault.operators.clean import constraint_violations
from tickvault.operators.features import daily_bar_features
from tickvault.operators.similar import similar_moves as _similar
from tickvault.operators.timeline import assign_slices, minute_gaps as _gaps, rebase, time_bounds
from tickvault.schemas import FEATURE_ROW_COLUMNS, PROCESSED_FEATURES, WAREHOUSE_FEATURES
from tickvault.session import materialize, new_run_dir
from tickvault.sinks.outbox import publish_missing
from tickvault.sinks.tables import append_new_keys, overwrite_partitions, read_if_exists, read_or_empty
from tickvault.sinks.topics import publish
from tickvault.sources.tables import read_table

WAREHOUSE_PARTITIONS = ["series", "year", "month", "day"]

# Published messages, as written to a file topic.
TICK_TOPIC = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("series", T.StringType()),
                           T.StructField("value", T.StringType())])
BATCH_TOPIC = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("slice_index", T.LongType()),
    T.StructField("n_rows", T.IntegerType()), T.StructField("first_row_id", T.LongType()),
    T.StructField("value", T.StringType()),
])
DAY_COLUMNS = ["series", "year", "month", "day", *FEATURE_ROW_COLUMNS[1:]]


def _bars(spark, data_dir):
    return read_table(spark, data_dir, "minute_bars")


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete history bars, one per (series, timestamp): the earliest in the file."""
    return _clean(_bars(spark, data_dir))


# A value is missing when null or NaN. NaN is tested on the text form: DuckDB
# folds isnan() to false from Parquet statistics, which leave NaN out.
def _present_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND CAST({col} AS VARCHAR) NOT ILIKE '%nan%')"


COMPLETE_SQL = " AND ".join(_present_sql(c) for c in ['"open"', "high", "low", '"close"', "volume"])
INCOMPLETE_SQL = f"NOT ({COMPLETE_SQL})"

CLEAN_BARS_SQL = """
SELECT row_id, series, "timestamp", "open", high, low, "close", volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY series, "timestamp" ORDER BY row_id) AS rn
  FROM minute_bars
  WHERE {COMPLETE}
) WHERE rn = 1
""".replace("{COMPLETE}", COMPLETE_SQL)


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and next close of every history bar, within calendar days."""
    return daily_bar_features(_bars(spark, data_dir)).select(*FEATURE_ROW_COLUMNS)


_DAILY_FEATURES_CTE = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
feat AS (
  SELECT series, "timestamp", "open", high, low, "close", volume,
         (high + low) / 2 AS price_avg, "close" - "open" AS price_change,
         avg("close") OVER w6 AS moving_avg, stddev_samp("close") OVER w6 AS volatility,
         lead("close") OVER w AS future_close,
         year("timestamp")::INT AS year, month("timestamp")::INT AS month, day("timestamp")::INT AS day
  FROM clean
  WINDOW w AS (PARTITION BY series, CAST("timestamp" AS DATE) ORDER BY "timestamp"),
         w6 AS (PARTITION BY series, CAST("timestamp" AS DATE) ORDER BY "timestamp"
                ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
),
features AS (SELECT * FROM feat WHERE volatility IS NOT NULL AND future_close IS NOT NULL)
"""

BAR_FEATURES_SQL = _DAILY_FEATURES_CTE + """
SELECT series, "timestamp", "open", high, low, "close", volume, price_avg, price_change,
       moving_avg, volatility, future_close
FROM features
"""


def bar_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows the raw table would reject, with the first rule broken."""
    return constraint_violations(_bars(spark, data_dir))


BAR_CONSTRAINT_VIOLATIONS_SQL = """
WITH flagged AS (
  SELECT row_id, series, "timestamp",
         {INCOMPLETE} AS incomplete
  FROM minute_bars
), firsts AS (
  SELECT series, "timestamp", min(row_id) AS first_id FROM flagged WHERE NOT incomplete GROUP BY ALL
)
SELECT f.row_id, f.series, f."timestamp",
       CASE WHEN f.incomplete THEN 'missing_value' ELSE 'duplicate_key' END AS violation
FROM flagged f LEFT JOIN firsts c ON f.series = c.series AND f."timestamp" = c."timestamp"
WHERE f.incomplete OR f.row_id > c.first_id
""".replace("{INCOMPLETE}", INCOMPLETE_SQL)


def series_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest timestamp and row counts of each instrument's history."""
    return time_bounds(_bars(spark, data_dir))


SERIES_TIME_BOUNDS_SQL = """
SELECT series, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) AS n_rows,
       count(*) FILTER (WHERE {COMPLETE}) AS n_complete
FROM minute_bars GROUP BY series
""".replace("{COMPLETE}", COMPLETE_SQL)


def minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing minutes of each instrument per calendar day, from clean bars."""
    return _gaps(_clean(_bars(spark, data_dir)))


MINUTE_GAPS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT series, CAST("timestamp" AS DATE) AS date, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp, count(*) AS n_bars,
       datediff('minute', min("timestamp"), max("timestamp")) + 1 - count(*) AS n_missing
FROM clean GROUP BY series, CAST("timestamp" AS DATE)
"""


def slice_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row's position and 1,440-row slice within its instrument."""
    return assign_slices(_bars(spark, data_dir).select("row_id", "series")).select(
        "row_id", "series", "row_index", "slice_index"
    )


SLICE_BATCHES_SQL = """
SELECT row_id, series, row_number() OVER w - 1 AS row_index,
       (row_number() OVER w - 1) // 1440 AS slice_index
FROM minute_bars WINDOW w AS (PARTITION BY series ORDER BY row_id)
"""


def rebase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each instrument's history to end at the history anchor."""
    bars = _bars(spark, data_dir).select("row_id", "series", "timestamp")
    return rebase(bars, "timestamp", HISTORY_ANCHOR, "end").select(
        "row_id", "series", "original_timestamp", "timestamp"
    )


REBASE_HISTORY_SQL = f"""
SELECT row_id, series, "timestamp" AS original_timestamp,
       "timestamp" + (TIMESTAMP '{HISTORY_ANCHOR}' - max("timestamp") OVER (PARTITION BY series)) AS "timestamp"
FROM minute_bars
"""


def _warehouse_days(warehouse: DataFrame) -> DataFrame:
    return warehouse.select("series", F.make_date("year", "month", "day").alias("date")).distinct()


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument days of the history that the warehouse does not hold yet."""
    days = _bars(spark, data_dir).groupBy("series", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    held = _warehouse_days(read_table(spark, data_dir, "warehouse_features"))
    return days.join(held, ["series", "date"], "left_anti")


PENDING_DAYS_SQL = """
SELECT series, CAST("timestamp" AS DATE) AS date, count(*) AS n_rows
FROM minute_bars b
WHERE NOT EXISTS (
  SELECT 1 FROM warehouse_features w
  WHERE w.series = b.series AND make_date(w.year, w.month, w.day) = CAST(b."timestamp" AS DATE))
GROUP BY ALL
"""


DAY_LOG = T.StructType([T.StructField("series", T.StringType()), T.StructField("date", T.DateType())])


def run_backfill(spark: SparkSession, bars: DataFrame, held: list[DataFrame],
                 warehouse_path: str, processed_path: str) -> DataFrame:
    """Feature every pending instrument day and write it.

    ``held`` are the warehouse tables whose (series, year, month, day)
    partitions count as done. Pending days are written each to its own
    warehouse partition (other partitions untouched) and appended to the
    processed table (keys already stored are skipped). Every processed day is
    logged beside the warehouse, also one too short to give rows, so a rerun
    finds nothing pending.
    Returns the number of rows written.
    """
    days = bars.select("series", F.to_date("timestamp").alias("date"))
    done = None
    log_path = f"{warehouse_path}_days"
    log = read_if_exists(spark, log_path, DAY_LOG)
    for table in [*held, read_if_exists(spark, warehouse_path, WAREHOUSE_FEATURES)]:
        if table is not None:
            d = _warehouse_days(table)
            done = d if done is None else done.unionByName(d)
    pending = days.distinct()
    for table in (done, log):
        if table is not None:
            pending = pending.join(table, ["series", "date"], "left_anti")
    pending = materialize(pending)
    todo = bars.withColumn("date", F.to_date("timestamp")).join(pending, ["series", "date"], "left_semi").drop("date")
    rows = daily_bar_features(todo).select(*DAY_COLUMNS).persist()
    overwrite_partitions(rows, warehouse_path, WAREHOUSE_PARTITIONS)
    append_new_keys(spark, rows.select(*FEATURE_ROW_COLUMNS), processed_path, ["series", "timestamp"],
                    stored=held)
    written = rows.count()
    rows.unpersist()
    pending.write.mode("append").parquet(log_path)
    return written


def backfill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of every history day the warehouse lacks, written in one job."""
    run = new_run_dir(spark, "backfill_features")
    warehouse = read_table(spark, data_dir, "warehouse_features")
    run_backfill(spark, _bars(spark, data_dir), [warehouse], f"{run}/warehouse", f"{run}/processed")
    return read_or_empty(spark, f"{run}/warehouse", WAREHOUSE_FEATURES).select(*DAY_COLUMNS)


BACKFILL_FEATURES_SQL = _DAILY_FEATURES_CTE + """
SELECT series, year, month, day, "timestamp", "open", high, low, "close", volume, price_avg,
       price_change, moving_avg, volatility, future_close
FROM features f
WHERE NOT EXISTS (SELECT 1 FROM warehouse_features w
                  WHERE w.series = f.series AND w.year = f.year AND w.month = f.month AND w.day = f.day)
"""


def processed_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the history that the processed table does not hold yet."""
    run = new_run_dir(spark, "processed_table_append")
    stored = read_table(spark, data_dir, "warehouse_features")
    rows = bar_features(spark, data_dir)
    append_new_keys(spark, rows, f"{run}/processed", ["series", "timestamp"], stored=[stored])
    return read_or_empty(spark, f"{run}/processed", PROCESSED_FEATURES)


PROCESSED_TABLE_APPEND_SQL = BAR_FEATURES_SQL.replace(
    "FROM features\n",
    """FROM features f
WHERE NOT EXISTS (SELECT 1 FROM warehouse_features w WHERE w.series = f.series AND w."timestamp" = f."timestamp")
""",
)


def tick_messages_of(bars: DataFrame) -> DataFrame:
    """One tick message per history row: its timestamp text and close as JSON."""
    return bars.select("row_id", "series", encode_tick("timestamp", "close").alias("value"))


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every history row as a tick message keyed by instrument."""
    topic = f"{new_run_dir(spark, 'publish_ticks')}/tick_topic"
    publish(tick_messages_of(_bars(spark, data_dir)), topic, ["row_id"])
    return read_or_empty(spark, topic, TICK_TOPIC)


def batch_messages_of(bars: DataFrame) -> DataFrame:
    """Cut each series into 1,440-row slices and pack each as one message.

    A slice is bounded, so the packing aggregation never holds more than one
    slice per group, whatever the size of the instrument.
    """
    return pack_slices(assign_slices(bars))


def pack_slices(sliced: DataFrame) -> DataFrame:
    """One message for each slice of history rows with their ``slice_index`` and ``row_index``."""
    values = {name: F.col(name) for name in ["open", "high", "low", "close", "volume"]}
    return sliced.groupBy("series", "slice_index").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        pack_slice(F.col("row_index"), F.col("timestamp"), values).alias("value"),
    )


def publish_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each instrument's history as consecutive 1,440-row slice messages."""
    topic = f"{new_run_dir(spark, 'publish_batches')}/batch_topic"
    publish(batch_messages_of(_bars(spark, data_dir)), topic, ["slice_index"])
    return read_or_empty(spark, topic, BATCH_TOPIC)


def send_batches(bars: DataFrame, topic: str, log: str, run: int) -> None:
    """Send every slice of the history that the batch topic lacks; a run that broke off is finished by the next."""
    sliced = assign_slices(bars)
    slices = sliced.select("series", "slice_index").distinct()
    publish_missing(slices, lambda missing: pack_slices(sliced.join(missing, ["series", "slice_index"], "left_semi")),
                    topic, log, run, ["slice_index"])


def send_ticks(bars: DataFrame, topic: str, log: str, run: int) -> None:
    """Send a tick message for every history row that the tick topic lacks, as :func:`send_batches` does for slices."""
    publish_missing(bars.select("row_id"), lambda missing: tick_messages_of(bars.join(missing, "row_id", "left_semi")),
                    topic, log, run, ["row_id"])


def similar_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in the history prices moved most like each instrument's latest 32 bars, and the close that came next."""
    return _similar(read_table(spark, data_dir, "minute_bars"))


# The queries this module offers, by name.
QUERIES = (
    "clean_bars",
    "bar_features",
    "bar_constraint_violations",
    "series_time_bounds",
    "minute_gaps",
    "slice_batches",
    "rebase_history",
    "pending_days",
    "backfill_features",
    "processed_table_append",
    "publish_ticks",
    "publish_batches",
    "similar_moves",
)
