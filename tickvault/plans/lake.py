"""Queries and jobs over the batch topic (``bar_messages``) and the lake.

The read-only queries describe messages (unpacked bars, manifest, landing,
copies, gaps, key conflicts). The jobs drain the topic into the lake and raw
table (:func:`run_ingest`), then turn landed lake days into warehouse features
(:func:`run_daily_features`, :func:`run_lake_backfill`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.config import BAR_VALUES
from tickvault.operators import lake as L
from tickvault.operators.features import clean_and_featurize
from tickvault.schemas import BAR_MESSAGES, FEATURE_ROW_COLUMNS, LANDING_LOG, RAW_BARS, WAREHOUSE_FEATURES
from tickvault.session import materialize, new_run_dir
from tickvault.sinks.lake import LakeLayout, land_batch, read_lake
from tickvault.sinks.tables import append_new_keys, overwrite_partitions, read_if_exists, read_or_empty, replace_partitions
from tickvault.sources.tables import read_table, table_path
from tickvault.sources.topics import read_topic_stream
from tickvault.functions.timetext import parse_time_text

LAKE_PARTITIONS = ["series", "year", "month", "day"]
DAY_COLUMNS = ["series", "year", "month", "day", *FEATURE_ROW_COLUMNS[1:]]
LAKE_HEADER = "timestamp,open,high,low,close,volume"


def _parsed(spark, data_dir, values: bool = True) -> DataFrame:
    return L.with_payload(read_table(spark, data_dir, "bar_messages"), values)


def unpack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar row per row index of every batch message, re-sent ones included."""
    return L.bars_of(_parsed(spark, data_dir)).select(
        "msg_offset", "series", "row_index", "timestamp", *BAR_VALUES
    )


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar count, first and last bar, and named partition of each message."""
    return L.manifest(_parsed(spark, data_dir, values=False))


def lake_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partitions messages land in under the write-once, last-bar-date rule."""
    return L.landing(L.manifest(_parsed(spark, data_dir, values=False)))


def lake_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar stored in the lake, with the partition it is filed under."""
    landed = L.landing(L.manifest(_parsed(spark, data_dir, values=False)))
    return L.landed_bars(_parsed(spark, data_dir), landed).select(
        "series", "year", "month", "day", "msg_offset", "row_index", "timestamp", *BAR_VALUES
    )


def render_lake_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed partition as CSV lines: the header, then bars by row index."""
    landed = L.landing(L.manifest(_parsed(spark, data_dir, values=False)))
    return L.csv_lines(L.landed_bars(_parsed(spark, data_dir), landed), landed, LAKE_HEADER)


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that repeat the bars of an earlier message of the same series."""
    return L.resent_copies(_parsed(spark, data_dir))


def lost_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-index gaps between consecutive messages of an instrument."""
    return L.index_gaps(L.manifest(_parsed(spark, data_dir, values=False)))


def raw_load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose (series, timestamp) an earlier bar already holds."""
    return L.key_conflicts(L.bars_of(_parsed(spark, data_dir)))


def lake_raw_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the raw table that the lake lacks or holds with other values.

    Features come from the lake alone, which keeps only the first message of a
    day; this shows what they miss.
    """
    parsed = materialize(_parsed(spark, data_dir))
    raw, _ = L.raw_rows(L.bars_of(parsed))
    lake, _ = L.raw_rows(L.landed_bars(parsed, L.landing(L.manifest(parsed))))
    lake = lake.select("series", "timestamp", F.struct(*BAR_VALUES).alias("held"), F.col("msg_offset").alias("lake_offset"))
    return (
        raw.join(lake, ["series", "timestamp"], "left")
        .where(F.col("held").isNull() | (F.col("held") != F.struct(*BAR_VALUES)))
        .select("series", "timestamp", F.when(F.col("held").isNull(), "missing").otherwise("values").alias("difference"),
                F.col("msg_offset").alias("raw_offset"), "lake_offset")
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars the batch ingest sets aside instead of loading, with the reason.

    Every bar of a non-empty message whose timestamp text is not valid
    (``bad_timestamp``) or that lacks one of the five values
    (``missing_value``), for monitoring the batch feed.
    """
    _, quarantined = L.raw_rows(L.bars_of(_parsed(spark, data_dir)))
    return quarantined.select("msg_offset", "row_index", "series", "ts_text", "timestamp", "reason")


def run_ingest(spark: SparkSession, topic_path: str, layout: LakeLayout,
               fmt: str = "parquet", max_files_per_trigger: int | None = None, **options) -> None:
    """Drain the batch topic into the lake, raw table and quarantine.

    A stream with ``availableNow`` reads from the earliest unread record to
    the end and stops; its checkpoint records progress, so a rerun with the
    same layout reads nothing new and changes nothing.
    """
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
    stream = read_topic_stream(spark, topic_path, BAR_MESSAGES, fmt=fmt, time_column="published_at",
                               max_files_per_trigger=max_files_per_trigger, **options)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: land_batch(spark, df, batch_id, layout))
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_raw(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    return read_or_empty(spark, layout.raw, RAW_BARS)


def read_landing_log(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    return read_or_empty(spark, layout.landing_log, LANDING_LOG)


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, WAREHOUSE_FEATURES).select(*DAY_COLUMNS)


def ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the batch topic into a fresh lake and raw table; return the raw table."""
    layout = LakeLayout(new_run_dir(spark, "ingest_batches"))
    run_ingest(spark, table_path(data_dir, "bar_messages"), layout)
    return read_raw(spark, layout)


def _lake_features(lake: DataFrame) -> DataFrame:
    bars = lake.withColumn("timestamp", parse_time_text("timestamp")).where(F.col("timestamp").isNotNull())
    return clean_and_featurize(bars, LAKE_PARTITIONS, "row_index").select(*DAY_COLUMNS)


def _write_features(spark: SparkSession, rows: DataFrame, days: DataFrame, warehouse_path: str, processed_path: str,
                    stored: list) -> None:
    """Replace the warehouse partitions listed in ``days`` and append new keys to the processed table."""
    rows = rows.persist()
    replace_partitions(rows, warehouse_path, days, LAKE_PARTITIONS, WAREHOUSE_FEATURES)
    append_new_keys(spark, rows.select(*FEATURE_ROW_COLUMNS), processed_path, ["series", "timestamp"],
                    stored=stored)
    rows.unpersist()


def latest_landed_day(spark: SparkSession, layout: LakeLayout):
    """The greatest partition date in the landing log (None when nothing landed)."""
    log = read_landing_log(spark, layout)
    row = log.select(F.max(F.make_date("year", "month", "day")).alias("d")).first()
    return row["d"]


def run_daily_features(spark: SparkSession, layout: LakeLayout, day, warehouse_path: str,
                       processed_path: str, stored: list | None = None) -> DataFrame:
    """Feature one landed lake day of every instrument.

    Reads only that day's lake partitions, overwrites only that day's
    warehouse partitions and appends new keys to the processed table; the
    rows are computed once (persisted) for both writes. With no day (nothing
    landed) there is nothing to do.
    """
    if day is None:
        return read_warehouse(spark, warehouse_path)
    lake = read_lake(spark, layout.lake).where(
        (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
    )
    _write_features(spark, _lake_features(lake), lake, warehouse_path, processed_path, stored or [])
    out = read_warehouse(spark, warehouse_path)
    return out.where(
        (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
    ).select(*DAY_COLUMNS)


def daily_features(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Land the batch topic, then feature one landed day (a ``datetime.date``;
    default: the latest landed) into the warehouse."""
    run = new_run_dir(spark, "daily_features")
    layout = LakeLayout(f"{run}/ingest")
    run_ingest(spark, table_path(data_dir, "bar_messages"), layout)
    if day is None:
        day = latest_landed_day(spark, layout)
    stored = [read_table(spark, data_dir, "warehouse_features")]
    return run_daily_features(spark, layout, day, f"{run}/warehouse", f"{run}/processed", stored)


def run_lake_backfill(spark: SparkSession, layout: LakeLayout, held: list, warehouse_path: str,
                      processed_path: str) -> DataFrame:
    """Feature every landed partition the warehouse tables in ``held`` lack.

    Every processed partition is logged beside the warehouse, also one too short
    to give rows, so a rerun finds nothing pending. Only the lake's partitions
    from the first to the last pending date are read.
    """
    log_path = f"{warehouse_path}_days"
    pending = read_landing_log(spark, layout).select(*LAKE_PARTITIONS)
    done = [read_if_exists(spark, warehouse_path, WAREHOUSE_FEATURES), read_if_exists(spark, log_path, pending.schema)]
    for table in [*held, *done]:
        if table is not None:
            pending = pending.join(table.select(*LAKE_PARTITIONS).distinct(), LAKE_PARTITIONS, "left_anti")
    pending = materialize(pending)
    date = F.make_date("year", "month", "day")
    span = pending.agg(F.min(date).alias("first"), F.max(date).alias("last")).first()
    if span["first"] is None:
        return read_warehouse(spark, warehouse_path)
    lake = read_lake(spark, layout.lake).where(date.between(F.lit(span["first"]), F.lit(span["last"])))
    rows = _lake_features(lake.join(pending, LAKE_PARTITIONS, "left_semi"))
    _write_features(spark, rows, pending, warehouse_path, processed_path, held)
    pending.write.mode("append").parquet(log_path)
    return read_warehouse(spark, warehouse_path)


def lake_backfill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the batch topic, then feature every landed partition the warehouse lacks."""
    run = new_run_dir(spark, "lake_backfill_features")
    layout = LakeLayout(f"{run}/ingest")
    run_ingest(spark, table_path(data_dir, "bar_messages"), layout)
    held = [read_table(spark, data_dir, "warehouse_features")]
    run_lake_backfill(spark, layout, held, f"{run}/warehouse", f"{run}/processed")
    return read_warehouse(spark, f"{run}/warehouse")


def rerun_corrected_days(files: DataFrame, warehouse_path: str) -> None:
    """Feature corrected lake files and replace exactly their warehouse days.

    A day that is left with fewer than three clean bars is emptied. A second run
    changes nothing.
    """
    rows = clean_and_featurize(files, LAKE_PARTITIONS, "row_id").select(*DAY_COLUMNS).persist()
    replace_partitions(rows, warehouse_path, files, LAKE_PARTITIONS, WAREHOUSE_FEATURES)
    rows.unpersist()


def rerun_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process corrected lake days again, in a copy of the warehouse; return all of it."""
    path = f"{new_run_dir(spark, 'rerun_days')}/warehouse"
    stored = read_table(spark, data_dir, "warehouse_features").select(*DAY_COLUMNS)
    overwrite_partitions(stored.repartition(*LAKE_PARTITIONS), path, LAKE_PARTITIONS)
    rerun_corrected_days(read_table(spark, data_dir, "corrected_bars"), path)
    return read_warehouse(spark, path)


# The queries this module offers, by name.
QUERIES = (
    "unpack_batches",
    "batch_manifest",
    "lake_landing",
    "lake_contents",
    "render_lake_csv",
    "resent_batches",
    "lost_slices",
    "raw_load_conflicts",
    "ingest_batches",
    "daily_features",
    "lake_backfill_features",
    "ingest_quarantine",
    "lake_raw_differences",
    "rerun_days",
)
