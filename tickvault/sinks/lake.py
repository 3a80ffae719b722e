"""The ingest sink: write-once lake, raw bar table and quarantine.

One micro-batch of batch-topic records is handled by :func:`land_batch`:

1. messages are parsed once and persisted for the steps below;
2. each non-empty message names a partition (series, date of its last bar);
   the lowest offset per partition lands, unless the landing log already
   holds that partition from an earlier batch;
3. landing messages are written to the lake as CSV with a header, one folder
   per (series, year, month, day);
4. the landing log records (series, year, month, day, offset, bar count, path);
5. complete bars go to the raw table, keyed by (series, timestamp): the first
   by (offset, row index) within the batch, and only keys not stored before;
6. bars with a bad timestamp or a missing value go to the quarantine.

Every write replaces only the partitions of this batch id (dynamic overwrite),
so a retried micro-batch rewrites its own output instead of adding to it, and
the stream's checkpoint commits progress only after all writes succeed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.config import BAR_VALUES
from tickvault.operators.lake import bars_of, landed_bars, landing, manifest, raw_rows, with_payload
from tickvault.schemas import LAKE_CSV, LANDING_LOG, RAW_BARS
from tickvault.sinks.tables import overwrite_partitions, read_if_exists

LAKE_PARTITIONS = ["series", "year", "month", "day"]
# The raw table as stored: its columns plus the partition columns.
RAW_STORED = T.StructType([*RAW_BARS.fields, T.StructField("date", T.DateType()),
                           T.StructField("batch_id", T.IntegerType())])
CSV_OPTIONS = {"header": "true", "nullValue": "nan", "nanValue": "nan"}


@dataclass(frozen=True)
class LakeLayout:
    """Where the ingest job keeps its tables, all under one root folder."""

    root: str

    @property
    def lake(self) -> str:
        return f"{self.root}/lake"

    @property
    def landing_log(self) -> str:
        return f"{self.root}/landing_log"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_bars"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/ingest"


def _others(df: DataFrame | None, batch_id: int) -> DataFrame | None:
    return None if df is None else df.where(F.col("batch_id") != F.lit(batch_id))


def land_batch(spark: SparkSession, records: DataFrame, batch_id: int, layout: LakeLayout) -> None:
    """Land one micro-batch of batch-topic records (see the module notes)."""
    parsed = with_payload(records).persist()
    try:
        candidates = landing(manifest(parsed))
        earlier = _others(read_if_exists(spark, layout.landing_log, LANDING_LOG), batch_id)
        if earlier is not None:
            candidates = candidates.join(earlier.select(*LAKE_PARTITIONS), LAKE_PARTITIONS, "left_anti")
        candidates = candidates.persist()

        bars = bars_of(parsed)
        lake_rows = landed_bars(parsed, candidates)
        overwrite_partitions(
            lake_rows.select("ts_text", *BAR_VALUES, "row_index", "msg_offset", *LAKE_PARTITIONS)
            .withColumnRenamed("ts_text", "timestamp"),
            layout.lake, LAKE_PARTITIONS, fmt="csv", **CSV_OPTIONS,
        )
        overwrite_partitions(candidates.withColumn("batch_id", F.lit(batch_id)), layout.landing_log, ["batch_id"])

        kept, quarantined = raw_rows(bars)
        kept = kept.withColumn("date", F.to_date("timestamp"))
        stored = _others(read_if_exists(spark, layout.raw, RAW_STORED), batch_id)
        if stored is not None:
            dates = kept.select("date").distinct()
            held = stored.join(dates, "date", "left_semi").select("series", "timestamp")
            kept = kept.join(held, ["series", "timestamp"], "left_anti")
        overwrite_partitions(kept.withColumn("batch_id", F.lit(batch_id)), layout.raw, ["date", "batch_id"])
        overwrite_partitions(
            quarantined.drop("bar_no").withColumn("batch_id", F.lit(batch_id)), layout.quarantine, ["batch_id"]
        )
        candidates.unpersist()
    finally:
        parsed.unpersist()


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read lake partitions with the declared schema (partition columns included)."""
    schema = T.StructType([
        *LAKE_CSV.fields,
        T.StructField("series", T.StringType()),
        *[T.StructField(name, T.IntegerType()) for name in ("year", "month", "day")],
    ])
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(lake_path)
