"""Alerts on fast price moves, kept current while ticks arrive.

Each micro-batch updates the minute bars, then finds the runs of strong bars
anew for the days that its bars can change. The last runs found for a day
replace earlier ones, so a late tick may change, join, split or withdraw alerts.
Every write replaces only the output of its own batch id, as for the bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators.candles import merge_parts
from tickvault.operators.moves import join_runs, strong_bars
from tickvault.schemas import BAR_PARTS, DAILY_RUNS, TICK_LOG
from tickvault.session import materialize
from tickvault.sinks.putlog import resolve_last_put
from tickvault.sinks.tables import overwrite_partitions, read_or_empty
from tickvault.sources.topics import read_topic_stream
from tickvault.streaming.bars import add_ticks

RUN = [f.name for f in DAILY_RUNS["runs"].dataType.elementType]


def update_alerts(spark: SparkSession, records: DataFrame, batch_id: int, root: str, span_minutes: int, limit: float) -> None:
    """Add one micro-batch of tick records to the bars and alerts under ``root``."""
    add_ticks(spark, records, batch_id, root)
    parts = read_or_empty(spark, f"{root}/bar_parts", BAR_PARTS).where(F.col("batch_id") <= batch_id)
    # A bar decides on its own move and on that of the bar one span later.
    later = F.col("timestamp") + F.make_dt_interval(mins=F.lit(span_minutes))
    days = materialize(parts.where(F.col("batch_id") == batch_id)
                       .select("series", F.explode(F.array(F.to_date("timestamp"), F.to_date(later))).alias("date")).distinct())
    reach = -(-span_minutes // 1440)
    read = days.select("series", F.explode(F.sequence(F.date_sub("date", reach), "date")).alias("date")).distinct()
    strong = strong_bars(merge_parts(parts.join(read, ["series", "date"], "left_semi")), span_minutes, limit)
    runs = join_runs(strong.withColumn("date", F.to_date("started_at")), span_minutes, "date")
    daily = runs.groupBy("series", "date").agg(F.collect_list(F.struct(*RUN)).alias("runs"))
    # Days without a run are stored too: they withdraw what was found before.
    overwrite_partitions(days.join(daily, ["series", "date"], "left").withColumn("batch_id", F.lit(batch_id)), f"{root}/runs", ["batch_id"])


def run_price_alerts(spark: SparkSession, topic_path: str, root: str, span_minutes: int = 15, limit: float = 0.01, fmt: str = "parquet",
                     available_now: bool = True, max_files_per_trigger: int | None = None, **options) -> None:
    """Read the unread records of a tick topic into the alerts under ``root``; with ``available_now`` off, go on as more arrive."""
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
    stream = read_topic_stream(spark, topic_path, TICK_LOG, fmt=fmt, max_files_per_trigger=max_files_per_trigger, **options)
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: update_alerts(spark, df, batch_id, root, span_minutes, limit))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    (writer.trigger(availableNow=True) if available_now else writer).start().awaitTermination()


def current_alerts(spark: SparkSession, root: str, span_minutes: int = 15) -> DataFrame:
    """One row for each continuous move, as it stands; ``span_minutes`` as in the job."""
    daily = resolve_last_put(read_or_empty(spark, f"{root}/runs", DAILY_RUNS), ["series", "date"], ["batch_id"], ["runs"])
    return join_runs(daily.select("series", F.inline("runs")), span_minutes)
