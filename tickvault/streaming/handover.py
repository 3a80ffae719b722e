"""Forecast each next minute of a stream of bars with the monthly model then current.

Features look back over a day, and a bar may come late or once more. So each
micro-batch stores its bars, and the days it touches are computed anew from all
their bars. Forecasts are puts, of which the last for a minute counts; a retried
micro-batch replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.config import FEATURE_COLUMNS, HORIZON_MINUTES
from tickvault.functions.timetext import plus_minutes
from tickvault.models.registry import MonthlyModels
from tickvault.models.training import as_vector
from tickvault.operators.clean import clean_bars, drop_incomplete
from tickvault.operators.features import add_features
from tickvault.schemas import BAR_FORECASTS, MINUTE_BARS, STORED_BARS
from tickvault.session import materialize
from tickvault.sinks.putlog import resolve_last_put
from tickvault.sinks.tables import overwrite_partitions, read_or_empty
from tickvault.sources.topics import read_topic_stream


def forecast_bars(spark: SparkSession, bars: DataFrame, batch_id: int, root: str, models: MonthlyModels) -> None:
    """Add a micro-batch of bars to those under ``root``, and forecast the days that it touches."""
    new = drop_incomplete(bars).withColumns({"date": F.to_date("timestamp"), "batch_id": F.lit(batch_id)})
    overwrite_partitions(new, f"{root}/bars", ["date", "batch_id"])
    stored = read_or_empty(spark, f"{root}/bars", STORED_BARS)
    days = stored.where(F.col("batch_id") == batch_id).select("series", "date").distinct()
    touched = clean_bars(stored.where(F.col("batch_id") <= batch_id).join(days, ["series", "date"], "left_semi").drop("batch_id"))
    rows = as_vector(add_features(touched, ["series", "date"], keep_last=True).withColumn("features", F.array(*FEATURE_COLUMNS)))
    forecasts = models.predict(materialize(rows.select("series", "timestamp", "close", "vector"))).select(
        "series", plus_minutes("timestamp", HORIZON_MINUTES).alias("timestamp"), "model_year", "model_month",
        F.col("close").alias("last_close"), F.col("prediction").alias("close"), F.lit(batch_id).alias("batch_id"))
    overwrite_partitions(forecasts, f"{root}/pred_stream", ["batch_id"])


def run_bar_forecasts(spark: SparkSession, path: str, root: str, models: MonthlyModels, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> None:
    """Forecast the unread bars of a history file or folder; with ``available_now`` off, go on as more arrive."""
    stream = read_topic_stream(spark, path, MINUTE_BARS, max_files_per_trigger=max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: forecast_bars(spark, df, batch_id, root, models))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    (writer.trigger(availableNow=True) if available_now else writer).start().awaitTermination()


def current_bar_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecast of each minute as it stands, with the month of its model."""
    return resolve_last_put(read_or_empty(spark, f"{root}/pred_stream", BAR_FORECASTS), ["series", "timestamp"], ["batch_id"],
                            ["model_year", "model_month", "last_close", "close"])
