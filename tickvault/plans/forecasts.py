"""Forecasts beside those of the live job: filled gaps, the feature model on live bars, and a comparison."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.config import FEATURE_COLUMNS, GBT_ROUNDS, HORIZON_MINUTES, LOOKBACK
from tickvault.functions.timetext import plus_minutes
from tickvault.models import training as M
from tickvault.models.registry import MonthlyModels
from tickvault.operators.candles import minute_bars
from tickvault.operators.clean import clean_bars
from tickvault.operators.features import add_features, daily_bar_features
from tickvault.operators.sequence import ordered_positions, trailing_values
from tickvault.plans.history import backfill_features
from tickvault.plans.serving import actual_vs_predicted
from tickvault.plans.training import load_or_fit_forecaster
from tickvault.session import ensure_spark_checkpointing, materialize, new_run_dir
from tickvault.sinks.tables import read_if_exists
from tickvault.sources.tables import read_table, table_path
from tickvault.streaming.handover import current_bar_forecasts, run_bar_forecasts


def missing_forecasts(points: DataFrame) -> DataFrame:
    """(series, timestamp, last_close, closes) of each forecast that real prices call for but nobody stored.

    ``points`` holds series, timestamp, actual_close and predicted_close.
    """
    real = points.where("actual_close is not null").select("series", "timestamp", "actual_close")
    windows = trailing_values(ordered_positions(real, ["series"], ["timestamp"]), ["series"], "position", "actual_close",
                              LOOKBACK, "closes")
    due = windows.select("series", plus_minutes("timestamp", HORIZON_MINUTES).alias("timestamp"),
                         F.col("actual_close").alias("last_close"), "closes")
    return due.join(points.where("predicted_close is not null"), ["series", "timestamp"], "left_anti")


def fill_forecast_gaps(points: DataFrame, model: PipelineModel, table: str) -> DataFrame:
    """Put the forecasts that ``points`` call for into the prediction table at path ``table``, and return them.

    Forecasts that are in ``points`` or in the table stay as they are, so a rerun adds and returns nothing."""
    missing = missing_forecasts(points)
    stored = read_if_exists(points.sparkSession, table)
    if stored is not None:
        missing = missing.join(stored, ["series", "timestamp"], "left_anti")
    filled = materialize(M.score_windows(model, missing).select("series", "timestamp", "last_close", F.col("prediction").alias("close")))
    filled.write.mode("append").parquet(table)
    return filled


def forecast_gap_fill(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS) -> DataFrame:
    """Make the forecasts that the live job failed to store, as after restarts, and store them."""
    ensure_spark_checkpointing(spark)
    table = f"{new_run_dir(spark, 'forecast_gap_fill')}/pred_stream"
    return fill_forecast_gaps(materialize(actual_vs_predicted(spark, data_dir)), load_or_fit_forecaster(spark, data_dir, rounds), table)


def forecast_ahead(points: DataFrame, model: PipelineModel, steps: int = 60, size: int = LOOKBACK) -> DataFrame:
    """Forecast ``steps`` minutes from the latest ``size`` real prices of each series, each forecast building on those before.

    ``points`` holds series, timestamp and actual_close. A series with fewer prices gets no rows."""
    latest = Window.partitionBy("series").orderBy(F.desc("timestamp"))
    window = F.sort_array(F.collect_list(F.struct("timestamp", "actual_close"))).alias("points")
    now = (points.where("actual_close is not null").withColumn("rank", F.row_number().over(latest)).where(F.col("rank") <= size)
           .groupBy("series").agg(window).where(F.size("points") == size)
           .select("series", F.element_at("points", -1).alias("newest"), F.col("points.actual_close").alias("path")))
    for step in range(1, steps + 1):
        due = now.withColumn("closes", F.slice("path", step, size))
        now = M.score_windows(model, due).select("series", "newest", F.concat("path", F.array("prediction")).alias("path"))
        if step % 10 == 0:  # keeps plans short
            now = materialize(now)
    ahead = now.select("series", "newest", F.posexplode(F.slice("path", size + 1, steps)).alias("step", "close"))
    return ahead.select("series", (F.col("step") + 1).alias("step"), plus_minutes("newest.timestamp", F.col("step") + 1).alias("timestamp"),
                        F.col("newest.actual_close").alias("last_close"), "close")


def next_hour_forecast(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS) -> DataFrame:
    """The next 60 minutes of each instrument's chart."""
    ensure_spark_checkpointing(spark)
    return forecast_ahead(actual_vs_predicted(spark, data_dir), load_or_fit_forecaster(spark, data_dir, rounds))


def live_model_handover(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS) -> DataFrame:
    """Train a model on each month, and forecast the stream of bars with the latest one of an earlier month."""
    ensure_spark_checkpointing(spark)
    root = new_run_dir(spark, "live_model_handover")
    models = MonthlyModels(f"{root}/models")
    columns = ["series", "timestamp", "year", "month", *FEATURE_COLUMNS, "future_close"]
    features = materialize(read_table(spark, data_dir, "warehouse_features").select(columns)
                           .unionByName(backfill_features(spark, data_dir).select(columns)).where("moving_avg is not null"))
    for month in features.select("year", "month").distinct().orderBy("year", "month").collect():
        model, train, _ = M.fit_month(M.month_rows(features, *month), rounds)
        train.unpersist()
        models.publish(spark, model, *month)
    run_bar_forecasts(spark, table_path(data_dir, "minute_bars"), root, models)
    return current_bar_forecasts(spark, root)


def live_model_forecast(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS) -> DataFrame:
    """Forecast each next minute of the live feed with the feature model of the history's latest month."""
    ensure_spark_checkpointing(spark)
    run = new_run_dir(spark, "live_model_forecast")
    history = materialize(daily_bar_features(read_table(spark, data_dir, "minute_bars")))
    history = history.withColumns({"year": F.year("timestamp"), "month": F.month("timestamp")})
    model, train, _ = M.fit_month(M.month_rows(history), rounds)
    train.unpersist()
    M.save_model(model, f"{run}/model")

    bars = minute_bars(read_table(spark, data_dir, "tick_log")).withColumn("date", F.to_date("timestamp"))
    live = add_features(bars, ["series", "date"], keep_last=True)
    scored = M.load_model(f"{run}/model").transform(M.as_vector(live.withColumn("features", F.array(*FEATURE_COLUMNS))))
    scored.select("series", plus_minutes("timestamp", HORIZON_MINUTES).alias("timestamp"), *FEATURE_COLUMNS,
                  F.col("prediction").alias("close")).write.parquet(f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")


def comparison_rows(bars: DataFrame) -> DataFrame:
    """Bars with features, their latest closes and label; the newest fifth of each instrument has ``is_test``."""
    clean = ordered_positions(clean_bars(bars).select("series", "timestamp", "close"), ["series"], ["timestamp"])
    windows = trailing_values(clean, ["series"], "position", "close", LOOKBACK, "closes").select("series", "timestamp", "closes")
    rows = daily_bar_features(bars).join(windows, ["series", "timestamp"]).select(
        "series", "timestamp", "close", "closes", F.array(*FEATURE_COLUMNS).alias("features"), F.col("future_close").alias("label"))
    rows = materialize(ordered_positions(rows, ["series"], ["timestamp"]))
    sizes = rows.groupBy("series").agg(F.count("*").alias("n"))
    return rows.join(sizes, "series").withColumn("is_test", F.expr("position >= 4 * n div 5")).drop("position", "n")


def compare_forecasters(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS) -> DataFrame:
    """Errors of the feature model, the lookback model and the last price per instrument, to choose one."""
    ensure_spark_checkpointing(spark)
    rows = materialize(M.as_vector(comparison_rows(read_table(spark, data_dir, "minute_bars"))))
    train, test = rows.where("not is_test"), rows.where("is_test")
    by_features = M.fit_trees(train, M.gbt(rounds=rounds)).transform(test).withColumnRenamed("prediction", "by_features")
    scored = M.score_windows(M.fit_lookback(train, rounds), by_features)

    def error(prediction: str):
        return F.sqrt(F.avg(F.pow(F.col(prediction) - F.col("label"), F.lit(2.0))))

    errors = scored.groupBy("series").agg(F.count("*").alias("n_test"), error("by_features").alias("features"),
                                          error("prediction").alias("lookback"), error("close").alias("last_close"))
    each = [F.struct(F.lit(name).alias("forecaster"), F.col(name).alias("rmse")) for name in ("features", "lookback", "last_close")]
    return errors.select("series", "n_test", F.col("last_close").alias("last_close_rmse"), F.inline(F.array(*each))).select(
        "series", "forecaster", "n_test", "rmse", "last_close_rmse")


# The queries this module offers, by name.
QUERIES = ("forecast_gap_fill", "next_hour_forecast", "live_model_handover", "live_model_forecast", "compare_forecasters")
