"""Serving tables as a put log, and the queries a chart or monitor asks of them.

A serving table (``real_stream`` for observed prices, ``pred_stream`` for
forecasts) is keyed by (series, row key = timestamp text); a later put on a key
replaces the earlier one. Keeping the puts as an append-only log makes every
write idempotent and lets readers resolve "last write wins" with one
aggregation: the put with the greatest ``put_id`` per key.

All reads are aggregations that combine map-side (``max`` of a struct), or a
top-k per group that Spark limits before the shuffle, so an instrument with a
very long history does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.config import PRED_TABLE, REAL_TABLE, RECENT_POINTS
from tickvault.functions.cells import decode_price_cell
from tickvault.functions.timetext import parse_time_text


def current_rows(puts: DataFrame) -> DataFrame:
    """The latest put per (table_name, series, row_key), decoded."""
    last = F.max(F.struct("put_id", "close_cell", "time_cell")).alias("_p")
    return puts.groupBy("table_name", "series", "row_key").agg(last).select(
        "table_name", "series", "row_key",
        parse_time_text(F.col("_p.time_cell")).alias("timestamp"),
        decode_price_cell(F.col("_p.close_cell")).alias("close"),
        F.col("_p.put_id").alias("put_id"),
    )


def points(current: DataFrame) -> DataFrame:
    """One point per (table, series, timestamp) among current rows with a valid
    timestamp: the greatest put_id wins."""
    dated = current.where(F.col("timestamp").isNotNull())
    best = F.max(F.struct("put_id", "close")).alias("_b")
    return dated.groupBy("table_name", "series", "timestamp").agg(best).select(
        "table_name", "series", "timestamp", F.col("_b.close").alias("close"), F.col("_b.put_id").alias("put_id")
    )


def latest(current: DataFrame) -> DataFrame:
    """Newest point per (table, series); ties go to the greater put_id."""
    dated = current.where(F.col("timestamp").isNotNull())
    newest = F.max(F.struct("timestamp", "put_id", "close")).alias("_n")
    return dated.groupBy("table_name", "series").agg(newest).select(
        "table_name", "series", F.col("_n.timestamp").alias("timestamp"), F.col("_n.close").alias("close")
    )


def recent(current: DataFrame, n: int = RECENT_POINTS) -> DataFrame:
    """The ``n`` newest distinct points per (table, series), rank 1 newest."""
    w = Window.partitionBy("table_name", "series").orderBy(F.col("timestamp").desc())
    return (
        points(current)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("table_name", "series", F.col("rank").cast("int").alias("rank"), "timestamp", "close")
    )


def _side(table: str, value) -> F.Column:
    return F.max(F.when(F.col("table_name") == table, value))


def live_values(current: DataFrame) -> DataFrame:
    """Newest real and predicted price of each series side by side.

    One conditional aggregation per series instead of a join of two
    aggregates; a side with no dated point is null.
    """
    dated = F.col("timestamp").isNotNull()
    point = F.when(dated, F.struct("timestamp", "put_id", "close"))
    agg = current.groupBy("series").agg(
        _side(REAL_TABLE, point).alias("_r"), _side(PRED_TABLE, point).alias("_p")
    )
    return agg.select(
        "series",
        F.col("_r.timestamp").alias("real_timestamp"), F.col("_r.close").alias("real_close"),
        F.col("_p.timestamp").alias("pred_timestamp"), F.col("_p.close").alias("pred_close"),
    )


def actual_vs_predicted(current: DataFrame) -> DataFrame:
    """Real and predicted close per (series, timestamp) present in either table."""
    pts = points(current)
    side = F.struct("put_id", "close")
    agg = pts.groupBy("series", "timestamp").agg(
        _side(REAL_TABLE, side).alias("_r"), _side(PRED_TABLE, side).alias("_p")
    )
    return agg.select(
        "series", "timestamp",
        F.col("_r.close").alias("actual_close"), F.col("_p.close").alias("predicted_close"),
    )


def chart(current: DataFrame, all_series: DataFrame, n: int = RECENT_POINTS) -> DataFrame:
    """Both recent series of each instrument as arrays of points, oldest first."""
    pts = recent(current, n)
    point = F.struct("timestamp", "close")

    def side(table):
        return F.array_sort(F.collect_list(F.when(F.col("table_name") == table, point)))

    arrays = pts.groupBy("series").agg(side(REAL_TABLE).alias("data"), side(PRED_TABLE).alias("predict_data"))
    empty = F.array().cast("array<struct<timestamp:timestamp_ntz,close:double>>")
    return all_series.join(arrays, "series", "left").select(
        "series",
        F.coalesce("data", empty).alias("data"),
        F.coalesce("predict_data", empty).alias("predict_data"),
    )


def daily_error(pairs: DataFrame) -> DataFrame:
    """Forecast accuracy per (series, date) over pairs with both prices."""
    both = pairs.where(F.col("actual_close").isNotNull() & F.col("predicted_close").isNotNull())
    diff = F.col("predicted_close") - F.col("actual_close")
    return both.groupBy("series", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(diff).alias("bias"),
    )


def coverage(pairs: DataFrame) -> DataFrame:
    """Per (series, date) of real points: how many have a forecast for the same minute."""
    real = pairs.where(F.col("actual_close").isNotNull())
    covered = F.col("predicted_close").isNotNull()
    return real.groupBy("series", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_real"),
        F.count(F.when(covered, F.lit(1))).alias("n_forecast"),
    ).withColumn("coverage", F.col("n_forecast") / F.col("n_real"))


def lead_times(puts: DataFrame) -> DataFrame:
    """How long before a real point its forecast was written, per series and day.

    For each (series, minute) with a current real row and a current forecast
    row (valid timestamps; the greatest put_id per key and per minute), lead =
    written_at of the real put minus written_at of the forecast put, in
    seconds. Aggregated per (series, date): count, mean, least and greatest.
    """
    last = F.max(F.struct("put_id", "time_cell", "written_at")).alias("_p")
    cur = puts.groupBy("table_name", "series", "row_key").agg(last).select(
        "table_name", "series", F.col("_p.put_id").alias("put_id"),
        parse_time_text(F.col("_p.time_cell")).alias("timestamp"), F.col("_p.written_at").alias("written_at"),
    ).where(F.col("timestamp").isNotNull())
    side = F.struct("put_id", "written_at")
    pairs = cur.groupBy("series", "timestamp").agg(
        _side(REAL_TABLE, side).alias("_r"), _side(PRED_TABLE, side).alias("_p")
    ).where(F.col("_r").isNotNull() & F.col("_p").isNotNull())
    lead = F.timestamp_diff("MICROSECOND", F.col("_p.written_at"), F.col("_r.written_at")) / F.lit(1_000_000.0)
    return pairs.groupBy("series", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(lead).alias("mean_lead_seconds"),
        F.min(lead).alias("min_lead_seconds"),
        F.max(lead).alias("max_lead_seconds"),
    )


def trading_backtest(pairs: DataFrame) -> DataFrame:
    """What following the forecasts would have earned, against holding each series.

    A step leads from a real price to that of the next minute. The follower takes part in it
    when the forecast for that minute lies above the price. Per (series, date): steps, steps
    taken, and the value of 1 at the end of the date for the follower and the holder.
    """
    later = pairs.where("actual_close > 0").select(
        "series", (F.col("timestamp") - F.expr("INTERVAL 1 MINUTE")).alias("timestamp"), F.col("actual_close").alias("next_close"),
        F.col("predicted_close").alias("forecast"))
    steps = pairs.where("actual_close > 0").select("series", "timestamp", "actual_close").join(later, ["series", "timestamp"])
    growth, held = F.ln(F.col("next_close") / F.col("actual_close")), F.coalesce(F.col("forecast") > F.col("actual_close"), F.lit(False))
    daily = steps.groupBy("series", F.to_date("timestamp").alias("date")).agg(
        F.count("*").alias("n_steps"), F.count_if(held).alias("n_held"),
        F.sum(F.when(held, growth).otherwise(0.0)).alias("_followed"), F.sum(growth).alias("_held"))
    so_far = Window.partitionBy("series").orderBy("date")
    return daily.select("series", "date", "n_steps", "n_held", F.exp(F.sum("_followed").over(so_far)).alias("follow_value"),
                        F.exp(F.sum("_held").over(so_far)).alias("hold_value"))
