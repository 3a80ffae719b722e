"""Tick operators: validation, redeliveries, arrival order and lookback windows.

Arrival order within an instrument is ``(received_at, msg_offset)``. A record
read twice after a consumer restart repeats every column, offset included, so
ticks count once per ``msg_offset``.

Order-dependent results (lookback windows, late ticks) use the range-partitioned
operators of :mod:`tickvault.operators.sequence`, so even an instrument with a
third of all ticks is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.config import HORIZON_MINUTES, LOOKBACK
from tickvault.functions.ticks import decode_ticks
from tickvault.functions.timetext import plus_minutes, seconds_between
from tickvault.operators.sequence import ordered_positions, prior_max, trailing_values
from tickvault.session import materialize

ARRIVAL = ["received_at", "msg_offset"]

def decoded(ticks: DataFrame) -> DataFrame:
    """Each record with its decoded fields: reason (null when valid), timestamp, close."""
    return decode_ticks(ticks.select("msg_offset", "series", "received_at", "value"))


def valid(ticks: DataFrame) -> DataFrame:
    """Valid ticks, once per offset: msg_offset, series, received_at, timestamp, close.

    Decoding is row-local; the value text is dropped before the de-duplication
    shuffle, so only the small decoded columns move.
    """
    good = decoded(ticks).where(F.col("reason").isNull())
    return good.select("msg_offset", "series", "received_at", "timestamp", "close").dropDuplicates(["series", "msg_offset"])


def rejected(ticks: DataFrame) -> DataFrame:
    """Rejected records, once per offset, with the first failing check."""
    bad = decoded(ticks).where(F.col("reason").isNotNull())
    return bad.select("msg_offset", "series", "received_at", "reason", "value").dropDuplicates(["series", "msg_offset"])


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("series", "reason").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def redeliveries(ticks: DataFrame) -> DataFrame:
    """Offsets read more than once, with how often."""
    return (
        ticks.groupBy("msg_offset")
        .agg(F.first("series").alias("series"), F.first("received_at").alias("received_at"),
             F.count(F.lit(1)).alias("times_read"))
        .where(F.col("times_read") > 1)
    )


def arrival_positions(good: DataFrame, position_col: str = "position") -> DataFrame:
    """0-based position of each valid tick in its instrument's arrival order."""
    return ordered_positions(good, ["series"], ARRIVAL, position_col)


def late(good: DataFrame) -> DataFrame:
    """Ticks that arrive after a newer tick of the same instrument."""
    walked = prior_max(good, ["series"], ARRIVAL, {"timestamp": "newest_before"})
    return walked.where(F.col("newest_before") > F.col("timestamp")).select(
        "msg_offset", "series", "timestamp", "newest_before",
        F.timestamp_diff("SECOND", F.col("timestamp"), F.col("newest_before")).alias("lateness_seconds"),
    )


def windows(good: DataFrame, size: int = LOOKBACK) -> DataFrame:
    """The last ``size`` closes, oldest first, of every tick with ``size - 1``
    earlier valid ticks of its instrument."""
    positioned = arrival_positions(good)
    return trailing_values(positioned, ["series"], "position", "close", size, "closes")


def schedule(good: DataFrame, size: int = LOOKBACK, horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """Ticks that complete a window, with the forecast's timestamp."""
    positioned = arrival_positions(good).where(F.col("position") >= size - 1)
    return positioned.select(
        "msg_offset", "series", "timestamp",
        plus_minutes("timestamp", horizon_minutes).alias("forecast_timestamp"),
    )


def delay_quantiles(good: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of arrival delay per instrument.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot instrument does not gather its rows in one place; the
    rank error is at most ``n / accuracy``.
    """
    delay = seconds_between("timestamp", "received_at")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return good.groupBy("series").agg(F.count(F.lit(1)).alias("n_ticks"), q.alias("_q")).select(
        "series", "n_ticks",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def last_per_second(good: DataFrame) -> DataFrame:
    """Per (series, timestamp): close and offset of the last-arriving valid tick."""
    last = F.max(F.struct("received_at", "msg_offset", "close")).alias("_l")
    return good.groupBy("series", "timestamp").agg(last).select(
        "series", "timestamp", F.col("_l.close").alias("close"), F.col("_l.msg_offset").alias("msg_offset")
    )


def newest_point(good: DataFrame) -> DataFrame:
    """Per series: the tick with the greatest timestamp, ties to the last arrival."""
    newest = F.max(F.struct("timestamp", "received_at", "msg_offset", "close")).alias("_n")
    return good.groupBy("series").agg(newest).select(
        "series", F.col("_n.timestamp").alias("timestamp"), F.col("_n.close").alias("close"),
        F.col("_n.msg_offset").alias("msg_offset"),
    )


def return_correlations(good: DataFrame, min_hours: int = 3) -> DataFrame:
    """Correlation of the hourly returns of each pair of series with enough hours in common.

    An hour's price is that of its newest tick (ties: the last to arrive), and its return the
    logarithm of the price over that of the hour before. It is null where a return never varies.
    """
    last = F.max(F.struct("timestamp", "received_at", "msg_offset", "close"))["close"].alias("price")
    hourly = good.where("close > 0").groupBy("series", F.date_trunc("HOUR", "timestamp").cast("timestamp_ntz").alias("hour")).agg(last)
    before = hourly.select("series", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("price").alias("before"))
    returns = materialize(hourly.join(before, ["series", "hour"]).select("series", "hour", F.ln(F.col("price") / F.col("before")).alias("x")))
    other = returns.select(F.col("series").alias("series_b"), "hour", F.col("x").alias("y"))
    both = returns.withColumnRenamed("series", "series_a").join(other, "hour").where("series_a < series_b")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return both.groupBy("series_a", "series_b").agg(
        F.count("*").alias("n_hours"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation")
    ).where(F.col("n_hours") >= min_hours)
