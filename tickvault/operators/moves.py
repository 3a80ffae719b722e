"""Unusually fast price moves.

A run is a series of strong bars of one instrument and direction, each at most
one span after the one before. Runs join in two steps, within a day and then
across days, so that no task holds all strong bars of an instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def strong_bars(bars: DataFrame, span_minutes: int, limit: float) -> DataFrame:
    """Bars whose close is at least the share ``limit`` above or below that of exactly one span earlier, as runs of one bar.

    Both closes must be above 0."""
    span = F.make_dt_interval(mins=F.lit(span_minutes))
    priced = bars.where("close > 0").select("series", "timestamp", "close")
    earlier = priced.select("series", (F.col("timestamp") + span).alias("timestamp"), F.col("close").alias("earlier"))
    moves = priced.join(earlier, ["series", "timestamp"]).withColumn("move", F.col("close") / F.col("earlier") - 1)
    direction = F.when(F.col("move") >= limit, "up").when(F.col("move") <= -limit, "down")
    return moves.select("series", direction.alias("direction"), F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"),
                        F.lit(1).cast("bigint").alias("n_bars"), F.col("move").alias("largest_move")).where("direction is not null")


def join_runs(runs: DataFrame, span_minutes: int, *within: str) -> DataFrame:
    """Join runs of one series and direction that follow within a span; those with different ``within`` stay apart."""
    keys = ["series", "direction", *within]
    order = Window.partitionBy(*keys).orderBy("started_at")
    gap = F.col("started_at") > F.lag("ended_at").over(order) + F.make_dt_interval(mins=F.lit(span_minutes))
    numbered = runs.withColumn("_gap", F.coalesce(gap, F.lit(True)).cast("int")).withColumn("_run", F.sum("_gap").over(order))
    largest = F.max(F.struct(F.abs("largest_move"), "largest_move"))["largest_move"]
    return numbered.groupBy(*keys, "_run").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                               F.sum("n_bars").alias("n_bars"), largest.alias("largest_move")).drop("_run")
