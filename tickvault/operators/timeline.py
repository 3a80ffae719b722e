"""Per-instrument time-line operators: bounds, gaps, slices and rebasing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.config import SLICE_ROWS
from tickvault.operators.clean import is_complete
from tickvault.operators.sequence import ordered_positions
from tickvault.session import materialize

# Tables with one small row per series are broadcast up to this number of rows.
BROADCAST_SERIES = 500_000


def time_bounds(bars: DataFrame) -> DataFrame:
    """Earliest and latest timestamp, row count and complete-row count per series.

    Plain aggregates, combined map-side before the shuffle.
    """
    return bars.groupBy("series").agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_complete(), F.lit(1))).alias("n_complete"),
    )


def minute_gaps(clean: DataFrame) -> DataFrame:
    """Missing whole minutes inside each (series, date)'s first-to-last span."""
    daily = clean.groupBy("series", F.to_date("timestamp").alias("date")).agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    span = F.timestamp_diff("MINUTE", F.col("first_timestamp"), F.col("last_timestamp")) + 1
    return daily.select(
        "series", "date", "first_timestamp", "last_timestamp", "n_bars",
        (span - F.col("n_bars")).cast("long").alias("n_missing"),
    )


def history_positions(bars: DataFrame, position_col: str = "row_index", checkpoint_input: bool = False) -> DataFrame:
    """Position of each history row within its series in row_id order, from 0.

    ``bars`` is normally a table scan, which is cheaper to read twice than to
    checkpoint; pass ``checkpoint_input`` for a derived input.
    """
    return ordered_positions(bars, ["series"], ["row_id"], position_col, checkpoint_input)


def assign_slices(bars: DataFrame, slice_rows: int = SLICE_ROWS, checkpoint_input: bool = False) -> DataFrame:
    """Add row_index and slice_index = row_index div ``slice_rows`` per series."""
    positioned = history_positions(bars, checkpoint_input=checkpoint_input)
    return positioned.withColumn(
        "slice_index", F.floor(F.col("row_index") / F.lit(slice_rows)).cast("long")
    )


def rebase(df: DataFrame, ts_col: str, anchor: str, align: str, checkpoint_input: bool = False) -> DataFrame:
    """Shift each series in time, keeping spacing.

    ``align="end"`` moves the series' greatest timestamp to ``anchor``;
    ``align="start"`` moves its least. The bounds (one row per series) are
    computed first, and broadcast if there are at most BROADCAST_SERIES, so that
    the rows stay where they are. With ``checkpoint_input`` an expensive input is
    computed once for both passes.
    """
    if checkpoint_input:
        df = materialize(df)
    bound = F.max(ts_col) if align == "end" else F.min(ts_col)
    bounds = materialize(df.groupBy("series").agg(bound.alias("_bound")))
    if bounds.count() <= BROADCAST_SERIES:
        bounds = F.broadcast(bounds)
    shift = F.lit(anchor).cast("timestamp_ntz") - F.col("_bound")
    return (
        df.join(bounds, "series")
        .withColumn("original_timestamp", F.col(ts_col))
        .withColumn(ts_col, F.col(ts_col) + shift)
        .drop("_bound")
    )
