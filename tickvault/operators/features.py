"""Bar features and the next-bar label, computed within a day group.

Within a group (an instrument's calendar day, or one landed lake partition),
ordered by timestamp:

* ``price_avg = (high + low) / 2`` and ``price_change = close - open``;
* ``moving_avg`` / ``volatility``: mean and sample standard deviation of close
  over the bar and up to five preceding bars (frames count rows, not time);
* ``future_close``: the next bar's close, the training label.

Each group's first bar (no deviation) and last bar (no label) are dropped, so
``n`` bars give ``max(n - 2, 0)`` rows. Groups are bounded (a day holds at most
1,440 one-minute bars), so the window never concentrates an instrument in one
task; repeated bars are removed by a map-side-combining aggregation first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.config import FEATURE_FRAME_ROWS
from tickvault.operators.clean import drop_incomplete, earliest_per_key


def add_features(
    bars: DataFrame, group_cols: Sequence[str], frame_rows: int = FEATURE_FRAME_ROWS, keep_last: bool = False
) -> DataFrame:
    """Add the four features and the label; drop each group's first and last bar.

    ``keep_last`` keeps the last bar, whose label isn't known yet."""
    w = Window.partitionBy(*group_cols).orderBy("timestamp")
    frame = w.rowsBetween(-(frame_rows - 1), 0)
    out = bars.select(
        "*",
        ((F.col("high") + F.col("low")) / 2).alias("price_avg"),
        (F.col("close") - F.col("open")).alias("price_change"),
        F.avg("close").over(frame).alias("moving_avg"),
        F.stddev_samp("close").over(frame).alias("volatility"),
        F.lead("close").over(w).alias("future_close"),
    )
    return out.where(F.col("volatility").isNotNull() & (F.lit(keep_last) | F.col("future_close").isNotNull()))


def clean_and_featurize(
    bars: DataFrame,
    group_cols: Sequence[str],
    tiebreak: str,
    frame_rows: int = FEATURE_FRAME_ROWS,
) -> DataFrame:
    """Drop incomplete bars, keep the first per timestamp by ``tiebreak`` within
    each group, then add features.

    De-duplication is an aggregation that combines map-side, so even a
    timestamp repeated a huge number of times is reduced before any shuffle;
    the feature window then works on groups of at most one bar per minute.
    """
    group_cols = list(group_cols)
    deduped = earliest_per_key(drop_incomplete(bars), [*group_cols, "timestamp"], tiebreak)
    return add_features(deduped, group_cols, frame_rows)


def daily_bar_features(bars: DataFrame, frame_rows: int = FEATURE_FRAME_ROWS) -> DataFrame:
    """Features of raw history bars, grouped by series and calendar date.

    Input columns: row_id, series, timestamp and the five values. Output adds
    year, month, day of the date and the features.
    """
    dated = bars.withColumn("_date", F.to_date("timestamp"))
    out = clean_and_featurize(dated, ["series", "_date"], "row_id", frame_rows)
    return out.select(
        "*",
        F.year("_date").alias("year"),
        F.month("_date").alias("month"),
        F.dayofmonth("_date").alias("day"),
    ).drop("_date")
