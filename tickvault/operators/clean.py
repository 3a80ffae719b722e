"""Cleaning of bar rows: completeness, one bar per key, and the raw table's rules.

A bar is complete when none of open, high, low, close, volume is null or NaN.
Infinite values, zero volume and ``high < low`` are kept: they are data, not
gaps. Incomplete rows are removed before duplicates are resolved, so a complete
later copy survives an incomplete earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.config import BAR_VALUES


def is_complete(cols: Sequence[str] = BAR_VALUES) -> Column:
    """True when every column is neither null nor NaN."""
    checks = [F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in cols]
    return reduce(lambda a, b: a & b, checks)


def drop_incomplete(df: DataFrame, cols: Sequence[str] = BAR_VALUES) -> DataFrame:
    return df.where(is_complete(cols))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the least ``order_col`` per key, as an aggregation.

    ``min(struct(order_col, ...))`` combines map-side, so a key repeated many
    times is reduced before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = [order_col, *[c for c in rest if c != order_col]]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*ordered)).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in ordered]).select(*df.columns)


def clean_bars(bars: DataFrame) -> DataFrame:
    """Complete bars, one per (series, timestamp): the lowest row_id."""
    return earliest_per_key(drop_incomplete(bars), ["series", "timestamp"], "row_id")


def constraint_violations(bars: DataFrame) -> DataFrame:
    """Rows the raw table rejects, with the first rule each breaks.

    ``missing_value`` for an incomplete row; otherwise ``duplicate_key`` when a
    complete row with the same (series, timestamp) has a lower row_id. The
    lowest complete row_id per key is an aggregate (combined map-side) joined
    back on the key, so many copies of one key never meet in one task.
    """
    complete = is_complete()
    firsts = bars.where(complete).groupBy("series", "timestamp").agg(F.min("row_id").alias("_first"))
    flagged = bars.join(firsts, ["series", "timestamp"], "left").select(
        "row_id", "series", "timestamp",
        F.when(~complete, F.lit("missing_value"))
        .when(F.col("row_id") > F.col("_first"), F.lit("duplicate_key"))
        .alias("violation"),
    )
    return flagged.where(F.col("violation").isNotNull())
