"""Past price moves that resemble each instrument's latest one.

The latest windows, one for each instrument, go to the tasks that hold the
windows of the history. Each task returns only the nearest few of every batch.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.config import LOOKBACK
from tickvault.operators.clean import clean_bars
from tickvault.operators.sequence import ordered_positions, trailing_values
from tickvault.session import materialize

#: Distances below this are rounding errors of equal shapes.
SAME_SHAPE = 1e-6
#: About how many instruments' latest windows are compared in one pass over the history.
INSTRUMENTS_PER_PASS = 2048
DAY = 86_400_000_000  # microseconds


def _shapes(closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Standardized windows, and which of them have a shape: finite closes that are not all equal."""
    usable = np.isfinite(closes).all(axis=1) & (closes.max(axis=1) > closes.min(axis=1))
    closes = np.where(usable[:, None], closes, np.arange(closes.shape[1]))
    closes = closes / np.abs(closes).max(axis=1, keepdims=True)  # so that squares of huge prices stay finite
    return (closes - closes.mean(axis=1, keepdims=True)) / closes.std(axis=1, ddof=1, keepdims=True), usable


def _nearest(windows: DataFrame, latest: list, size: int, top: int) -> DataFrame:
    """For each of the ``latest`` windows the ``top`` nearest of every batch of ``windows``, one for each series and date."""
    wanted, usable = _shapes(np.array([r["closes"] for r in latest], float).reshape(-1, size))
    wanted = [(r["series"], r["last"] - size, shape) for r, shape, ok in zip(latest, wanted, usable) if ok]

    def compare(batches):
        for batch in batches:
            shapes, usable = _shapes(batch["closes"].flatten().to_numpy().reshape(-1, size))
            names, series = np.unique(np.array(batch["match_series"].to_pylist(), object), return_inverse=True)
            time = batch["match_timestamp"].cast(pa.int64()).to_numpy()
            order = np.lexsort((time, series))
            order = order[usable[order]]
            if not len(order):
                continue
            shapes, series, day = shapes[order], series[order], time[order] // DAY
            position = batch["position"].to_numpy()[order]
            starts = np.flatnonzero(np.r_[True, (series[1:] != series[:-1]) | (day[1:] != day[:-1])])
            ends = np.r_[starts[1:], len(order)]
            of, rows, distances = [], [], []
            for name, last_apart, shape in wanted:
                off = shapes - shape
                distance = np.sqrt(np.einsum("ij,ij->i", off, off))
                distance[distance < SAME_SHAPE] = 0
                at = np.searchsorted(names, name)
                if at < len(names) and names[at] == name:
                    distance[(series == at) & (position > last_apart)] = np.inf
                best = np.minimum.reduceat(distance, starts)
                for group in np.argsort(best, kind="stable")[:top]:
                    if best[group] < np.inf:
                        row = starts[group] + np.argmin(distance[starts[group]:ends[group]])
                        of.append(name)
                        rows.append(order[row])
                        distances.append(distance[row])
            found = batch.select(["match_series", "match_timestamp", "match_close", "next_close"]).take(pa.array(rows, pa.int64()))
            yield pa.record_batch([pa.array(of, pa.string()), pa.array(distances, pa.float64()), *found.columns],
                                  ["series", "distance", *found.schema.names])

    return windows.mapInArrow(compare, "series string, distance double, match_series string, match_timestamp timestamp_ntz, "
                                       "match_close double, next_close double")


def similar_moves(bars: DataFrame, size: int = LOOKBACK, top: int = 10) -> DataFrame:
    """The windows of the history shaped most like each series' latest ``size`` closes, and the close after each.

    A shape is a window's closes less their mean, over their sample deviation;
    windows without one (equal or infinite closes) are left out. Windows that
    share a bar with the latest one don't count, and of a series' windows ending
    on one date only the nearest does. Ties: lower series, then earlier time.
    """
    bars = ordered_positions(clean_bars(bars).select("series", "timestamp", "close"), ["series"], ["timestamp"])
    ends = bars.groupBy("series").agg(F.max("position").alias("last")).where(F.col("last") >= size - 1)
    latest = bars.join(ends, "series").where(F.col("position") > F.col("last") - size).groupBy("series", "last").agg(
        F.sort_array(F.collect_list(F.struct("position", "close")))["close"].alias("closes"))
    latest = materialize(latest)

    spans = trailing_values(bars.withColumn("bar", F.struct("timestamp", "close")), ["series"], "position", "bar", size + 1, "span")
    end = F.col("span")[size - 1]
    windows = spans.select((F.col("position") - 1).alias("position"), F.col("series").alias("match_series"),
                           end["timestamp"].alias("match_timestamp"), end["close"].alias("match_close"), F.col("close").alias("next_close"),
                           F.slice("span", 1, size)["close"].alias("closes"))
    passes = max(1, -(-latest.count() // INSTRUMENTS_PER_PASS))
    some = [latest.where(F.pmod(F.xxhash64("series"), F.lit(passes)) == i).collect() for i in range(passes)]
    near = reduce(DataFrame.unionByName, [_nearest(windows, rows, size, top) for rows in some])

    match = ["distance", "match_series", "match_timestamp"]
    daily = near.groupBy("series", "match_series", F.to_date("match_timestamp").alias("date")).agg(
        F.min(F.struct(*match, "match_close", "next_close")).alias("m")).select("series", "m.*")
    rank = F.row_number().over(Window.partitionBy("series").orderBy(*match))
    return daily.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "series", "rank", "match_series", "match_timestamp", "match_close", "next_close", "distance")
