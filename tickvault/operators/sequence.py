"""Order-dependent operators that stay parallel when one key is huge.

A window ``PARTITION BY series ORDER BY ...`` puts every row of a series in one
task; one instrument (or one busy minute of it) can carry a large share of all
rows, so that task would hold it all. These operators never group by the key
alone:

* :func:`ordered_positions` - the 0-based position of each row within its key.
  Rows are range-partitioned on (key, order) - Spark samples the boundaries,
  so a hot key is split over many tasks - and sorted within each partition;
  ``monotonically_increasing_id`` then numbers them in that order. A small
  summary (first id and row count per key and partition) turns the ids into
  positions: the rows of the key in earlier partitions plus the offset within
  this one.
* :func:`trailing_values` - the last ``size`` values up to each row, using
  fixed-size position chunks that also receive the previous chunk's tail.
* :func:`prior_max` - the greatest value among strictly earlier rows: a running
  maximum within each position chunk plus the maxima of earlier chunks.

Summary tables have one row per key and partition (or chunk) and are joined
back on that key; adaptive execution broadcasts them when they turn out small.
The numbered rows are checkpointed (see ``tickvault.session.materialize``) so
that both passes see the same numbering, and an expensive input can be
checkpointed first so that sampling and partitioning read it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.session import materialize

# Rows per chunk for trailing windows and running maxima.
CHUNK_ROWS = 8192


def _cols(cols) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    position_col: str = "position",
    checkpoint_input: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its ``keys`` group.

    ``order`` should end with a unique column so positions are stable.
    ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    keys = list(keys)
    spark = df.sparkSession
    if checkpoint_input:
        df = materialize(df)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [*keys, *_cols(order)]
    numbered = materialize(
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        numbered.groupBy(*keys, "_pid")
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(*keys, "_pid", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    return (
        numbered.join(starts, [*keys, "_pid"])
        .withColumn(position_col, (F.col("_start") + F.col("_id") - F.col("_first")).cast("long"))
        .drop("_pid", "_id", "_first", "_start")
    )


def trailing_values(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    size: int,
    out_col: str,
    chunk_rows: int = CHUNK_ROWS,
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """Keep rows with at least ``size - 1`` earlier rows; add their last ``size`` values.

    ``out_col`` is an array of ``value_col`` over positions ``p - size + 1 .. p``,
    oldest first. Positions must be 0-based and gap-free per key (as from
    :func:`ordered_positions`); values must not be null. Rows are grouped into
    chunks of ``chunk_rows`` positions and the last ``size - 1`` rows of each
    chunk are copied into the next, so one task sorts one chunk. ``also`` names
    aggregates over the same rows, which cost less than arrays of structs.
    """
    if chunk_rows < size:
        raise ValueError("chunk_rows must be at least the window size")
    keys = list(keys)
    pos = F.col(position_col)
    home = F.floor(pos / F.lit(chunk_rows))
    tail = (pos % F.lit(chunk_rows)) >= F.lit(chunk_rows - (size - 1))
    spread = df.withColumn(
        "_chunk", F.explode(F.when(tail, F.array(home, home + 1)).otherwise(F.array(home)))
    ).withColumn("_home", F.col("_chunk") == home)
    frame = Window.partitionBy(*keys, "_chunk").orderBy(position_col).rowsBetween(-(size - 1), 0)
    return (
        spread.select("*", F.collect_list(value_col).over(frame).alias(out_col),
                      *[value.over(frame).alias(name) for name, value in (also or {}).items()])
        .where(F.col("_home") & (pos >= F.lit(size - 1)))
        .drop("_chunk", "_home")
    )


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    values: dict[str, str],
    checkpoint_input: bool = True,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """For each ``{value_col: out_col}``, add the greatest value among rows
    strictly earlier in ``order`` within the key (null for the first row).

    Ordered by a unique column, the prior maximum of that column is the
    previous row's value.
    """
    keys = list(keys)
    positioned = ordered_positions(df, keys, order, "_pos", checkpoint_input)
    chunked = positioned.withColumn("_chunk", F.floor(F.col("_pos") / F.lit(chunk_rows)))
    w = Window.partitionBy(*keys, "_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.select("*", *[F.max(v).over(w).alias(f"_in_{o}") for v, o in values.items()])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = chunked.groupBy(*keys, "_chunk").agg(*[F.max(v).alias(f"_c_{o}") for v, o in values.items()])
    before = per_chunk.select(
        *keys, "_chunk", *[F.max(f"_c_{o}").over(earlier).alias(f"_pre_{o}") for o in values.values()]
    )
    out = within.join(before, [*keys, "_chunk"])
    for o in values.values():
        out = out.withColumn(o, F.greatest(f"_in_{o}", f"_pre_{o}")).drop(f"_in_{o}", f"_pre_{o}")
    return out.drop("_chunk", "_pos")
