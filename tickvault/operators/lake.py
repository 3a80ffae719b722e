"""Batch messages and the write-once lake.

A batch message is one column-major slice of an instrument's bars. The lake
files each non-empty message under the date of its **last** bar (the bar with
the greatest row index) and is write-once: the first message, by offset, for an
(instrument, date) partition lands; later ones for it are skipped.

Per-message work (counting bars, finding the first and last bar, fingerprinting
the content) is computed row by row from the parsed payload, with no shuffle.
Only the small manifest (one row per message, no payload) is grouped to decide
which message lands where; the bars of landing messages are then picked with a
join on the offset, which Spark broadcasts when the landing list is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.config import BAR_VALUES
from tickvault.functions.batches import bar_count, clean_number, parse_payload
from tickvault.functions.staging import with_computed
from tickvault.functions.timetext import parse_time_text, partition_path
from tickvault.operators.sequence import prior_max

def with_payload(messages: DataFrame, values: bool = True) -> DataFrame:
    """Add the parsed payload (six maps) and the sorted bar index of each message.

    Both are computed once per message (see ``with_computed``); ``_idx`` is
    the array of ``struct<row_index, key, text>`` sorted by row index. With
    ``values`` each value map is also sorted (``_sorted_<name>``), which the
    operators that read bar values need; message-level operators (manifest,
    landing) do without.
    """
    parsed = with_computed(messages, {"payload": parse_payload("value", timestamps_only=not values)})
    columns = {f"_sorted_{name}": _sorted_values(F.col("payload").getField(name)) for name in BAR_VALUES}
    return with_computed(parsed, {"_idx": _indexed(F.col("payload")), **(columns if values else {})})


def _sorted_values(column_map: Column) -> Column:
    """One value map as an array of ``struct<row_index, key, value>`` sorted by row index."""
    return F.array_sort(
        F.transform(
            F.map_entries(column_map),
            lambda e: F.struct(e["key"].try_cast("long").alias("row_index"), e["key"].alias("key"),
                               e["value"].alias("value")),
        )
    )


def _value_at(name: str, position: Column, key: Column) -> Column:
    """The value of column ``name`` for the bar at ``position`` with map key ``key``.

    When the value map holds the same keys as the timestamp map (the usual
    case), its sorted array lines up with the bar index and the value is read
    by position; otherwise it is looked up by key. NaN becomes null.
    """
    entry = F.get(F.col(f"_sorted_{name}"), position)
    looked_up = F.try_element_at(F.col("payload").getField(name), key)
    return clean_number(F.when(entry["key"] == key, entry["value"]).otherwise(looked_up))


def _indexed(payload: Column) -> Column:
    """Bars of a payload as a sorted array of ``struct<row_index, key, text>``."""
    entries = F.map_entries(payload.getField("timestamp"))
    return F.array_sort(
        F.transform(
            entries,
            lambda e: F.struct(
                e["key"].try_cast("long").alias("row_index"),
                e["key"].alias("key"),
                e["value"].alias("text"),
            ),
        )
    )


def manifest(parsed: DataFrame) -> DataFrame:
    """One row per message: bar count, first and last bar by row index, and the
    partition (date of the last bar) it names. Null for an empty message."""
    ends = with_computed(parsed.select("msg_offset", "series", "published_at", "payload", "_idx"), {
        "_first": F.try_element_at("_idx", F.lit(1)),
        "_last": F.try_element_at("_idx", F.lit(-1)),
    })
    stamped = with_computed(ends, {
        "_first_ts": parse_time_text(F.col("_first.text")),
        "_last_ts": parse_time_text(F.col("_last.text")),
    })
    return stamped.select(
        "msg_offset", "series", "published_at",
        bar_count(F.col("payload")).alias("n_rows"),
        F.col("_first.row_index").alias("first_index"),
        F.col("_last.row_index").alias("last_index"),
        F.col("_first_ts").alias("first_timestamp"),
        F.col("_last_ts").alias("last_timestamp"),
        F.year("_last_ts").alias("year"),
        F.month("_last_ts").alias("month"),
        F.dayofmonth("_last_ts").alias("day"),
    )


def landing(man: DataFrame) -> DataFrame:
    """The message that lands in each partition: the lowest offset among the
    non-empty messages naming it."""
    named = man.where((F.col("n_rows") > 0) & F.col("year").isNotNull())
    first = named.groupBy("series", "year", "month", "day").agg(
        F.min(F.struct("msg_offset", "n_rows")).alias("_m")
    )
    return first.select(
        "series", "year", "month", "day",
        F.col("_m.msg_offset").alias("msg_offset"),
        F.col("_m.n_rows").alias("n_rows"),
        partition_path("year", "month", "day").alias("path"),
    )


def bars_of(parsed: DataFrame, keep=("msg_offset", "series")) -> DataFrame:
    """One row per key of each message's timestamp map.

    Adds ``bar_no`` (0-based position in row-index order), ``row_index``,
    ``ts_text``, ``timestamp`` (null when the text is not valid) and the five
    values (null where absent or NaN).
    """
    sorted_cols = [f"_sorted_{name}" for name in BAR_VALUES]
    exploded = parsed.select(*keep, "payload", *sorted_cols, F.posexplode("_idx").alias("bar_no", "_bar"))
    values = [_value_at(name, F.col("bar_no"), F.col("_bar.key")).alias(name) for name in BAR_VALUES]
    return exploded.select(
        *keep,
        F.col("bar_no").cast("int").alias("bar_no"),
        F.col("_bar.row_index").alias("row_index"),
        F.col("_bar.text").alias("ts_text"),
        parse_time_text(F.col("_bar.text")).alias("timestamp"),
        *values,
    )


def landed_bars(parsed: DataFrame, landed: DataFrame) -> DataFrame:
    """Bars of the landing messages, with the partition they are filed under."""
    targets = landed.select("msg_offset", "series", "year", "month", "day")
    return bars_of(parsed.join(targets, ["msg_offset", "series"]), keep=("msg_offset", "series", "year", "month", "day"))


def content_fingerprint(parsed: DataFrame) -> DataFrame:
    """A fingerprint of each non-empty message's set of bars.

    The bars, sorted by row index and with parsed timestamps and numbers, are
    written as canonical JSON and hashed (SHA-256), so two messages with the
    same bars get the same fingerprint whatever their text layout.
    """
    payload = F.col("payload")
    bars = F.transform(
        F.col("_idx"),
        lambda b, i: F.struct(
            b["row_index"].alias("i"),
            parse_time_text(b["text"]).alias("t"),
            *[_value_at(n, i, b["key"]).alias(n) for n in BAR_VALUES],
        ),
    )
    return parsed.select(
        "msg_offset", "series",
        bar_count(payload).alias("n_rows"),
        F.sha2(F.to_json(bars), 256).alias("fingerprint"),
    ).where(F.col("n_rows") > 0)


def resent_copies(parsed: DataFrame) -> DataFrame:
    """Non-empty messages that repeat an earlier message of the same series.

    The lowest offset per fingerprint is an aggregate joined back, so a
    message re-sent very many times is reduced map-side.
    """
    fp = content_fingerprint(parsed)
    group = ["series", "n_rows", "fingerprint"]
    originals = fp.groupBy(*group).agg(F.min("msg_offset").alias("original_offset"))
    return (
        fp.join(originals, group)
        .where(F.col("msg_offset") > F.col("original_offset"))
        .select("msg_offset", "series", "original_offset", "n_rows")
    )


def index_gaps(man: DataFrame) -> DataFrame:
    """Gaps in row indices between consecutive non-empty messages of a series.

    Walking messages in offset order, a message whose first index exceeds the
    greatest last index seen so far by more than one leaves a gap.
    """
    nonempty = man.where(F.col("n_rows") > 0).select("series", "msg_offset", "first_index", "last_index")
    walked = prior_max(nonempty, ["series"], ["msg_offset"],
                       {"last_index": "_seen", "msg_offset": "before_offset"})
    return walked.where(F.col("first_index") > F.col("_seen") + 1).select(
        "series", "before_offset",
        F.col("msg_offset").alias("after_offset"),
        (F.col("_seen") + 1).alias("missing_from"),
        (F.col("first_index") - 1).alias("missing_to"),
    )


def key_conflicts(bars: DataFrame) -> DataFrame:
    """Bars whose (series, timestamp) is held by an earlier bar by (offset, index).

    The earliest bar per key is an aggregate (combined map-side) joined back.
    """
    dated = bars.where(F.col("timestamp").isNotNull())
    firsts = dated.groupBy("series", "timestamp").agg(F.min(F.struct("msg_offset", "row_index")).alias("_first"))
    return (
        dated.join(firsts, ["series", "timestamp"])
        .where(F.struct("msg_offset", "row_index") != F.col("_first"))
        .select(
            "msg_offset", "row_index", "series", "timestamp",
            F.col("_first.msg_offset").alias("first_offset"),
            F.col("_first.row_index").alias("first_index"),
        )
    )


def raw_rows(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bars into raw-table candidates and quarantined bars.

    Candidates have a valid timestamp and all five values; of bars sharing a
    (series, timestamp), the first by (offset, row index) is kept. Quarantined
    bars carry the reason: ``bad_timestamp`` or ``missing_value``.
    """
    complete = F.col("timestamp").isNotNull()
    for name in BAR_VALUES:
        complete = complete & F.col(name).isNotNull()
    reason = F.when(F.col("timestamp").isNull(), F.lit("bad_timestamp")).otherwise(F.lit("missing_value"))
    quarantined = bars.where(~complete).withColumn("reason", reason)
    good = bars.where(complete)
    first = good.groupBy("series", "timestamp").agg(
        F.min(F.struct("msg_offset", "row_index", *BAR_VALUES)).alias("_f")
    )
    kept = first.select(
        "series", "timestamp", *[F.col(f"_f.{n}").alias(n) for n in BAR_VALUES],
        F.col("_f.msg_offset").alias("msg_offset"), F.col("_f.row_index").alias("row_index"),
    )
    return kept, quarantined


def csv_lines(bars: DataFrame, partitions: DataFrame, header: str) -> DataFrame:
    """Lake CSV lines of landed bars: line 0 is the header, line k the k-th bar
    by row index. Missing values are written as ``nan``."""
    def num(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("nan"))

    body = bars.select(
        "series", "year", "month", "day",
        (F.col("bar_no") + 1).cast("int").alias("line_no"),
        F.concat_ws(",", F.col("ts_text"), *[num(n) for n in BAR_VALUES]).alias("line"),
    )
    heads = partitions.select("series", "year", "month", "day").select(
        "*", F.lit(0).alias("line_no"), F.lit(header).alias("line")
    )
    return heads.unionByName(body)
