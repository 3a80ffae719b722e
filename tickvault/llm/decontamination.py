"""Benchmark decontamination: find and remove passages of test sets in documents.

Texts are normalised to words; every window of 13 words of a benchmark item is
hashed, and the hashes are broadcast. Documents are scanned once, word by word, so
their texts never travel: a place is looked at closer where the 13 words from there
have a known hash, or where a shorter item's first word stands. Only windows with a
known hash go on to have their words compared. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.staging import with_computed
from tickvault.llm.staged import staged

#: Benchmark windows up to this number are broadcast (two numbers each); more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: Column) -> Column:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and all characters beyond ASCII."""
    plain = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"^[\x00-\x2F\x3A-\x60\x7B-\x7F]+", "")
    words = F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(words, lambda w: w != "")


def _places(size: int, with_first: bool) -> Column:
    """For each word in column ``words``, the hash of the ``size`` words from there (null near the end), and its own if asked for."""
    whole = F.size("words") - size
    return F.transform(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.struct(
        *([F.xxhash64(F.get("words", i)).alias("first")] if with_first else []),
        F.when(i <= whole, F.xxhash64(*[F.get("words", i + k) for k in range(size)])).alias("hash")))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(words, hash, items) of the different windows of all items; an item of fewer
    words, but not none, is a single window."""
    items = with_computed(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"),
                          {"words": normalised_words(F.col("text"))}).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    windows = items.select("item_id", "words", length.alias("length"), starts.alias("start")).select(
        "item_id", F.slice("words", F.col("start"), F.col("length")).alias("words"))
    # An array has the hash of its elements one after the other.
    return windows.groupBy("words").agg(F.collect_set("item_id").alias("items")).withColumn("hash", F.xxhash64("words"))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5) -> DataFrame:
    """How much of each row of ``docs`` stems from ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside an occurring window), hits (the
    hit runs as 0-based start and length in words), items (ids of the items with
    an occurring window, sorted as text) and contaminated (at least
    ``min_percent`` percent of the words are hit). Texts without words, null
    ones among them, have no hits. Rows equal in doc_id and text get equal results.
    """
    windows = staged(benchmark_windows(benchmark, window_words), "benchmark-windows")
    known = windows.where(F.size("words") == window_words).select("hash", F.lit(True).alias("long")).distinct()
    short = windows.where(F.size("words") < window_words)
    firsts = short.groupBy(F.xxhash64(F.get("words", F.lit(0))).alias("first")).agg(F.collect_set(F.size("words")).alias("lengths"))
    n_windows, has_short = windows.count(), not short.isEmpty()
    if n_windows <= BROADCAST_WINDOWS:
        known, firsts = F.broadcast(known), F.broadcast(firsts)
    key = [docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash")]
    worded = with_computed(docs.select(*key, "text"), {"words": normalised_words(F.col("text"))}).drop("text")
    at = worded.where(F.size("words") > 0).select("doc_id", "text_hash", "words", F.posexplode(_places(window_words, has_short)).alias("start", "at"))
    at = at.select("doc_id", "text_hash", "words", "start", "at.*").join(known, "hash", "left")
    lengths = F.when(F.col("long"), F.array(F.lit(window_words))).otherwise(F.array().cast("array<int>"))
    if has_short:
        at = at.join(firsts, "first", "left")
        lengths = F.concat(lengths, F.coalesce("lengths", F.array().cast("array<int>")))
        at = at.where("long or lengths is not null")
    else:
        at = at.where("long")
    found = at.select("doc_id", "text_hash", "words", "start", F.explode(lengths).alias("length")).where(
        F.col("start") + F.col("length") <= F.size("words")).select(
        "doc_id", "text_hash", "start", F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
    base = with_computed(docs.select(*key, "text"), {"n_words": F.size(normalised_words(F.col("text"))).cast("bigint")}).drop("text")
    none = F.array().cast("array<struct<start:int,length:int>>")
    if not n_windows:
        return base.select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"), none.alias("hits"),
                           F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"))
    # Equal hashes are not enough: the words decide.
    hits = found.withColumn("hash", F.xxhash64("words")).join(windows, ["hash", "words"]).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("start", F.size("words").alias("length")))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # Runs of overlapping or touching windows, in order of their starts.
    merged = F.aggregate("spans", none, lambda runs, s: F.when(
        (F.size(runs) > 0) & (F.get(runs, F.size(runs) - 1)["start"] + F.get(runs, F.size(runs) - 1)["length"] >= s["start"]),
        F.concat(F.slice(runs, F.lit(1), F.size(runs) - 1), F.array(F.struct(
            F.get(runs, F.size(runs) - 1)["start"].alias("start"),
            F.greatest(F.get(runs, F.size(runs) - 1)["length"],
                       s["start"] + s["length"] - F.get(runs, F.size(runs) - 1)["start"]).alias("length")))),
    ).otherwise(F.concat(runs, F.array(s))))
    hits = with_computed(hits, {"hits": merged}).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "hits", "items")
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, run: total + run["length"])
    return (base.join(hits, base["doc_id"].eqNullSafe(hits["hit_id"]) & (base["text_hash"] == hits["hit_hash"]), "left")
            .select("doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).alias("n_hit"), F.coalesce("hits", none).alias("hits"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))))
