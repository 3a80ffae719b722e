"""Phrases whose words stand together more often than by themselves.

Phrases grow word by word, by set-oriented mining over persisted relations:

* An occurrence relation of length k lists where each frequent phrase of k words
  stands, in order of piece and position. Pieces are the stretches between
  punctuation marks; an unused position follows each, so phrases never cross it.
* Two phrases of k words at neighbouring positions of a piece make one of k + 1.
  As the relation is in order, a merge join only compares neighbouring rows.
* Groups of equal pairs are counted over the whole corpus, and the occurrences are
  semi-joined with the frequent groups before they are extended again.

Occurrences are stored in blocks of some million positions, with a number for the
phrase at each (0 for none), so joins stay within a block and only counts of
different pairs are shuffled. The semi-join uses a bit table of bounded size. It
may let some rare phrases pass, which the next count removes; a very large number
of frequent phrases makes it less selective, never wrong.

Words and phrases are compared by 63-bit hashes of themselves, with their language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickvault.llm.staged import staged
from tickvault.llm.words import as_bytes, slices

#: Positions in a block of occurrences, unless a single document has more. A task holds some ten times 8 bytes for each.
BLOCK_POSITIONS = 500_000
#: Bytes sent to a Python task at a time. A block is a single row, so a count of rows doesn't bound them.
BATCH_BYTES = 8 << 20
#: Different words a task gathers before it passes their counts on.
FLUSH_WORDS = 150_000
#: Bits of the largest semi-join table (16 MB).
MOST_BITS = 1 << 27
POSITIVE = (1 << 63) - 1
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
BLOCK = "phrases binary, ids binary"


@contextmanager
def _small_batches(spark: SparkSession):
    """Bound the bytes of Arrow batches while the steps inside run."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _words(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z only), and "." where a piece ends."""
    return text.lower().translate(BREAKS).replace(b".", b" . ").split()


def _word_id(lang: bytes, word: bytes) -> int:
    return xxh3_64_intdigest(lang + b" " + word) & POSITIVE


def _joined_id(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of the phrase that two overlapping ones make."""
    mixed = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(factor)
    return ((mixed ^ mixed >> np.uint64(30)) & np.uint64(POSITIVE)).astype(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(docs["lang"].cast("string"), F.lit("und")).cast("binary") if "lang" in docs.columns else F.lit(b"und")
    return as_bytes(docs, lang.alias("lang"))


def _count_words(docs: DataFrame) -> DataFrame:
    """(id, lang, word, n) for the different words of each language."""

    def count(batches):
        counts = defaultdict(Counter)

        def flush():
            rows = [(_word_id(lang, w), lang, w, n) for lang, words in counts.items() for w, n in words.items() if w != b"."]
            counts.clear()
            columns = zip(*rows) if rows else ([], [], [], [])
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.int64()))],
                ["id", "lang", "word", "n"])

        for batch, texts in slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), texts):
                counts[lang].update(_words(text))
            if sum(map(len, counts.values())) > FLUSH_WORDS:
                yield flush()
        yield flush()

    return (_texts(docs).mapInArrow(count, "id bigint, lang binary, word binary, n bigint")
            .groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))


def _bit_table(frequent: DataFrame):
    """A broadcast table with the bit of each frequent id set; its size is bounded."""
    bits = min(1 << (16 * frequent.count() + 1024).bit_length(), MOST_BITS)
    at = F.col("id").bitwiseAND(F.lit(bits - 1))
    words = (frequent.select(F.shiftright(at, 6).cast("int").alias("at"), at.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    table = np.zeros(bits // 64, "<i8")
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(table.tobytes())


def _block(phrases: np.ndarray, ids) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([phrases.astype("<i4").tobytes()], pa.binary()),
                                       pa.array([np.asarray(ids, "<i8").tobytes()], pa.binary())], ["phrases", "ids"])


def _blocks(batches):
    for batch in batches:
        for phrases, ids in zip(batch["phrases"], batch["ids"]):
            yield np.frombuffer(phrases.as_buffer(), "<i4"), np.frombuffer(ids.as_buffer(), "<i8")


class _Numbers(dict):
    """Numbers the frequent words of a language within a block, from 1; other words are 0."""

    def __init__(self, lang: bytes, bits: bytes, ids: list[int]):
        self.lang, self.bits, self.ids = lang, bits, ids
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        key = _word_id(self.lang, word)
        at = key & (len(self.bits) * 8 - 1)
        number = 0
        if self.bits[at >> 3] >> (at & 7) & 1:
            self.ids.append(key)
            number = len(self.ids)
        self[word] = number
        return number


def _word_occurrences(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """The occurrence relation of the frequent words."""
    table = _bit_table(frequent)

    def number(batches):
        numbers, ids, held, size = {}, [], [], 0
        for batch, texts in slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), texts):
                if lang not in numbers:
                    numbers[lang] = _Numbers(lang, table.value, ids)
                words = _words(text)
                held += np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)
                size += len(words) + 1
                if size >= BLOCK_POSITIONS:
                    yield _block(np.concatenate(held), ids)
                    numbers, ids, held, size = {}, [], [], 0
        if held:
            yield _block(np.concatenate(held), ids)

    return staged(_texts(docs).mapInArrow(number, BLOCK), "occurrences")


def _neighbours(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a phrase is followed by another one, and both their numbers in one."""
    at = np.flatnonzero((phrases[:-1] > 0) & (phrases[1:] > 0))
    return at, phrases[at].astype(np.int64) << 32 | phrases[at + 1]


def _count_neighbours(occurrences: DataFrame) -> DataFrame:
    """(left, right, n): how often two phrases overlap by all but one word."""

    def count(batches):
        for phrases, ids in _blocks(batches):
            pairs, n = np.unique(_neighbours(phrases)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids[(pairs >> 32) - 1]), pa.array(ids[(pairs & 0xFFFFFFFF) - 1]), pa.array(n)],
                                             ["left", "right", "n"])

    return (occurrences.mapInArrow(count, "left bigint, right bigint, n bigint")
            .groupBy("left", "right").agg(F.sum("n").alias("n")))


def _extend(occurrences: DataFrame, frequent: DataFrame) -> DataFrame:
    """The occurrence relation of phrases one word longer, semi-joined with the frequent ones."""
    table = _bit_table(frequent)

    def join(batches):
        bits = np.frombuffer(table.value, np.uint8)
        for phrases, ids in _blocks(batches):
            at, pairs = _neighbours(phrases)
            pairs, which = np.unique(pairs, return_inverse=True)
            joined = _joined_id(ids[(pairs >> 32) - 1], ids[(pairs & 0xFFFFFFFF) - 1])
            bit = joined & (len(bits) * 8 - 1)
            keep = bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0
            longer = np.zeros(len(phrases), np.int32)
            longer[at] = np.where(keep, np.cumsum(keep), 0)[which]
            yield _block(longer, joined[keep])

    return staged(occurrences.mapInArrow(join, BLOCK), "occurrences")


def _with_ids(pairs: DataFrame) -> DataFrame:
    def add(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_joined_id(batch["left"].to_numpy(), batch["right"].to_numpy())), *batch.columns],
                                             ["id", "left", "right", "n"])

    return pairs.mapInArrow(add, "id bigint, left bigint, right bigint, n bigint")


def _candidates(docs: DataFrame, longest: int, min_count: int, contained: int) -> tuple[list[DataFrame], DataFrame]:
    """The candidates of each length, and the number of words of each language."""
    # Rare words only count towards the totals: one row for each language.
    is_frequent = F.col("n") >= min_count
    words = staged(_count_words(docs).select("lang", "n", *[F.when(is_frequent, F.col(c)).alias(c) for c in ("id", "word")])
                   .groupBy("lang", "id", "word").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    counts = F.array("n")
    frequent = staged(words.where("word is not null").select(
        "id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", counts.alias("heads"), counts.alias("tails")),
        "phrases-1")
    occurrences = _word_occurrences(docs, frequent)
    found = []
    for length in range(2, longest + 1):
        pairs = staged(_with_ids(_count_neighbours(occurrences).where(F.col("n") >= min_count)), "pairs")
        left = frequent.select(F.col("id").alias("left"), "lang", "phrase", "heads")
        right = frequent.select(F.col("id").alias("right"), "last", "tails")
        # heads and tails: occurrences of the first and last 1, 2, ... words.
        longer = staged(pairs.join(left, "left").join(right, "right").select(
            "id", "lang", F.concat("phrase", F.lit(b" "), "last").alias("phrase"), "last", "n",
            F.concat("heads", counts).alias("heads"), F.concat("tails", counts).alias("tails")), f"phrases-{length}")
        if found:
            inside = pairs.select(F.explode(F.array("left", "right")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("within"))
            found[-1] = found[-1].join(inside, "id", "left").where(
                F.expr(f"within IS NULL OR 100 * CAST(within AS DECIMAL(20, 0)) < {contained} * CAST(n AS DECIMAL(20, 0))")).drop("within")
        found.append(longer)
        if length < longest:
            occurrences = _extend(occurrences, longer)
        frequent = longer
    return found, totals


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, contained: int = 80, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of each language.

    Texts are lower-cased (A-Z only) and split into pieces at ``. , ; : ! ?`` and
    line ends, and pieces into words at spaces and tabs. A candidate is a phrase of
    2 to ``longest`` words with at least ``min_count`` occurrences ``a``, overlapping
    ones included. For each cut into two parts with ``l`` and ``r`` occurrences,
    2000000 a / (l + r) is rounded down, and the lowest value is the score (the
    first such cut counts). A candidate leaves if a longer one that contains it has at
    least ``contained`` percent of its occurrences. ``n`` is the number of words of
    the language.

    Each language keeps its ``most`` best candidates by score, then ``a``, then phrase
    in byte order. A null or missing ``lang`` counts as "und"; null texts are empty, and
    without frequent phrases there are no rows. Other columns are ignored."""
    with _small_batches(docs.sparkSession):
        found, totals = _candidates(docs, longest, min_count, contained)
    cuts = F.expr("""array_min(transform(sequence(1, size(heads) - 1), k -> struct(
        CAST(2000000 AS DECIMAL(7, 0)) * CAST(n AS DECIMAL(19, 0))
            div (CAST(heads[k - 1] AS DECIMAL(19, 0)) + CAST(tails[size(tails) - k - 1] AS DECIMAL(19, 0))) AS score,
        k AS k, heads[k - 1] AS l, tails[size(tails) - k - 1] AS r)))""")
    scored = reduce(DataFrame.unionByName, found).select("lang", "phrase", F.col("n").alias("a"), cuts.alias("cut"))
    # A language may have any number of candidates. Its best ones are among the best of each part, so no task ranks them all.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    for group in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)
    return scored.join(totals, "lang").select(
        F.col("lang").cast("string").alias("lang"), F.col("rank").cast("bigint").alias("rank"), F.col("phrase").cast("string").alias("phrase"),
        "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
