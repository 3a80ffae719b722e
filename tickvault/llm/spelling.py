"""Group spelling variants: rare words one edit away from a much more frequent one.

All pairs of words that differ by one inserted, deleted or replaced character are
found by dynamic programming over sorted lists. Words that start alike share the
first rows of their edit matrix against a given word, so these rows are computed
once for each range of the sorted list with a common prefix. One edit only needs
the three middle cells of a row, and a range is skipped as soon as all three
exceed one.

Two such words agree before the edit and after it. So each word goes into a list
with those that share its first half, and into one with those that share its
second half (sorted from the end). A list that is still too long for a task is split
by half of what remains, and so on. Where only one character is left open, its
length is bounded by the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staged import staged
from tickvault.llm.words import FLUSH_WORDS, as_bytes, slices

#: Runs of Latin letters, the accented ones of U+00C0 to U+00FF included, in lower-cased UTF-8.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: Words in a list that isn't split further.
LONGEST_LIST = 10_000
#: Words that a task handles at a time, in one list or several.
WORDS_AT_ONCE = 40_000


def letter_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n): runs of letters, A-Z in lower case, with enough characters and occurrences."""

    def count(batches):
        counts: Counter = Counter()

        def flush():
            # The second byte of an accented letter isn't a character of its own.
            long = {w: n for w, n in counts.items() if len(w) - w.count(b"\xc3") >= min_length}
            counts.clear()
            return pa.record_batch([pa.array(list(long), pa.binary()), pa.array(list(long.values()), pa.int64())], ["word", "n"])

        for _, texts in slices(batches):
            for text in texts:
                counts.update(LETTERS.findall(text.lower()))
            if len(counts) > FLUSH_WORDS:
                yield flush()
        yield flush()

    return (as_bytes(docs).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count).select(F.col("word").cast("string").alias("word"), "n"))


def _lists(words: DataFrame, min_length: int) -> DataFrame:
    """Each word with the lists it belongs to.

    A list holds words of ``short`` or ``short + 1`` characters that agree before
    character ``low`` and in their last ``short - high`` ones."""
    # As the shorter or equally long word of a pair, and as the longer one.
    both = words.select("word", "n", F.explode(F.expr("array(char_length(word), char_length(word) - 1)")).alias("short")).where(
        F.col("short") >= min_length)
    return _keyed(both.select("word", "n", "short", F.lit(0).alias("low"), F.col("short").alias("high")))


def _keyed(lists: DataFrame) -> DataFrame:
    """Halve the open part of each list, and name the halves by what their words share."""
    halves = F.expr("explode(array(struct(low, low + (high - low) div 2 AS high), struct(low + (high - low) div 2 AS low, high)))")
    return lists.select("word", "n", "short", halves.alias("part")).select(
        "word", "n", "short", "part.*").where("low < high").withColumn("key", F.expr(
            "concat_ws(' ', short, low, high, left(word, low), right(word, short - high))"))


def _bounded_lists(words: DataFrame, min_length: int) -> DataFrame:
    """The lists of all words, those of over LONGEST_LIST words split until none is left."""
    lists, done = staged(_lists(words, min_length), "word-lists"), []
    while True:
        long = staged(lists.where("high - low > 1").groupBy("key").count().where(F.col("count") > LONGEST_LIST).select("key"), "long-lists")
        if long.isEmpty():
            break
        done.append(lists.join(long, "key", "left_anti"))
        lists = staged(_keyed(lists.join(long, "key", "left_semi").drop("key")), "word-lists")
    for part in done:
        lists = lists.unionByName(part)
    return lists


def one_edit_apart(words: list[str], groups: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of all words of a group that are one edit apart, both ways.

    ``words`` are sorted within each of the consecutive ``groups`` and agree in
    their first ``shared`` characters there."""
    size = len(words)
    length = np.fromiter(map(len, words), np.int64, size)
    start = np.cumsum(length) - length
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")

    def letter(word, at):
        """The character at a place of each word, 0 outside of it."""
        inside = (at >= 0) & (at < length[word])
        return np.where(inside, letters[np.where(inside, start[word] + at, 0)], 0)

    # How many characters each word shares with the one before it.
    common = np.where(np.diff(groups, prepend=-1) == 0, 0, -1)
    alike, at = np.flatnonzero(common == 0), 0
    while len(alike):
        one = letter(alike, at)
        alike = alike[(one > 0) & (one == letter(alike - 1, at))]
        common[alike] += 1
        at += 1
    order = np.argsort(common, kind="stable")
    edges = np.searchsorted(common[order], np.arange(length.max(initial=0) + 2))
    first = np.searchsorted(groups, groups)
    last = np.searchsorted(groups, groups, side="right")

    found = []
    # A word to compare, a range of the list, and the middle cells of the row of its common prefix.
    state = [np.zeros(0, np.int64)] * 6
    for depth in range(int(shared.min(initial=0)), int(length.max(initial=0)) + 1):
        new = np.flatnonzero((shared == depth) & (last - first > 1))
        one = np.ones(len(new), np.int64)
        state = [np.concatenate(x) for x in zip(state, (new, first[new], last[new], one if depth else 2 * one, 0 * one, one))]
        word, low, high, *_ = state
        if not len(word):
            continue
        # Split the ranges where the next character changes.
        cuts = order[edges[depth]:edges[depth + 1]]
        a, b = np.searchsorted(cuts, low, side="right"), np.searchsorted(cuts, high)
        n = b - a + 1
        which = np.repeat(np.arange(len(word)), n)
        place = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        cuts = np.append(cuts, 0)
        lower = np.where(place == 0, low[which], cuts[a[which] + place - 1])
        upper = np.where(place == n[which] - 1, high[which], cuts[np.minimum(a[which] + place, len(cuts) - 1)])
        word, left, middle, right = (x[which] for x in (state[0], *state[3:]))

        next_letter = letter(lower, depth)
        ended = next_letter == 0
        beyond = length[word] - depth
        edits = np.choose(np.clip(beyond + 1, 0, 2), (left, middle, right))
        hit = ended & (np.abs(beyond) <= 1) & (edits == 1)
        found.append((word[hit], lower[hit]))

        left = np.minimum(left + (next_letter != letter(word, depth - 1)), middle + 1)
        middle = np.minimum(np.minimum(middle + (next_letter != letter(word, depth)), right + 1), left + 1)
        right = np.minimum(right + (next_letter != letter(word, depth + 1)), middle + 1)
        go_on = ~ended & (np.minimum(np.minimum(left, middle), right) <= 1)
        state = [x[go_on] for x in (word, lower, upper, left, middle, right)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _agree(a: str, b: str) -> int:
    """How many characters two words share before they differ."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _search(batches):
    """Rows of lists, in order, to pairs of near words."""

    def near(rows: pa.Table):
        column = {name: rows[name].to_pylist() for name in ("key", "word", "scan")}
        n, short, low, high, shared = (rows[name].to_numpy() for name in ("n", "short", "low", "high", "shared"))
        groups = np.cumsum([0, *(a != b for a, b in zip(column["key"], column["key"][1:]))])
        a, b = one_edit_apart(column["scan"], groups, shared)
        word = column["word"]
        # A pair may share several lists: the first difference names the one that counts.
        keep = [min(len(word[i]), len(word[j])) == short[i] and low[i] <= min(_agree(word[i], word[j]), short[i] - 1) < high[i]
                for i, j in zip(a.tolist(), b.tolist())]
        a, b = a[keep], b[keep]
        return pa.record_batch([rows["word"].combine_chunks().take(pa.array(a)), rows["word"].combine_chunks().take(pa.array(b)), pa.array(n[b])],
                               ["word", "near", "near_n"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= WORDS_AT_ONCE:
            rows = pa.Table.from_batches(held)
            keys = rows["key"].to_pylist()
            whole = next((i for i in range(len(keys) - 1, 0, -1) if keys[i] != keys[i - 1]), 0)
            if whole:
                yield near(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if sum(map(len, held)):
        yield near(pa.Table.from_batches(held))


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """(word, near, near_n): all words one edit apart, both ways, of (word, n) with different words."""
    # Scan from the end that more characters are shared at.
    flipped = F.col("short") - F.col("high") > F.col("low")
    lists = _bounded_lists(words, min_length).select(
        "key", "word", "n", "short", "low", "high", F.when(flipped, F.reverse("word")).otherwise(F.col("word")).alias("scan"),
        F.when(flipped, F.col("short") - F.col("high")).otherwise(F.col("low")).alias("shared"))
    return lists.repartition("key").sortWithinPartitions("key", "scan").mapInArrow(_search, "word string, near string, near_n bigint")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each frequent enough word of the texts.

    Words are runs of Latin letters with A-Z in lower case, at least ``min_length``
    characters and ``min_count`` occurrences ``n``. ``n_near`` counts the words one
    edit away. The most frequent of these (ties: the first in code-point order) is
    the word's ``form`` if it occurs at least ``dominance`` times as often, with
    ``form_n`` occurrences; else both are null. ``root`` follows forms to the last.

    Null and empty texts have no words; without words there are no rows. Columns other
    than the text aren't used."""
    words = staged(letter_words(docs, min_length, min_count), "letter-words")
    best = near_words(words, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    dominant = -F.col("best.minus") >= dominance * F.col("n")
    forms = staged(words.join(best, "word", "left").select(
        "word", F.when(dominant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(dominant, -F.col("best.minus")).alias("form_n")), "forms")
    # Each step doubles how far a root is ahead.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.select("word", "root").join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next IS NOT NULL").isEmpty():
            break
    return forms.join(roots.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
