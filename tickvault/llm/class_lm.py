"""Language-model scores from a class-based bigram model.

P(word | previous word) = P(class | state) * P(word | class), where the state is the
class of the previous word. Exchange clustering gives every word of the training
texts its class:

1. On the driver, the most frequent words are exchanged one at a time, always to the
   class that gains most likelihood. Their number is fixed.
2. In distributed sweeps over the corpus, each word gathers the states beside all its
   occurrences and moves to the class that these fit best. Only the small matrix of
   classes and states is broadcast; what is known of each word stays a table.

States come from a broadcast dictionary of frequent words. All others share one state
as a previous word, but each has a class, and is joined to it when texts are scored.
"""

from __future__ import annotations

from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staged import staged
from tickvault.llm.words import as_bytes, frequent_words, slices, word_counts

#: Items exchanged on the driver: the end of a text, all less frequent words together, and single words.
ITEMS = 1024
CLASSES = 96
#: States of a previous word: its class, or that of words outside the dictionary.
STATES = CLASSES + 1
#: Passes through the items on the driver, and sweeps through all words.
ITEM_SWEEPS = 6
WORD_SWEEPS = 2
#: Bytes of text in which a task counts neighbours at a time.
TEXT_AT_ONCE = 6 << 20
#: The end of a text in word tables. No word holds white space.
END = b"\n"
#: How many transitions the class frequencies count for when transitions are smoothed.
PRIOR = 5.0


class Default(dict):
    """A dictionary with one value for all missing keys, which it doesn't keep."""

    def __init__(self, known, value: int):
        super().__init__(known)
        self.value = value

    def __missing__(self, key):
        return self.value


def numbered_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of texts, all tokens as places in that list, and the number of tokens of each text.

    The end of a text is the first of the words."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words = split.flatten()
    # White space at the border of a text leaves an empty word there.
    full = pc.binary_length(words).to_numpy() > 0
    ends = np.r_[0, np.cumsum(full)][split.offsets.to_numpy()[1:]]
    found = words.filter(pa.array(full)).view(pa.binary()).dictionary_encode()
    ids = np.insert(found.indices.to_numpy().astype(np.int64) + 1, ends, 0)
    return [END, *found.dictionary.to_pylist()], ids, np.diff(ends, prepend=0) + 1


def neighbour_counts(docs: DataFrame, singles: dict[bytes, int]) -> np.ndarray:
    """How often each item follows each other one, with the end of a text before its first word."""
    known = docs.sparkSession.sparkContext.broadcast(singles)

    def count(batches):
        pairs = np.zeros(ITEMS * ITEMS, np.int64)
        for part, _ in slices(batches):
            words, places, _ = numbered_words(part["text"])
            ids = np.array([known.value.get(w, 1) for w in words])[places]
            pairs += np.bincount(np.r_[0, ids[:-1]] * ITEMS + ids, minlength=ITEMS * ITEMS)
        for i, row in enumerate(pairs.reshape(ITEMS, ITEMS)):
            if row.any():
                yield pa.record_batch([pa.array([i], pa.int64()), pa.array([row.tobytes()], pa.binary())], ["item", "counts"])

    def add(batches):
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for item, counts in zip(batch["item"].to_pylist(), batch["counts"].to_pylist()):
                rows[item] = rows.get(item, 0) + np.frombuffer(counts, np.int64)
        yield pa.record_batch([pa.array(list(rows), pa.int64()), pa.array([r.tobytes() for r in rows.values()], pa.binary())],
                              ["item", "counts"])

    schema = "item bigint, counts binary"
    table = as_bytes(docs).mapInArrow(count, schema).repartition("item").mapInArrow(add, schema).toArrow()
    total = np.zeros((ITEMS, ITEMS), np.int64)
    for item, counts in zip(table["item"].to_pylist(), table["counts"].to_pylist()):
        total[item] = np.frombuffer(counts, np.int64)
    return total


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, n_classes: int = CLASSES, sweeps: int = ITEM_SWEEPS) -> np.ndarray:
    """The class of each item: moves single items while the likelihood of the
    class bigrams grows, at most ``sweeps`` times through all items."""
    pairs = pairs.astype(np.float64)
    size = pairs.sum(axis=0)
    order = np.argsort(-size, kind="stable")
    of = np.empty(len(pairs), np.int64)
    of[order] = np.arange(len(pairs)) % n_classes
    member = np.eye(n_classes)[of]
    between, total = member.T @ pairs @ member, member.T @ size
    for _ in range(sweeps):
        moved = 0
        for w in order[size[order] > 0]:
            old, itself = of[w], pairs[w, w]
            after, before = pairs[w] @ member, pairs[:, w] @ member
            after[old] -= itself
            before[old] -= itself
            # Take the item out, then see what each class would gain.
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= itself
            total[old] -= size[w]
            gain = (_plogp(between + after) - _plogp(between)).sum(axis=1) + (_plogp(between.T + before) - _plogp(between.T)).sum(axis=1)
            own = np.diag(between)
            gain += _plogp(own + after + before + itself) - _plogp(own + after) - _plogp(own + before) + _plogp(own)
            gain -= 2 * (_plogp(total + size[w]) - _plogp(total))
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += itself
            total[new] += size[w]
            if new != old:
                member[w, old], member[w, new], of[w] = 0, 1, new
                moved += 1
        if not moved:
            break
    return of


def _profiles(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How likely each state is beside a word of each class: log probabilities, with states before and after it as rows."""
    def logs(counts):
        smooth = counts + PRIOR * (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + len(counts))
        return np.log(smooth / smooth.sum(axis=0))
    return np.concatenate([logs(before), logs(after)])


def _neighbours(docs: DataFrame, states, only_known: bool) -> DataFrame:
    """(word, seen): for each word, and each part of the corpus, its neighbours as 2^32 * slot + count.

    The slot is the state of the previous word, or STATES + that of the next one. The numbers
    are packed as bytes, which Spark moves at once and not one by one."""

    def count(batches):
        def flush():
            words, ids, _ = numbered_words(pa.concat_arrays(held))
            state = np.array([states.value.get(w, CLASSES) for w in words])
            beside = state[ids]
            # Every text ends with an end, which so stands before the next one.
            inside = ids[:-1] != 0
            pairs, n = np.unique(np.concatenate([ids * (2 * STATES) + np.r_[state[0], beside[:-1]],
                                                 (ids[:-1] * (2 * STATES) + STATES + beside[1:])[inside]]), return_counts=True)
            word, slot = np.divmod(pairs, 2 * STATES)
            if only_known:
                keep = np.fromiter(map(states.value.__contains__, words), bool, len(words))
                words, kept = [w for w, k in zip(words, keep) if k], keep[word]
                word, slot, n = (np.cumsum(keep) - 1)[word[kept]], slot[kept], n[kept]
            starts = 8 * np.searchsorted(word, np.arange(len(words) + 1))
            seen = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer((slot << 32) + n)])
            return pa.record_batch([pa.array(words, pa.binary()), seen], ["word", "seen"])

        held, size = [], 0
        for part, texts in slices(batches):
            held.append(part["text"])
            size += sum(map(len, texts))
            if size > TEXT_AT_ONCE:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return as_bytes(docs).mapInArrow(count, "word binary, seen binary")


def _sweep(docs: DataFrame, states, profiles: np.ndarray, only_known: bool) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Move every word, or every one of the dictionary, to the class that fits its neighbours best.

    Returns (word, n, class), and how often the states stand before and after the words of each class."""
    sent = docs.sparkSession.sparkContext.broadcast(profiles)

    def move(batches):
        totals = np.zeros((2 * STATES, CLASSES))
        held: tuple[bytes, np.ndarray] | None = None

        def settle(words, counts):
            best = (counts @ sent.value).argmax(axis=1)
            np.add.at(totals.T, best, counts)
            n = counts[:, :STATES].sum(axis=1).astype(np.int64)
            return pa.record_batch([pa.array(words, pa.binary()), pa.array(n), pa.array(best.astype(np.int32)),
                                    pa.nulls(len(words), pa.list_(pa.float64()))], ["word", "n", "class", "totals"])

        for batch in batches:
            if not batch.num_rows:
                continue
            words = batch["word"].to_pylist()
            # Rows come in order of their words; the last word may go on in the next batch.
            new = np.fromiter((i == 0 or words[i] != words[i - 1] for i in range(len(words))), bool, len(words))
            place = np.cumsum(new) - 1
            seen = np.frombuffer(b"".join(batch["seen"].to_pylist()), np.int64)
            rows = np.repeat(place, pc.binary_length(batch["seen"]).to_numpy() // 8)
            counts = np.bincount(rows * (2 * STATES) + (seen >> 32), seen & 0xFFFFFFFF, (place[-1] + 1) * 2 * STATES).reshape(-1, 2 * STATES)
            words = [words[i] for i in np.flatnonzero(new)]
            if held and held[0] == words[0]:
                counts[0] += held[1]
            elif held:
                yield settle([held[0]], held[1][None])
            if len(words) > 1:
                yield settle(words[:-1], counts[:-1])
            held = words[-1], counts[-1].copy()
        if held:
            yield settle([held[0]], held[1][None])
        yield pa.record_batch([pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()),
                               pa.array([totals.ravel()], pa.list_(pa.float64()))], ["word", "n", "class", "totals"])

    moved = staged(_neighbours(docs, states, only_known).repartition("word").sortWithinPartitions("word")
                   .mapInArrow(move, "word binary, n bigint, class int, totals array<double>"), "word-classes")

    def add(batches):
        total = np.zeros(2 * STATES * CLASSES)
        for batch in batches:
            for one in batch["totals"]:
                total += one.values.to_numpy()
        yield pa.record_batch([pa.array([total], pa.list_(pa.float64()))], ["totals"])

    sums = moved.where("totals is not null").select("totals").coalesce(8).mapInArrow(add, "totals array<double>").toArrow()
    totals = sum((one.values.to_numpy() for one in sums["totals"]), np.zeros(2 * STATES * CLASSES))
    before, after = totals.reshape(2, STATES, CLASSES)
    return moved.where("word is not null").drop("totals"), before, after


def score(docs: DataFrame, training: Column, broadcast_words: int = 1 << 18) -> DataFrame:
    """Log10 probabilities of each row of ``docs`` under models of its ``training`` rows.

    A-Z count as a-z; every text has an end as its last token. Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one unigrams), score (the class model) and perplexity (10 to
    the power of -score / n_tokens). A word that no training text holds counts as one
    more word of each class. A null or empty text is just an end.
    """
    spark = docs.sparkSession
    docs = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), "text", F.coalesce(training, F.lit(True)).alias("_training"))
    seen = docs.where("_training")
    ends = spark.range(1).select(F.lit(END).alias("word"), F.lit(seen.count()).cast("bigint").alias("n")).where("n > 0")
    counts = staged(word_counts(seen, lower=True).union(ends), "training-words")
    n_total, n_words = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    common = frequent_words(counts.where(F.col("word") != F.lit(END)), broadcast_words).union(ends)
    top = sorted(((-r["n"], bytes(r["word"])) for r in common.orderBy(F.desc("n"), "word").limit(ITEMS - 1).collect() if r["word"] != END))
    items = {END: 0} | {word: i for i, (_, word) in enumerate(top[:ITEMS - 2], 2)}
    pairs = neighbour_counts(seen, items)
    of = exchange_classes(pairs)

    member, state = np.eye(CLASSES)[of], np.eye(STATES)[of]
    member[1], state[1] = 0, np.eye(STATES)[CLASSES]
    profiles = _profiles(state.T @ pairs @ member, state.T @ pairs.T @ member)
    table = dict.fromkeys(map(bytes, common.toArrow()["word"].to_pylist()), CLASSES) | {word: int(of[i]) for word, i in items.items()}
    # The words of the dictionary settle first, since they are the neighbours that all words are judged by.
    for sweep in range(WORD_SWEEPS):
        states = spark.sparkContext.broadcast(table)
        classes, before, after = _sweep(seen, states, profiles, only_known=sweep < WORD_SWEEPS - 1)
        profiles = _profiles(before, after)
        if sweep < WORD_SWEEPS - 1:
            known = classes.toArrow()
            table = dict(zip(known["word"].to_pylist(), known["class"].to_pylist()))

    kinds = np.zeros(CLASSES)
    for row in classes.groupBy("class").count().collect():
        kinds[row["class"]] = row["count"]
    size = before.sum(axis=0)
    share = (size + 1) / (size.sum() + CLASSES)
    step = (before + PRIOR * share) / (before.sum(axis=1, keepdims=True) + PRIOR)
    # What a word adds beside the logarithm of its count + 1, by state and class; the last column is for unseen words.
    each = step / (size + kinds + 1)
    adds = np.log10(np.column_stack([each, each.sum(axis=1)]))
    return _rated(docs, classes, common, states, adds, n_total, n_words)


def _rated(docs: DataFrame, classes: DataFrame, common: DataFrame, states, adds: np.ndarray, n_total: int, n_words: int) -> DataFrame:
    """Score texts: the words of ``common`` in the tasks that read them, others once joined to their classes."""
    spark = docs.sparkSession
    table = classes.join(common.select("word"), "word", "left_semi").toArrow()
    known = spark.sparkContext.broadcast([table[name].to_pylist() for name in ("word", "n", "class")])

    def rate(batches):
        words_known, n, of = known.value
        number = Default(zip(words_known, range(len(words_known))), -1).__getitem__
        logs, of = np.log10(np.array([*n, 0]) + 1.0), np.array([*of, 0])
        state = Default(states.value, CLASSES).__getitem__
        state_of = np.array([*map(state, words_known), CLASSES])
        start = state(END)
        row = TaskContext.get().partitionId() << 40
        for batch, _ in slices(batches):
            words, ids, n_tokens = numbered_words(batch["text"])
            place = np.fromiter(map(number, words), np.int64, len(words))
            at, n_texts = place[ids], len(n_tokens)
            text = np.repeat(np.arange(n_texts), n_tokens)
            before = np.r_[start, state_of[at[:-1]]]
            before[np.cumsum(n_tokens)[:-1]] = start
            found = at >= 0
            counted = np.bincount(text[found], logs[at[found]], n_texts)
            model = np.bincount(text[found], adds[before[found], of[at[found]]], n_texts)
            # Other words are counted by text and state. White space is in no word, so a text without any gets a key
            # that finds none and spreads such rows evenly.
            rest, times = np.unique((text[~found] * len(words) + ids[~found]) * STATES + before[~found], return_counts=True)
            rest, beside = np.divmod(rest, STATES)
            owner, word = np.divmod(rest, len(words))
            alone = np.setdiff1d(np.arange(n_texts), owner)
            keys = [words[i] for i in word] + [b" %d" % (row + i) for i in alone]
            owner = np.r_[owner, alone]
            # The first row of a text holds what is known of all of it.
            first = np.zeros(len(owner), bool)
            first[np.unique(owner, return_index=True)[1]] = True
            whole = pa.array(np.where(first, owner, 0), mask=~first)
            none = np.zeros(len(alone), np.int64)
            yield pa.record_batch(
                [pa.array(keys, pa.binary()), pa.array(np.r_[beside, none].astype(np.int32)), pa.array(np.r_[times, none]), pa.array(row + owner),
                 *[column.take(whole) for column in (batch["doc_id"], batch["held_out"], pa.array(n_tokens), pa.array(
                     np.bincount(text[found], minlength=n_texts)), pa.array(counted), pa.array(model))]],
                ["word", "state", "times", "row", "doc_id", "held_out", "n_tokens", "n_known", "counted", "model"])
            row += n_texts

    rows = as_bytes(docs.withColumn("held_out", ~F.col("_training")), "doc_id", "held_out").mapInArrow(
        rate, "word binary, state int, times bigint, row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
              " counted double, model double")
    small = spark.createDataFrame([(s, c, float(x)) for s, line in enumerate(adds) for c, x in enumerate(line)], "state int, class int, adds double")
    joined = rows.join(classes, "word", "left").withColumn("class", F.coalesce("class", F.lit(CLASSES))).join(F.broadcast(small), ["state", "class"])
    summed = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(F.lit(0)))).alias("n_known"),
        (F.max("counted") + F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1))).alias("counted"),
        (F.max("model") + F.sum(F.col("times") * F.col("adds"))).alias("model"))
    return summed.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_total).cast("bigint").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * log10(n_total + n_words + 1)).alias("base_score"),
        (F.col("counted") + F.col("model")).alias("score")).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
