"""Toxicity scores by weak supervision.

Many simple voters look at a text: a list of insults, lexicons of words and word
beginnings that mark toxic texts in a labelled sample, and patterns such as
shouting. A generative model estimates from the votes on all texts how often each
voter fires on toxic and on clean ones, and how much voters repeat each other.
Its posterior labels train a linear classifier over votes and single lexicon
entries, which gives the scores.

One pass over the corpus notes votes and entries of each text; everything after
works on these few numbers.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staged import staged
from tickvault.llm.words import as_bytes, slices

#: Common insults in English, French, German and Spanish.
INSULTS = """
arschloch asshole bastard bitch cabrón clown connard cretin crétin disgusting dummkopf dumb estúpido filthy freak
gilipollas idiot idiota idiote idioten imbecile imbécil imbécile jerk loser miststück moron pathetic pendejo pig puta
salaud salope scum scumbag stupid trash trottel ugly vermin wichser worthless
""".split()
#: Lexicons by the number of letters an entry compares at the start of a word (0: the whole word).
BEGINNINGS = (0, 4, 5, 6, 7)
#: Lexicon entries in all. Each counts once for one different word that matches it, and again for three.
ENTRIES = 600
MANY = 3
PATTERNS = (re.compile(r"\w\*+\w"), re.compile(r"!{2,}"), re.compile(r"\b(?:\w*[^\W\d_a-zß-ÿ]{4,}\W+){5}"))
#: Votes: the insults, each lexicon, many matches in any lexicon, and the patterns.
VOTERS = 1 + len(BEGINNINGS) + 1 + len(PATTERNS)
#: How often a given label is right.
LABEL_ACCURACY = 0.995
#: Inputs of the classifier: each entry for one match and for many, and each vote.
FEATURES = 2 * ENTRIES + VOTERS


def entries_of(word: str) -> list[tuple[int, str]]:
    """The lexicon entries that a word can match."""
    word = word.strip("\"'.,;:!?()[]{}<>*#$%&|-")
    return [(n, word[:n] if n else word) for n in BEGINNINGS if len(word) > n] if len(word) > 2 else []


def _sample(labels: DataFrame, training: Column, rows: int) -> DataFrame:
    """About ``rows`` labelled (doc_id, toxic) of the training part, chosen by a hash of their id."""
    known = labels.where(training & labels["toxic"].isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = min(1.0, rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))


def learn_entries(texts: DataFrame) -> dict[tuple[int, str], int]:
    """The ENTRIES lexicon entries most typical of toxic texts in a labelled sample (text, toxic), numbered."""

    def count(batches):
        seen: Counter = Counter()
        for batch, texts_ in slices(batches):
            for toxic, text in zip(batch["toxic"].to_pylist(), texts_):
                words = set(text.decode("utf-8", "replace").lower().split())
                seen.update((toxic, *e) for e in {e for w in words for e in entries_of(w)})
        keys = list(zip(*seen)) or [(), (), ()]
        yield pa.record_batch([pa.array(keys[0], pa.int32()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.string()),
                               pa.array(list(seen.values()), pa.int64())], ["toxic", "size", "entry", "n"])

    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return {}
    counts = (as_bytes(texts, "toxic").mapInArrow(count, "toxic int, size int, entry string, n bigint").groupBy("size", "entry")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                   F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")))
    # Toxic texts with the entry, less ten times what as many clean ones would have.
    excess = F.col("bad") - 10 * (F.col("good") + 0.1) * (totals[1] / totals[0])
    best = counts.where("bad >= 3").withColumn("excess", excess).where("excess > 0").orderBy(F.desc("excess"), "size", "entry").limit(ENTRIES)
    return {(r["size"], r["entry"]): i for i, r in enumerate(best.collect())}


def mark(docs: DataFrame, entries: dict[tuple[int, str], int], *columns: str) -> DataFrame:
    """``columns``, the votes (a bit for each voter) and the matched features of each text."""
    sizes = [size for size, _ in entries]

    def look(batches):
        matches: dict[str, tuple[int, ...]] = {}
        insults = set(INSULTS)
        for batch, texts in slices(batches):
            votes, features = [], []
            for raw in texts:
                text = raw.decode("utf-8", "replace")
                found: Counter = Counter()
                vote = 0
                for word in set(text.lower().split()):
                    hit = matches.get(word)
                    if hit is None:
                        if len(matches) > 500_000:
                            matches.clear()
                        own = entries_of(word)
                        hit = matches[word] = (*[entries[e] for e in own if e in entries],
                                               *[-1 for n, w in own if n == 0 and w in insults])
                    if hit:
                        found.update(hit)
                vote |= bool(found.pop(-1, 0))
                for i in found:
                    vote |= 2 << BEGINNINGS.index(sizes[i])
                vote |= any(n >= MANY for n in found.values()) << len(BEGINNINGS) + 1
                for i, pattern in enumerate(PATTERNS):
                    vote |= bool(pattern.search(text)) << len(BEGINNINGS) + 2 + i
                votes.append(vote)
                features.append(sorted([2 * i for i in found] + [2 * i + 1 for i, n in found.items() if n >= MANY]
                                       + [2 * ENTRIES + i for i in range(VOTERS) if vote >> i & 1]))
            yield pa.record_batch([*[batch[c] for c in columns], pa.array(votes, pa.int32()), pa.array(features, pa.list_(pa.int32()))],
                                  [*columns, "votes", "features"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns)
    return as_bytes(docs, *columns).mapInArrow(look, f"{kinds}, votes int, features array<int>")


def _bits(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(VOTERS) & 1).astype(float)


class LabelModel:
    """Probability that a text is toxic, given its votes."""

    def __init__(self, votes: np.ndarray, times: np.ndarray, labelled: np.ndarray, rounds: int = 25):
        """``votes`` are the different patterns of votes and ``times`` how often each
        occurs; ``labelled`` (pattern, label, times) starts the estimate and stays part of it."""
        fired, given = _bits(votes), _bits(labelled[:, 0])
        sure = np.where(labelled[:, 1] == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
        self.weight = np.ones(VOTERS)
        self._estimate(given, labelled[:, 2], sure)
        for _ in range(rounds):
            self._estimate(np.r_[fired, given], np.r_[times, labelled[:, 2]], np.r_[self.posterior(votes), sure])

    def _estimate(self, fired: np.ndarray, times: np.ndarray, toxic: np.ndarray) -> None:
        together = np.zeros((VOTERS, VOTERS))
        self.rates, size = [], []
        for share in (1 - toxic, toxic):
            mass = times * share
            rate = (mass @ fired + 0.5) / (mass.sum() + 1)
            off = fired - rate
            together += (off * mass[:, None]).T @ off
            self.rates.append(rate)
            size.append(mass.sum() + 1)
        spread = np.sqrt(np.diag(together)) + 1e-9
        # Votes that go together within a class repeat each other, so each counts for less.
        self.weight = 1 / np.maximum(together / np.outer(spread, spread), 0).sum(axis=1).clip(1)
        self.prior = np.log(size[1] / size[0])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        fired, (clean, toxic) = _bits(votes), self.rates
        evidence = fired * np.log(toxic / clean) + (1 - fired) * np.log((1 - toxic) / (1 - clean))
        return 1 / (1 + np.exp(-(self.prior + evidence @ self.weight).clip(-30, 30)))


def fit_linear(features: list[list[int]], target: np.ndarray, steps: int = 600, penalty: float = 0.1) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression on soft labels (gradient steps scaled for each feature)."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.array([x for f in features for x in f], np.int64)
    weights, bias = np.zeros(FEATURES), 0.0
    seen, seen_bias = np.full(FEATURES, 1e-6), 1e-6
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-(bias + np.bincount(row, weights[column], len(features))).clip(-30, 30))) - target
        slope = np.bincount(column, miss[row], FEATURES) + penalty * weights
        seen += slope ** 2
        seen_bias += miss.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(seen)
        bias -= 0.5 * miss.sum() / np.sqrt(seen_bias)
    return bias, weights


def score(docs: DataFrame, labels: DataFrame, training: Column, sample_rows: int = 30_000) -> DataFrame:
    """(doc_id, held_out, score) for each row of ``docs``; scores near 1 are toxic.

    Labels (doc_id, toxic) count only where ``training``, an expression over
    doc_id, holds, and at most about ``sample_rows`` of them are used. Without
    labels of both kinds the insults decide alone. Empty and null texts get the
    score of a text without any sign of toxicity.
    """
    docs = docs.select("doc_id", "text")
    sample = staged(_sample(labels, training, sample_rows), "toxicity-labels")
    entries = learn_entries(docs.join(F.broadcast(sample), "doc_id").dropDuplicates(["text"]))
    marks = staged(mark(docs, entries, "doc_id"), "toxicity-marks")
    patterns = np.array([[r["votes"], r["count"]] for r in marks.groupBy("votes").count().collect()] or [[0, 1]])
    known = marks.join(F.broadcast(sample), "doc_id").select("votes", "features", "toxic").toArrow().to_pydict()
    base = {"votes": [0, 1], "features": [[], []], "toxic": [0, 1]}
    votes, features, toxic = (np.array(known[c] or base[c]) if c != "features" else known[c] or base[c] for c in ("votes", "features", "toxic"))
    labelled = np.array([[*k, n] for k, n in Counter(zip(votes.tolist(), toxic.tolist())).items()])
    model = LabelModel(patterns[:, 0], patterns[:, 1], labelled)
    belief = model.posterior(votes)
    right = np.where(toxic == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    target = belief * right / (belief * right + (1 - belief) * (1 - right))
    bias, weights = fit_linear(features, target)
    table = F.array(*[F.lit(float(w)) for w in weights])
    total = F.aggregate("features", F.lit(float(bias)), lambda s, i: s + F.get(table, i))
    return marks.select("doc_id", F.coalesce(~training, F.lit(False)).alias("held_out"), (1 / (1 + F.exp(-total))).alias("score"))
