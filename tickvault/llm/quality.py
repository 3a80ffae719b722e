"""Quality rules whose cutoffs carry a guarantee on the good documents they reject.

Every rule compares a measure of a document (higher is worse) with a cutoff.
Labelled good documents of a stratum show how often a cutoff would reject one of
them. The exact binomial tail says whether that rate is below the allowed one
with enough confidence. Cutoffs are tried from the mildest to the strictest, up
to the first that fails, which needs no further correction; confidence and
allowed rate are divided among the strata and rules. A stratum with too few
labelled documents to prove anything gets no cutoffs.

Only DataFrame functions are used: all measures are computed within a row.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.staging import with_computed
from tickvault.llm.staged import staged

WHITE = " \t\n\x0b\f\r"
#: Words in a window that counts as repeated when a text has it twice.
WINDOW = 8

#: Measure of each rule (null counts as not rejected), and its cutoffs from the mildest to the strictest.
RULES = {
    "symbols": ("try_divide(n_symbols, word_chars)", (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2)),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1)),
    "long_words": ("try_divide(word_chars, n_words)", (40.0, 30.0, 20.0, 16.0, 14.0, 12.0)),
}


def words_of(text: Column) -> Column:
    """The words of a text: its runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def measures(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` with n_words, word_chars, n_symbols, n_lines,
    n_dup_lines and n_repeat_words of each text (null: all zero)."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = with_computed(docs.select(*columns, text.alias("_text")), {
        "_words": words_of(F.col("_text")), "_lines": F.filter(
            F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")})
    n = F.size("_words")
    rows = with_computed(rows.select(
        *columns, "_words", n.cast("bigint").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.octet_length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines")), {
        "_windows": F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(
            *[F.get("_words", i + k) for k in range(WINDOW)])))}).drop("_words")
    # Only the few texts that repeat a window are sorted to find where.
    rows = with_computed(rows, {"_sorted": F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))}).drop("_windows")
    rows = with_computed(rows, {"_starts": F.sort_array(F.transform(
        F.filter("_sorted", lambda x, j: (x["h"] == F.get("_sorted", j + 1)["h"]) | (x["h"] == F.get("_sorted", j - 1)["h"])),
        lambda x: x["i"]))}).drop("_sorted")
    covered = F.aggregate(
        F.transform("_starts", lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", j + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("_starts")


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials."""
    return min(1.0, sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p))
                        for i in range(k + 1)))


def choose_cutoffs(rejected: dict[str, dict[str, list[int]]], totals: dict[str, int],
                   max_rejected: float, confidence: float) -> dict[str, dict[str, float]]:
    """The strictest cutoff of each rule in each stratum that is proven mild enough.

    ``rejected`` holds for each stratum and rule how many of the stratum's
    ``totals`` labelled good documents each cutoff rejects."""
    doubt = (1 - confidence) / max(1, len(totals)) / len(RULES)
    chosen: dict[str, dict[str, float]] = {}
    for stratum, rules in rejected.items():
        for rule, counts in rules.items():
            for cutoff, k in zip(RULES[rule][1], counts):
                rate = max_rejected / len(RULES)
                if k > rate * totals[stratum] or binomial_tail(k, totals[stratum], rate) > doubt:
                    break
                chosen.setdefault(stratum, {})[rule] = cutoff
    return chosen


def judge(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.04, confidence: float = 0.95) -> DataFrame:
    """The measures of each row of ``docs``, whether it fails the base rules, and the verdict.

    ``labels`` (doc_id, quality) marks good documents with 1; strata are the
    values of ``docs.lang``. With the given ``confidence``, the cutoffs reject at
    most the share ``max_rejected`` of the good documents of any stratum. A text
    of fewer than 20 words, or with over 30 % of them in repeated windows, fails
    the base rules and is never kept.
    """
    rows = staged(measures(docs, "doc_id", "lang"), "measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    worse = {(rule, i): F.coalesce(F.count_if(F.expr(value) > cutoff), F.lit(0)) for rule, (value, cutoffs) in RULES.items()
             for i, cutoff in enumerate(cutoffs)}
    # A stratum this small can't prove any cutoff, so its counts aren't needed.
    least = int(log(1 / (1 - confidence)) / (max_rejected / len(RULES)))
    counts = (rows.where("n_words > 0 and lang is not null").join(good, "doc_id", "left_semi").groupBy("lang")
              .agg(F.count("*").alias("n"), *[c.alias(f"{rule}_{i}") for (rule, i), c in worse.items()])
              .where(F.col("n") >= least).collect())
    cutoffs = choose_cutoffs(
        {r["lang"]: {rule: [r[f"{rule}_{i}"] for i in range(len(RULES[rule][1]))] for rule in RULES} for r in counts},
        {r["lang"]: r["n"] for r in counts}, max_rejected, confidence)
    rejects = F.lit(False)
    for lang, rules in cutoffs.items():
        over = F.lit(False)
        for rule, cutoff in rules.items():
            over = over | F.coalesce(F.expr(RULES[rule][0]) > cutoff, F.lit(False))
        rejects = rejects | ((F.col("lang") == lang) & over)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", F.when(failed, False).otherwise(~F.coalesce(rejects, F.lit(False))))
