"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tickvault.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(texts, dominance=5):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, rows = {}, {}
    for w, n in counts.items():
        near = sorted((-k, v) for v, k in counts.items() if _one_edit(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= dominance * n else None
        rows[w] = (n, len(near), counts.get(forms[w]))
    def root(w):
        return w if forms[w] is None else root(forms[w])
    return sorted(((w, forms[w], root(w), *rest) for w, rest in rows.items()), key=repr)


@pytest.mark.parametrize("longest_list, at_once", [(10_000, 40_000), (3, 1), (40, 100)])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, longest_list, at_once):
    monkeypatch.setattr(spelling, "LONGEST_LIST", longest_list)
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", at_once)
    rng = random.Random(6)
    words = ["".join(rng.choices("abéÿ", k=rng.randint(5, 9))) for _ in range(60)] + ["aaaaaa" + "a" * i for i in range(6)] + ["house" * 40]
    for w in list(words):
        for _ in range(3):
            i = rng.randrange(len(w))
            words.append(rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abcé") + w[i:], w[:i] + "c" + w[i + 1:]]))
    texts = []
    for i, w in enumerate(words):
        texts += [f"{w} {w.upper() if w.isascii() else w}-{w}" + rng.choice(["1", "'", "š", "\n"])] * rng.choice([1, 2, 3, 12, 70, 400])
    rng.shuffle(texts)
    texts += [None, "", "É ÉCOLES " * 6]
    want = _expected(texts)
    assert any(f and r != f for _, f, r, *_ in want)
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(5)
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect()), key=repr) == want


def test_no_documents_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
