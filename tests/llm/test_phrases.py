"""Collocations against a plain count of all word sequences, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tickvault.llm import phrases


def _expected(rows, longest, min_count, most):
    f, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, l, r = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            want.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(want)


@pytest.mark.parametrize("block, bits, most", [(2_000_000, 1 << 27, 40), (50, 1 << 27, 2000), (300, 64, 2000), (500_000, 1 << 27, 3)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, block, bits, most):
    monkeypatch.setattr(phrases, "BLOCK_POSITIONS", block)
    monkeypatch.setattr(phrases, "MOST_BITS", bits)
    rng = random.Random(5)
    words = ["the", "The", "rain", "in", "Spain", "Éa", "éa", "\x1c", "x'y", "a", "a"]
    fixed = ["new york city hall", "as well as", "a a a a a"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words + fixed) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "en", "de", None, "en de"]), text))
    rows += [("en", None), ("en", ""), (None, "  .. ")] + [("en", "copied words here again")] * 40
    docs = spark.createDataFrame([(t, l, 1, "n") for l, t in rows], "text string, lang string, id int, phrase string").repartition(3)
    want = _expected(rows, 4, 30, most)
    assert {len(w[2].split(" ")) for w in want} == {2, 3, 4} and {w[0] for w in want} >= {"en", "de", "und"}
    assert sorted(map(tuple, phrases.collocations(docs, most=most).collect())) == want


def test_no_documents_have_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).collect() == []
