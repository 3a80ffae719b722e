"""Corpus operators against plain versions of their rules, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickvault.llm import (bwt_merge, class_lm, decontamination, id_coder, line_chunks, mixing, quality, simhash,
                           suffix_dedup, token_counts, token_files, toxicity)
from tickvault.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, word string, key string"


def _texts() -> list[str | None]:
    """Random prose with copies, near copies, repeated lines, and odd texts."""
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in ("ba", "Ko", "über") for b in ("ri", "tu", "é") for c in ("n", "s", ".", ",")]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(40)]
    texts = [re.sub(" ", lambda m: rng.choice(["\n", *" " * 12]), t) for t in texts]
    passage = "\n".join(" ".join(rng.choices(words, k=14)) for _ in range(12))
    texts += texts[:6] + [t[:-1] + "x" for t in texts[:6]] + [f"one\ntwo {i}\n{passage}\nend {i}" for i in range(4)]
    return texts + [None, "", " ", "\n\n", "a", "  two  spaces ", "<|endoftext|> x<|startoftext|>", "a" * 900, "no space" * 3000,
                    "word " * 400, "# $ % <a> |", "it's\t\x0b'tis     1234", "line\nline\nline\n" * 30, "\x1ca \x1cb"]


def _frame(spark, texts, first_id=1):
    rows = [(i if i != 7 else None, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, "x", "y", "z")
            for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return _frame(spark, _texts()).persist()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def _same(got, want):
    order = lambda rows: sorted(rows, key=repr)
    assert order(map(tuple, got)) == order(want)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizers(docs, rows):
    tokenizer = token_counts.load_tokenizer(_tokenizer("word_bpe_49k.json"))
    want = [(i, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for i, t in rows]
    for broadcast_words in (0, 5, 1 << 18):
        _same(token_counts.count_tokens(docs, _tokenizer("word_bpe_49k.json"), broadcast_words).collect(), want)
    with pytest.raises(ValueError):
        token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"))


def _without_repeated_strings(rows):
    times = Counter(t.encode()[s:s + 200] for _, t in rows for s in range(len(t.encode()) - 199))
    want = []
    for i, t in rows:
        data = t.encode()
        gone = {p for s in range(len(data) - 199) if times[data[s:s + 200]] > 1 for p in range(s, s + 200)}
        want.append((i, len(data), len(gone), bytes(b for p, b in enumerate(data) if p not in gone)))
    assert any(w[2] for w in want)
    return want


def _suffix_dedup(docs):
    return [(r["doc_id"], r["n_bytes"], sum(x["end"] - x["start"] for x in r["removed"]), bytes(r["kept"]))
            for r in suffix_dedup.remove_repeats(docs).collect()]


def test_suffix_dedup_removes_exactly_the_repeated_strings(docs, rows, monkeypatch):
    want = _without_repeated_strings(rows)
    _same(_suffix_dedup(docs), want)
    monkeypatch.setattr(suffix_dedup, "MERGED_STRETCHES", 1)
    _same(_suffix_dedup(docs), want)


def test_no_task_merges_all_surroundings_of_a_passage(spark, monkeypatch):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage = noise(260)
    texts = [noise(150) + passage[:260 - i % 9] + noise(150) for i in range(1000)]
    merge = suffix_dedup._merge

    def bounded(batches):
        batches = list(batches)
        keys = Counter(key for batch in batches for key in batch["key"].to_pylist())
        if max(keys.values(), default=0) > 800:
            raise ValueError("too many stretches of one anchor in a task")
        return merge(iter(batches))

    monkeypatch.setattr(suffix_dedup, "_merge", bounded)
    docs = _frame(spark, texts)
    _same(_suffix_dedup(docs), _without_repeated_strings([(r["doc_id"], r["text"]) for r in docs.collect()]))


def test_merged_transforms_find_all_repeated_strings(monkeypatch):
    rng = random.Random(3)
    for trial in range(30):
        monkeypatch.setattr(bwt_merge, "SHARD_BYTES", rng.choice([50, 300, 10**6]))
        base = bytes(rng.choices(b"ab" if trial % 2 else b"abcdefgh", k=400))
        texts = [base[a:a + rng.randint(0, 300)] + rng.choice([b"", b"a" * 70]) for a in (rng.randint(0, 300) for _ in range(8))]
        starts = defaultdict(list)
        for i, t in enumerate(texts):
            for s in range(len(t) - 79):
                starts[t[s:s + 80]].append((i, s))
        want = {p for places in starts.values() if len(places) > 1 for p in places}
        assert {(i, int(s)) for i, found in enumerate(bwt_merge.repeated_starts(texts, 80)) for s in found} == want


def test_simhash_groups_equal_all_pairs(docs, rows):
    prints = [(i, simhash.fingerprint(t.encode(), 3)) for i, t in rows]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    ids = defaultdict(list)
    for g, (i, _) in zip(group, prints):
        ids[g] += [i] if i is not None else []
    want = [(i, f"{h:016x}", min(ids[g], default=None)) for g, (i, h) in zip(group, prints)]
    _same(simhash.near_duplicates(docs, 3, 3).collect(), want)


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_ball_hashing_links_every_close_pair(spark, bits):
    rng = random.Random(bits)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({s ^ sum(1 << b for b in rng.sample(range(64), k)) for s in seeds for k in (0, 1, 2, 3, 4, 7)})
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint bigint")
    roots = {r["node"] % (1 << 64): r["root"] for r in connected_components(simhash.links(table, bits)).collect()}
    for a in prints:
        near = [b for b in prints if a != b and (a ^ b).bit_count() <= bits]
        assert (a in roots) == bool(near)
        assert all(roots[a] == roots[b] for b in near)


def test_components_of_a_long_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (1, 0)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == {(i, 0) for i in range(61)} | {(i, 100) for i in range(100, 160)}


def test_quality_measures(docs, rows):
    want = []
    for i, t in rows:
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", t), [x for x in t.split("\n") if x.strip(quality.WHITE)]
        at = defaultdict(list)
        for s in range(len(words) - 7):
            at[tuple(words[s:s + 8])].append(s)
        repeated = {p for places in at.values() if len(places) > 1 for s in places for p in range(s, s + 8)}
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines), len(lines) - len(set(lines)), len(repeated)))
    _same(quality.measures(docs, "doc_id").collect(), want)


def test_cutoffs_are_only_chosen_with_proof():
    assert math.isclose(quality.binomial_tail(2, 10, 0.3), 0.3827827864)
    none = {rule: [0] * len(cutoffs) for rule, (_, cutoffs) in quality.RULES.items()}
    few = quality.choose_cutoffs({"a": none}, {"a": 50}, 0.04, 0.95)
    assert few == {}
    many = quality.choose_cutoffs({"a": none | {"symbols": [0, 0, 3000, 0, 0, 0, 0, 0]}}, {"a": 5000}, 0.04, 0.95)
    assert many["a"]["symbols"] == quality.RULES["symbols"][1][1]
    assert many["a"]["long_words"] == quality.RULES["long_words"][1][-1]


def test_contaminated_words(spark, docs, rows):
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    items = [(1, rows[3][1]), (2, "x " + " ".join(plain(rows[4][1])[:20])), (3, "one two"), (4, None), (5, "..."), (1, rows[3][1]), (10, "word " * 14),
             (11, " ".join(plain(rows[5][1])[2:6])), (12, " ".join(plain(rows[5][1])[2:9])), (13, "word"), (14, plain(rows[6][1])[0])]
    windows, sizes = defaultdict(set), set()
    for item, text in items:
        words = plain(text or "")
        n = min(13, len(words))
        for s in range(len(words) - n + 1 if words else 0):
            windows[tuple(words[s:s + n])].add(str(item))
            sizes.add(n)
    want = []
    for i, t in rows:
        words, hit, found = plain(t), set(), set()
        for n in sizes:
            for s in range(len(words) - n + 1):
                if (w := tuple(words[s:s + n])) in windows:
                    hit |= set(range(s, s + n))
                    found |= windows[w]
        want.append((i, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    _same(got.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect(), want)
    assert any(w[2] for w in want)


def _without_repeated_lines(rows):
    """(doc_id, text, lines, removed lines): a line leaves if it and a neighbour stood together before."""
    seen, want = set(), {}
    for i, t in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        lines, gone = t.split("\n"), set()
        for a, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen:
                gone |= {a, a + 1}
            seen.add(pair)
        want[i, t] = (i, "\n".join(x for a, x in enumerate(lines) if a not in gone), len(lines), len(gone))
    return [want[row] for row in rows]


def test_repeated_passages_of_lines_leave_once(docs, rows):
    want = _without_repeated_lines(rows)
    assert any(w[3] for w in want)
    for broadcast_keys in (line_chunks.BROADCAST_KEYS, 0):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(line_chunks, "BROADCAST_KEYS", broadcast_keys)
            _same(line_chunks.drop_repeated_chunks(docs).collect(), want)


def test_short_passages_leave_whole_in_any_surroundings(spark):
    passages = [[f"passage {p} line {k}" for k in range(2 + p % 7)] for p in range(70)]
    around = lambda i, p, side: [f"{side} {k} of {p} in {i}" for k in range(1 + (i + p) % 4)]
    texts = ["\n".join(line for p, passage in enumerate(passages) for line in (*around(i, p, "before"), *passage, *around(i, p, "after")))
             for i in range(3)]
    got = sorted(line_chunks.drop_repeated_chunks(_frame(spark, texts)).collect())
    assert got[0]["text"] == texts[0]
    for i in (1, 2):
        assert got[i]["text"].split("\n") == [x for p in range(70) for x in (*around(i, p, "before"), *around(i, p, "after"))]


def test_chunks_do_not_shift_with_lines_before_them():
    lines = [b"%d" % (i * i) for i in range(200)]
    ends = lambda ls, skip: {a + n - skip for a, n in line_chunks.chunk_lines(ls)}
    assert len(ends(lines, 0) & ends([b"new", b"lines", b"here", *lines], 3)) > 0.9 * len(ends(lines, 0))


def test_packed_ids_come_back_and_damage_is_found():
    rng = np.random.default_rng(1)
    for ids in ([], [5], [0] * 5000, rng.integers(0, 50_000, 9000), np.minimum(rng.zipf(1.3, 60_000), 60_000), np.tile(rng.integers(0, 50, 37), 300)):
        assert (id_coder.decode(id_coder.encode(ids)) == np.asarray(ids)).all()
    packed = bytearray(id_coder.encode(rng.integers(0, 500, 9000)))
    packed[-3000] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode(bytes(packed))


def test_token_files_hold_all_ids_in_order(spark, docs, rows, tmp_path, monkeypatch):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    tokenizer = token_counts.load_tokenizer(_tokenizer("byte_bpe_50k.json"))
    want = []
    for i, t in rows:
        ids = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4")
        want.append((i, len(ids), crc32(ids.tobytes())))
    _same([(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got], want)
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]
    ids = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert ids == sorted(ids)


def test_class_model_counts_and_gains(docs, rows):
    training = F.coalesce(docs["doc_id"], F.lit(0)) % 4 != 1
    kept = lambda i: (i or 0) % 4 != 1
    tokens = lambda t: [*t.encode().lower().split(), b"\n"]
    counts = Counter(w for i, t in rows if kept(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    got = class_lm.score(docs, training, broadcast_words=20).collect()
    want = [(i, not kept(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n,
             round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)), 5)) for i, t in rows]
    _same([(r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 5)) for r in got], want)
    assert all(r["score"] < 0 for r in got)


@pytest.mark.parametrize("broadcast_words", [3, 1 << 18])
def test_class_scores_are_the_probabilities_of_a_plain_class_model(docs, rows, monkeypatch, broadcast_words):
    rate, parts = class_lm._rated, {}

    def keep(docs, classes, common, states, adds, *totals):
        parts.update(words={bytes(r["word"]): (r["n"], r["class"]) for r in classes.collect()}, states=states.value, adds=adds)
        return rate(docs, classes, common, states, adds, *totals)

    monkeypatch.setattr(class_lm, "_rated", keep)
    got = class_lm.score(docs, F.coalesce(F.col("doc_id") % 3 != 1, F.lit(True)), broadcast_words).collect()
    words, states, adds = parts["words"], parts["states"], parts["adds"]
    counts = Counter(w for i, t in rows if i is None or i % 3 != 1 for w in [*t.encode().lower().split(), b"\n"])
    assert {w: n for w, (n, _) in words.items()} == counts  # every training word has a class

    def probability(word, state):
        n, group = words.get(word, (0, -1))
        return (n + 1) * 10 ** adds[state][group]

    for state in range(len(adds)):
        assert math.isclose(sum(probability(w, state) for w in [*words, b"unseen word"]), 1)
    want = []
    for i, t in rows:
        tokens = [b"\n", *t.encode().lower().split(), b"\n"]
        want.append((i, len(tokens) - 1, round(sum(math.log10(probability(b, states.get(a, class_lm.CLASSES))) for a, b in zip(tokens, tokens[1:])), 4)))
    _same([(r["doc_id"], r["n_tokens"], round(r["score"], 4)) for r in got], want)


def test_numbered_words_are_those_of_each_text():
    texts = [b"left out", b" a\x0bB\x1c \n", b"", b"  ", "É b\u00a0b a".encode(), b"A"]
    words, ids, n_tokens = class_lm.numbered_words(pa.array(texts, pa.binary()).slice(1))
    want = [[*text.lower().split(), class_lm.END] for text in texts[1:]]
    assert [words[i] for i in ids] == [word for text in want for word in text]
    assert list(n_tokens) == [len(text) for text in want] and len(set(words)) == len(words)


def test_classes_separate_words_that_alternate():
    pairs = np.zeros((20, 20), np.int64)
    for a in range(10):
        for b in range(10, 20):
            pairs[a, b] = pairs[b, a] = 50
    of = class_lm.exchange_classes(pairs, 2)
    assert len(set(of[:10])) == len(set(of[10:])) == 1 and of[0] != of[-1]


def test_toxic_texts_are_found_on_held_out_rows(spark):
    # Made-up prose; the toxic texts hold invented words with a common stem.
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu", "le", "sa") for b in ("ndo", "mir", "tes", "la", "ren")]
    texts, marks = [], []
    for i in range(900):
        bad = i % 7 == 0
        text = rng.choices(words, k=rng.randint(20, 90))
        for _ in range(3 * bad):
            text.insert(rng.randrange(len(text)), "zorgu" + rng.choice(["m", "nte", "lia", "bo"]))
        texts.append(" ".join(text))
        marks.append((i + 1, int(bad)))
    frame = _frame(spark, [*texts, None, ""])
    got = toxicity.score(frame, spark.createDataFrame(marks, "doc_id bigint, toxic int"), F.col("doc_id") % 3 != 1).collect()
    truth = dict(marks)
    held = [(r["score"] >= 0.7, truth[r["doc_id"]] == 1) for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(got) == len(texts) + 2 and all(0 <= r["score"] <= 1 for r in got)
    assert sum(a == b for a, b in held) > 0.97 * len(held)


def test_mix_keeps_all_rows_and_limits_repeats(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else ("small" if i % 20 else None)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix(docs, max_repeats=3.0)
    times = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.select("doc_id").distinct().count() == 4000
    assert times["big"] == 3600 and 590 <= times["small"] <= 620 and 590 <= times[None] <= 620
    even = mixing.mix(docs, min_entropy=math.log(3) - 1e-6, token_budget=12_000)
    shares = [r["count"] for r in even.groupBy("source").count().collect()]
    assert max(shares) < 1.1 * min(shares) and abs(sum(shares) - 1200) < 60


def test_empty_tables(spark, tmp_path):
    none = _frame(spark, []).limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    results = [
        token_counts.count_tokens(none, _tokenizer("word_bpe_49k.json")), suffix_dedup.remove_repeats(none), simhash.near_duplicates(none),
        toxicity.score(none, labels, F.col("doc_id") % 3 != 1), quality.judge(none, labels), decontamination.contamination(none, items),
        class_lm.score(none, F.lit(True)), mixing.mix(none, max_repeats=2.0), line_chunks.drop_repeated_chunks(none)]
    assert [r.count() for r in results] == [0] * len(results)
    token_files.write_token_files(none, str(tmp_path / "none"), _tokenizer("byte_bpe_50k.json"), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
