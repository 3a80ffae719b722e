"""Packing documents into sequences, on texts and lengths made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from tickvault.llm import packing
from tickvault.llm.token_counts import load_tokenizer


def _best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= n
        else:
            rooms.append(capacity - n)
    return len(rooms)


@pytest.mark.parametrize("low, high, n", [(1, 100, 700), (30, 100, 500), (26, 52, 900), (1, 9, 300), (60, 100, 50), (3, 4, 1), (1, 2, 0)])
def test_every_length_gets_a_place_and_few_sequences_are_used(low, high, n):
    rng = random.Random(n)
    lengths = [rng.randint(low, high) for _ in range(n)] + [high] * (n // 3)
    counts = np.bincount(lengths, minlength=101)
    places, sequences = packing.pack_lengths(counts)
    inside = defaultdict(list)
    for i, (length, number, sequence, offset) in enumerate(places):
        last = i + 1 == len(places) or places[i + 1][0] != length
        end = counts[length] if last else places[i + 1][1]
        for k in range(end - number):
            inside[sequence + k].append((offset, length))
    assert sorted(length for packed in inside.values() for _, length in packed) == sorted(lengths)
    for packed in inside.values():
        end = 0
        for offset, length in sorted(packed):
            assert offset == end
            end += length
        assert end <= 100
    assert sequences == len(inside) <= _best_fit(lengths, 100)


def test_configurations_beat_best_fit_where_it_wastes_room():
    # Best fit joins two of 45 and leaves room that nothing fits; 45 + 35 + 20 fills 600 sequences.
    counts = np.bincount([45] * 600 + [35] * 600 + [20] * 600, minlength=101)
    assert packing.pack_lengths(counts)[1] <= 610 < _best_fit([45] * 600 + [35] * 600 + [20] * 600, 100)


def test_documents_are_packed_whole_and_read_back(spark):
    rng = random.Random(2)
    words = ["the", "rain", " in", "Ünï", "x\n", "  ", "<|endoftext|>", "12", "."]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 90, 800]))) for _ in range(60)] + [None, "", " ", "a" * 3000, "same", "same"]
    rows = [(i if i % 9 else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece string, length int").repartition(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = packing.pack(docs, path, 2, 128).collect()

    want, tokenizer = [], load_tokenizer(path)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start, piece = 0, 0
        while start < len(ids):
            end = start + ((len(ids) - start) % 128 or 128)
            want.append((doc_id, piece, start, end - start, crc32(np.array(ids[start:end], "<u4"))))
            start, piece = end, piece + 1
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)

    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for packed in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(packed)])
        assert [o for o, _ in sorted(packed)] == list(ends[:-1]) and ends[-1] <= 128
    assert len(sequences) <= _best_fit([w[3] for w in want], 128)
    assert packing.pack(docs.limit(0), path, 2, 128).collect() == []
