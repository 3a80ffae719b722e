"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints within ``max_bits`` bits of each other have a value halfway
between them. So every different fingerprint is sent to all values within half
that distance, and fingerprints that meet at a value are compared. For an odd
distance the halves differ by one bit; fingerprints with an even number of ones
then take the longer half, since only pairs of different parity are an odd
distance apart. Of 2r-1 differing bits at least r lie in one half of the word,
so the longest moves stay within a half.

The values (some hundred for each fingerprint) travel as packed arrays, dealt
out evenly by a hash. Where several fingerprints meet, each is linked to the
one nearest to that value instead of to all others, so the number of links
doesn't grow with the square of a group's size and no connection is lost.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.components import connected_components
from tickvault.llm.staged import staged
from tickvault.llm.words import as_bytes, slices

BITS = 64
#: Packed values that are compared in one group: 10 bytes each.
VALUES_PER_GROUP = 1_500_000
#: Values made at a time.
VALUES_PER_SLICE = 1_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, hashed with XXH64 (seed 42).

    A-Z count as a-z. A text with fewer words than a shingle is one shingle; one
    without words has fingerprint zero."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = hashes[start:start + (1 << 15)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint bigint) for each row of ``docs``; the bigint holds the 64 bits."""

    def compute(batches):
        for batch, texts in slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([batch["doc_id"], pa.array(values)], ["doc_id", "fingerprint"])

    return as_bytes(docs, docs["doc_id"].cast("bigint").alias("doc_id")).mapInArrow(
        compute, "doc_id bigint, fingerprint bigint")


def _flips(size: int, bits: range) -> list[int]:
    return [sum(1 << b for b in chosen) for chosen in combinations(bits, size)]


def _moves(max_bits: int) -> tuple[np.ndarray, int]:
    """Bit flips in order of their size, and how many of them the fingerprints
    with an odd number of ones make."""
    short, long = max_bits // 2, (max_bits + 1) // 2
    near = [m for size in range(short + 1) for m in _flips(size, range(BITS))]
    far = _flips(long, range(BITS // 2)) + _flips(long, range(BITS // 2, BITS)) if long > short else []
    return np.array(near + far, np.uint64), len(near)


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the different fingerprints of column ``fingerprint``
    that connect all those at most ``max_bits`` bits apart."""
    moves, n_near = _moves(max_bits)
    groups = max(1, distinct.count() * (len(moves) + n_near) // 2 // VALUES_PER_GROUP)

    def deal(batches):
        for batch in batches:
            given = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            odd = np.bitwise_count(given) % 2 == 1
            for some, mine in ((given[odd], moves[:n_near]), (given[~odd], moves)):
                step = max(1, VALUES_PER_SLICE // len(mine))
                for start in range(0, len(some), step):
                    part = some[start:start + step]
                    values = (part[:, None] ^ mine[None, :]).ravel()
                    codes = np.tile(np.arange(len(mine), dtype=np.uint16), len(part))
                    group = ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
                    group = group.astype(np.uint16 if groups < 1 << 16 else np.int64)
                    order = np.argsort(group, kind="stable")
                    values, codes, group = values[order], codes[order], group[order]
                    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
                    ends = np.r_[starts[1:], len(group)]
                    yield pa.record_batch(
                        [pa.array(group[starts].astype(np.int64)),
                         pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                         pa.array([codes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                        ["group", "at", "codes"])

    def meet(table: pa.Table) -> pa.Table:
        at = np.frombuffer(b"".join(table["at"].to_pylist()), np.uint64)
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint16)
        order = np.argsort(at)
        same = at[order[1:]] == at[order[:-1]]
        order = order[np.r_[False, same] | np.r_[same, False]]
        order = order[np.lexsort((codes[order], at[order]))]
        at, codes = at[order], codes[order]
        first = np.r_[True, at[1:] != at[:-1]][:len(at)]
        members = at ^ moves[codes]
        nearest = members[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(at) else members
        close = (members != nearest) & (np.bitwise_count(members ^ nearest) <= max_bits)
        found = np.unique(np.stack([members[close], nearest[close]], axis=1), axis=0).view(np.int64)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return (distinct.select("fingerprint").mapInArrow(deal, "group bigint, at binary, codes binary")
            .groupBy("group").applyInArrow(meet, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits. Documents whose
    fingerprints differ in at most ``max_bits`` bits are linked, texts without
    words among them; ``component_id`` is the smallest doc_id that links lead
    to. A row without an id still links others; it is null where no row has one.
    """
    marked = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
