"""Find and remove long strings of bytes that occur more than once in a corpus.

Suffixes of the whole corpus would have to meet to be compared. Instead, every
string of LENGTH bytes names one of its own positions, its anchor: the one with
the smallest hash among the first ones. Equal strings have equal anchors, so only
strings whose anchors are followed by the same bytes have to meet. An anchor
serves a run of neighbouring strings, which together make a stretch of text:

1. The hashes of anchors and stretches are counted. Equal stretches repeat as a
   whole, and an anchor found once is done with; neither needs its text again.
2. Of different stretches with equal anchors, one copy each is fetched. Their
   Burrows-Wheeler transforms are merged, which shows the strings they share.
3. A passage in very many texts has as many different stretches at its edges, too
   many to merge in one task. The hashes of their single strings are counted.

Copies within a task are settled there, so a passage found everywhere reaches its
group once per task. No step gathers all stretches of such an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.bwt_merge import repeated_starts
from tickvault.llm.staged import staged
from tickvault.llm.words import as_bytes, slices

LENGTH = 200
#: Bytes hashed to choose anchors, and bytes behind an anchor that equal strings must share.
GRAM, CONTEXT = 8, 65
#: Strings consider this many positions as their anchor, so that its context lies within them.
CHOICES = LENGTH - CONTEXT + 1
ANCHOR = np.dtype([("key", "<u8"), ("stretch", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("size", "<u2"), ("known", "u1")])
#: ``known`` is 1 for a stretch that is known to repeat, and COPY for its further copies.
COPY = 2
#: Anchors compared in one group.
ANCHORS_PER_GROUP = 400_000
#: Bytes of stretches whose transforms are merged at a time.
MERGED_BYTES = 1 << 18
#: Anchors with more different stretches than fit into one merge have their strings counted.
MERGED_STRETCHES = MERGED_BYTES // (LENGTH + CHOICES)
#: Anchors with several stretches up to this number are broadcast (9 bytes each); more are joined by a shuffle.
BROADCAST_ANCHORS = 1_000_000
#: About how many bytes of text have one anchor.
BYTES_PER_ANCHOR = CHOICES // 2


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of ``texts``: text number, start, position of the anchor (in the text) and size in bytes."""
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    n = int(sizes.sum())
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    data = np.frombuffer(b"".join([*texts, bytes(GRAM + 4)]), np.uint8)
    four = np.empty(n + 4, np.uint32)
    for k in range(4):
        part = four[k::4]
        part[:] = np.frombuffer(data[k:k + 4 * len(part)].tobytes(), "<u4")
    mixed = four[:n] * np.uint32(0x9E3779B1) ^ four[4:]
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA77)
    mixed ^= mixed >> np.uint32(13)
    # The smallest hash in a window, with its position: windows are doubled up to CHOICES.
    best = mixed.astype(np.uint64) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    width = 1
    while width < CHOICES:
        step = min(width, CHOICES - width)
        np.minimum(best[:-step], best[step:], out=best[:-step])
        width += step
    of = np.repeat(np.arange(len(texts)), np.maximum(sizes - LENGTH + 1, 0))
    first = np.cumsum(np.bincount(of, minlength=len(texts))) - np.bincount(of, minlength=len(texts))
    starts = np.arange(len(of)) - first[of] + begins[of]
    chosen = (best[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (of[1:] != of[:-1])][:len(of)])
    last = np.r_[new[1:], len(of)] - 1
    of, begin = of[new], begins[of[new]]
    return of, starts[new] - begin, chosen[new] - begin, starts[last] - starts[new] + LENGTH


def _grouped(found: np.ndarray, groups: int) -> pa.RecordBatch:
    """Packed anchors, dealt out by their stretch."""
    # Of equal stretches one goes to its group; the others are known to repeat and go anywhere.
    _, first, inverse, times = np.unique(found[["key", "stretch"]], return_index=True, return_inverse=True, return_counts=True)
    found["known"] = np.where(times[inverse] > 1, COPY, 0)
    found["known"][first] = times > 1
    spread = np.where(found["known"] == COPY, found["doc"].astype(np.uint64), found["stretch"])
    group = (spread >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
    order = np.argsort(group, kind="stable")
    found, group = found[order], group[order].astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    return pa.record_batch([pa.array(group[cuts]), pa.array([x.tobytes() for x in np.split(found, cuts[1:])], pa.binary())],
                           ["group", "anchors"])


def _deal(batches, groups: int):
    """The anchors of a task's texts, in groups."""
    from xxhash import xxh3_64_intdigest

    held, size = [], 0
    for batch, texts in slices(batches):
        docs = batch["doc"].to_pylist()
        of, start, anchor, length = anchors(texts)
        found = np.zeros(len(of), ANCHOR)
        found["doc"], found["start"], found["size"] = np.array(docs, np.int64)[of], start, length
        places = list(zip(of.tolist(), start.tolist(), anchor.tolist(), (start + length).tolist()))
        found["key"] = [xxh3_64_intdigest(texts[t][p:p + CONTEXT]) for t, _, p, _ in places]
        found["stretch"] = [xxh3_64_intdigest(texts[t][a:b], p - a) for t, a, p, b in places]
        held.append(found)
        size += len(found)
        if size > 2 * ANCHORS_PER_GROUP:
            yield _grouped(np.concatenate(held), groups)
            held, size = [], 0
    if size:
        yield _grouped(np.concatenate(held), groups)


def _deal_strings(batches, groups: int):
    """Every string of a task's stretches, in groups, as a stretch of its own."""
    from xxhash import xxh3_64_intdigest

    held, size = [], 0
    for batch in batches:
        for doc, start, stretch in zip(*(batch[c].to_pylist() for c in ("doc", "start", "stretch"))):
            found = np.zeros(len(stretch) - LENGTH + 1, ANCHOR)
            found["doc"], found["start"], found["size"] = doc, start + np.arange(len(found)), LENGTH
            found["key"] = found["stretch"] = [xxh3_64_intdigest(stretch[k:k + LENGTH]) for k in range(len(found))]
            held.append(found)
            size += len(found)
            if size > 2 * ANCHORS_PER_GROUP:
                yield _grouped(np.concatenate(held), groups)
                held, size = [], 0
    if size:
        yield _grouped(np.concatenate(held), groups)


def _settle(table: pa.Table) -> pa.Table:
    """The stretches of a group that repeat, without a key, and one of each different stretch, with the key of its anchor."""
    found = np.frombuffer(b"".join(table["anchors"].to_pylist()), ANCHOR)
    copies, found = found[found["known"] == COPY], found[found["known"] != COPY]
    found = found[np.lexsort((found["stretch"], found["key"]))]
    new = np.r_[True, (found["key"][1:] != found["key"][:-1]) | (found["stretch"][1:] != found["stretch"][:-1])][:len(found)]
    kind = np.cumsum(new) - 1
    repeats = (np.bincount(kind, minlength=1)[kind] > 1) | (found["known"] > 0) if len(found) else new
    out = np.concatenate([copies, found[repeats], found[new]])
    different = np.arange(len(out)) >= len(out) - int(new.sum())
    return pa.table({"doc": out["doc"], "start": out["start"].astype(np.int64), "size": out["size"].astype(np.int64),
                     "key": pa.array(out["key"].astype(np.int64), mask=~different)})


def _merge(batches):
    """Repeated parts of stretches; the rows of a key follow one another within a task."""

    def compare(rows):
        doc, start, texts = zip(*rows)
        found = [np.split(s, np.flatnonzero(np.diff(s) > 1) + 1) if len(s) else [] for s in repeated_starts(list(texts), LENGTH)]
        out = [(d, a + int(s[0]), int(s[-1] - s[0]) + LENGTH) for d, a, runs in zip(doc, start, found) for s in runs]
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 3, ["doc", "start", "size"])

    held, size, last = [], 0, None
    for batch in batches:
        for key, *row in zip(*(batch[c].to_pylist() for c in ("key", "doc", "start", "stretch"))):
            if key != last and size > MERGED_BYTES:
                yield compare(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
            last = key
    if held:
        yield compare(held)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for each row of ``docs``.

    A byte is removed if it lies in a string of LENGTH bytes that starts anywhere
    else too, in the same text or another; overlaps count, and all strings are
    judged on the texts as given. ``removed`` lists the maximal runs (start, end),
    ``kept`` holds the other bytes. Texts are UTF-8; shorter ones, empty and null
    ones have no such string. Equal rows are copies of each other like any others.
    """
    docs = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), "text").withColumn("doc", F.xxhash64("doc_id", "text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, size // BYTES_PER_ANCHOR // ANCHORS_PER_GROUP)
    settled = staged(as_bytes(docs, "doc").mapInArrow(lambda batches: _deal(batches, groups), "group bigint, anchors binary")
                     .groupBy("group").applyInArrow(_settle, "doc bigint, start bigint, size bigint, key bigint"), "anchors")
    different = settled.where("key is not null")
    shared = staged(different.groupBy("key").count().where("count > 1").select("key", (F.col("count") > MERGED_STRETCHES).alias("many")),
                    "shared-anchors")
    n_shared = shared.count()
    different = different.join(F.broadcast(shared) if n_shared <= BROADCAST_ANCHORS else shared, "key")
    body = docs.select("doc", F.col("text").cast("binary").alias("text")).dropDuplicates(["doc"])

    def stretches(of: DataFrame) -> DataFrame:
        wanted = of.groupBy("doc").agg(F.collect_set(F.struct("key", "start", "size")).alias("stretches"))
        return body.join(wanted, "doc").select("doc", "text", F.explode("stretches").alias("at")).select(
            "doc", "at.key", "at.start", F.expr("substring(text, int(at.start) + 1, int(at.size))").alias("stretch"))

    spans = settled.where("key is null").select("doc", "start", "size").union(
        stretches(different.where("not many")).repartition("key").sortWithinPartitions("key").mapInArrow(
            _merge, "doc bigint, start bigint, size bigint"))
    strings = different.where("many").agg(F.sum(F.col("size") - LENGTH + 1)).first()[0] if n_shared else None
    if strings:
        parts = strings // ANCHORS_PER_GROUP + 1
        spans = spans.union(
            stretches(different.where("many")).mapInArrow(lambda batches: _deal_strings(batches, parts), "group bigint, anchors binary")
            .groupBy("group").applyInArrow(_settle, "doc bigint, start bigint, size bigint, key bigint")
            .where("key is null").select("doc", "start", "size"))
    spans = spans.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "size"))).alias("spans"))

    def cut(batches):
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                runs, parts, at = [], [], 0
                for span in spans or []:
                    start, end = span["start"], span["start"] + span["size"]
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"start": start, "end": end})
                for run in runs:
                    parts.append(text[at:run["start"]])
                    at = run["end"]
                kept.append(b"".join([*parts, text[at:]]))
                removed.append(runs)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch["doc_id"], pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64()),
                                   pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return as_bytes(docs.join(spans, "doc", "left"), "doc_id", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
