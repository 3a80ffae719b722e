"""Pack documents into as few training sequences of a fixed length as possible.

Documents are token ids, so they have at most ``capacity`` different lengths, and
how many there are of each is all that a packing depends on. That histogram
reaches the driver, whatever the size of the corpus. There, linear grouping
packs it:

1. The long documents, from the longest down, are cut into groups of equal
   number, and each is rounded up to the longest of its group.
2. For these few sizes, a linear program over configurations (how many of each
   size share a sequence) gives the fewest sequences; configurations are made as
   the program asks for them.
3. Real documents take the places of the rounded ones, which frees some room.
4. What is left over, and then the short documents, go where they fit best.

Which documents should count as long depends on the lengths, so a few borders are
tried and the fewest sequences win.

The result is a list of runs, "documents number i to j of length n go to sequences
s to s + j - i, at offset o". Its size doesn't depend on the number of documents
either, so it is broadcast, and every task finds the places of its own documents.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.staged import staged
from tickvault.llm.token_files import PieceTokenizer
from tickvault.llm.words import as_bytes, slices

#: Borders tried between short and long documents, as shares of a sequence, and the number of groups that the long ones
#: are rounded to. The more documents share a sequence, the longer the linear program takes.
BORDERS = {1 / 8: 64, 0.3: 160, 0.4: 192, 0.5: 192}
#: Configurations tried at most. The program can stop at any of them with a valid packing.
STEPS = 3000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, number bigint"
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def _dearest(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put into one sequence for the highest total price."""
    before = np.arange(capacity + 1)[:, None] - sizes
    reachable, before = before >= 0, np.maximum(before, 0)
    best, chosen = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        options = np.where(reachable, best[before] + prices, 0)
        choice = options.argmax(axis=1)
        now = options[np.arange(capacity + 1), choice]
        chosen.append(choice)
        best = now
    taken, room = np.zeros(len(sizes)), capacity
    for choice in reversed(chosen):
        size = sizes[choice[room]]
        if size <= room:
            taken[choice[room]] += 1
            room -= size
    return taken


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, so that no size is used more often than it is asked for.

    Column generation from configurations of a single size. Amounts are rounded
    down, so up to one sequence for each size stays undone."""
    columns = np.diag(capacity // sizes).astype(float)
    for _ in range(STEPS):
        inverse = np.linalg.inv(columns)
        prices = inverse.sum(axis=0)
        new = _dearest(sizes, prices, capacity)
        if prices @ new <= 1 + 1e-7:
            break
        amounts, change = inverse @ demand, inverse @ new
        ratios = np.full(len(sizes), np.inf)
        np.divide(amounts, change, out=ratios, where=change > 1e-9)
        columns[:, ratios.argmin()] = new
    amounts = np.floor(np.linalg.solve(columns, demand) + 1e-6).astype(np.int64)
    return [(columns[:, i].astype(np.int64), int(n)) for i, n in enumerate(amounts) if n > 0]


class _Packing:
    """Runs of equal sequences, filled with numbered documents of each length."""

    def __init__(self, counts: np.ndarray):
        self.left = [int(n) for n in counts]
        self.used = [0] * len(counts)
        self.capacity = len(counts) - 1
        self.sequences = 0
        self.room = defaultdict(list)  # free tokens -> [(first sequence, sequences)]
        self.places = []  # (length, number of the first document, first sequence, offset)

    def put(self, length: int, times: int, first: int, n: int, offset: int) -> int:
        """``times`` documents of ``length`` into each of ``n`` sequences; returns the next offset."""
        for _ in range(times):
            self.places.append((length, self.used[length], first, offset))
            self.used[length] += n
            self.left[length] -= n
            offset += length
        return offset

    def fill(self, contents: list[tuple[int, int]], n: int) -> None:
        """``n`` new sequences with (length, times) ``contents``."""
        offset = 0
        for length, times in contents:
            offset = self.put(length, times, self.sequences, n, offset)
        self.room[self.capacity - offset].append((self.sequences, n))
        self.sequences += n

    def fit(self, length: int) -> None:
        """All documents of ``length`` that are left, each into the sequence with the least room for it."""
        for room in range(length, self.capacity + 1):
            runs, each = self.room[room], room // length
            while runs and self.left[length]:
                first, n = runs.pop()
                full = min(n, self.left[length] // each)
                times = each if full else self.left[length]
                full = full or 1
                offset = self.put(length, times, first, full, self.capacity - room)
                self.room[self.capacity - offset].append((first, full))
                if n > full:
                    runs.append((first + full, n - full))
        each = self.capacity // length
        for times, n in ((each, self.left[length] // each), (self.left[length] % each, 1)):
            if times and n:
                self.fill([(length, times)], n)


def pack_lengths(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack ``counts[n]`` documents of each length n into sequences of ``len(counts) - 1`` tokens.

    Returns places and the number of sequences. A place (length, number, sequence,
    offset) holds for documents from this number on, up to the next place of that
    length; each further document goes to the next sequence."""
    best = min((_pack(counts, border, groups) for border, groups in BORDERS.items()), key=lambda packing: packing.sequences)
    return np.array(sorted(best.places), np.int64).reshape(-1, 4), best.sequences


def _pack(counts: np.ndarray, border: float, n_groups: int) -> _Packing:
    """Linear grouping of the documents longer than ``border`` sequences, then best fit."""
    packing = _Packing(counts)
    capacity = packing.capacity
    packing.fit(capacity)
    lengths = np.arange(capacity - 1, int(capacity * border), -1)
    ends = np.cumsum(np.asarray(counts, np.int64)[lengths])
    if len(ends) and ends[-1]:
        # Group g holds the documents with these places in the order from long to short.
        bounds = np.unique(np.arange(n_groups + 1) * ends[-1] // n_groups)
        sizes = lengths[np.searchsorted(ends, bounds[:-1], side="right")]
        sizes, first = np.unique(-sizes, return_index=True)
        sizes, bounds = -sizes, np.append(bounds[first], ends[-1])
        groups = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            inside = np.minimum(ends, end) - np.maximum(np.concatenate(([0], ends[:-1])), start)
            groups.append([[int(n), int(k)] for n, k in zip(lengths, inside) if k > 0])
        for pattern, n in configurations(sizes, np.diff(bounds), capacity):
            wanted = [(groups[g], int(pattern[g])) for g in np.flatnonzero(pattern)]
            while n:
                # As many equal sequences as the longest documents of each group allow, or one with mixed lengths.
                same = min(n, *(group[0][1] // times for group, times in wanted))
                contents = defaultdict(int)
                for group, times in wanted:
                    take = times * max(same, 1)
                    while take:
                        k = min(take, group[0][1])
                        contents[group[0][0]] += k // max(same, 1)
                        group[0][1] -= k
                        take -= k
                        if not group[0][1]:
                            group.pop(0)
                packing.fill(list(contents.items()), max(same, 1))
                n -= max(same, 1)
    for length in range(capacity - 1, 0, -1):
        if packing.left[length]:
            packing.fit(length)
    return packing


@lru_cache(maxsize=1)
def _tokenizer_of_worker(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def _tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Cut documents into pieces, and number those of equal length within each partition."""

    def cut(batches):
        tokenizer, part = _tokenizer_of_worker(tokenizer_path), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for some, texts in slices(batches):
            out = []
            for doc_id, ids in zip(some["doc_id"].to_pylist(), tokenizer.encode(texts)):
                ids = np.append(ids, end_id).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    out.append((doc_id, piece, start, end - start, crc32(ids[start:end]), part, seen[end - start]))
                    seen[end - start] += 1
                    start, end = end, end + capacity
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _types(PIECES))], _names(PIECES))

    return as_bytes(docs, docs["doc_id"].cast("bigint").alias("doc_id")).mapInArrow(cut, PIECES)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _types(schema: str) -> list[pa.DataType]:
    return [{"bigint": pa.int64(), "int": pa.int32()}[column.split()[1]] for column in schema.split(", ")]


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): where each document goes.

    ``tokenizer_path`` names a byte-level tokenizers JSON file; ``end_id`` follows
    every text. Only documents of more than ``capacity`` ids are cut: their first
    piece takes the remainder, all others are full. ``start`` counts the ids of the
    document before the piece, ``offset`` those before it in its sequence, and
    ``ids_crc32`` is taken over its ids as little-endian 32-bit integers.

    A null or empty text is a document of the end id alone. Rows with equal or null
    doc_id are documents of their own. No documents need no sequences."""
    pieces = staged(_tokenized_pieces(docs, tokenizer_path, end_id, capacity), "pieces")
    counts = staged(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    lengths = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        lengths[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(pack_lengths(lengths)[0])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).select(
        *_names(PIECES)[:5], (F.col("before") + F.col("number")).alias("number"))

    def place(batches):
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            if batch.num_rows:
                number = batch["number"].to_numpy()
                found = table[np.searchsorted(keys, (batch["length"].to_numpy() << 48) + number, side="right") - 1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:5], pa.array(found[:, 2] + number - found[:, 1]), pa.array(found[:, 3])], _names(PLACED))

    return numbered.mapInArrow(place, PLACED)
