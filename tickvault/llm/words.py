"""Words of whole texts and corpus-wide word tables.

A word is a maximal run of characters other than ASCII white space. On UTF-8
bytes that is exactly what ``bytes.split()`` returns, and ``bytes.lower()``
lower-cases A-Z only, so tasks work on the raw bytes of a text.

A word table (word, count) has as many rows as the corpus has different words,
too many to broadcast. The few words that make up most of a text are, so
:func:`frequent_words` selects at most ``limit`` of them: steps look these up in
a broadcast dictionary and send only the remaining words through a shuffled
join. No remaining word is frequent, so that join has no hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words with more bytes are never broadcast, which bounds the dictionary's size.
LONGEST_BROADCAST_WORD = 64
#: Different words a task gathers before it passes their counts on.
FLUSH_WORDS = 400_000
#: Bytes of text handled at a time within an Arrow batch.
SLICE_BYTES = 4 << 20


def as_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the text as UTF-8 bytes (null: empty) in column ``text``."""
    return docs.select(*columns, F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches so that each part holds about SLICE_BYTES of text, and at least one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_pylist()
        start = size = 0
        for i, n in enumerate(sizes):
            if size and size + n > SLICE_BYTES:
                part = batch.slice(start, i - start)
                yield part, part["text"].to_pylist()
                start, size = i, 0
            size += n
        if start < len(sizes):
            part = batch.slice(start)
            yield part, part["text"].to_pylist()


def word_counts(docs: DataFrame, lower: bool = False) -> DataFrame:
    """(word binary, n bigint): how often each word occurs in all texts."""

    def count(batches):
        counts: Counter = Counter()

        def flush():
            out = pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                  ["word", "n"])
            counts.clear()
            return out

        for _, texts in slices(batches):
            for text in texts:
                counts.update((text.lower() if lower else text).split())
            if len(counts) > FLUSH_WORDS:
                yield flush()
        yield flush()

    return as_bytes(docs).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """The most frequent words of a word table: all with at least some count,
    chosen so that there are at most ``limit`` of them."""
    level = F.floor(F.log2("n") * 8)
    short = counts.where(F.length("word") <= LONGEST_BROADCAST_WORD)
    total, floor = 0, None
    for row in short.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        total += row["words"]
        if total > limit:
            break
        floor = row["level"]
    return short.where(F.lit(False) if floor is None else level >= floor)
