"""Remove passages of two lines or more that occur elsewhere in the corpus.

A rolling hash over the hashes of neighbouring lines chooses where a chunk ends,
so equal passages are cut alike wherever they stand, and lines added before them
shift no boundary. Each chunk takes in the line after it, so any two neighbouring
lines lie together in one chunk. Chunks settle copies in bulk. Every pair of
neighbouring lines has a key too, which finds short passages and follows longer
ones line by line to their ends.

Only 64-bit keys are counted over the corpus. The text of a chunk or pair travels
if its key repeats, to be compared byte by byte with the first one of that key;
pairs inside a copied chunk stay at home.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staged import staged
from tickvault.llm.words import as_bytes, slices

#: Lines whose hashes decide about a boundary, and one in how many line ends is one.
ROLLING_LINES = 2
MEAN_LINES = 4
#: Repeated keys up to this number are broadcast (8 bytes each); more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000

MASK = (1 << 64) - 1
FACTOR = 0x9E3779B97F4A7C15


def chunk_lines(lines: list[bytes]) -> list[tuple[int, int]]:
    """(first line, number of lines) of the chunks of a text."""
    from xxhash import xxh3_64_intdigest

    hashes = [xxh3_64_intdigest(line) for line in lines]
    drop = pow(FACTOR, ROLLING_LINES, 1 << 64)
    chunks, start, rolling = [], 0, 0
    for i, h in enumerate(hashes):
        rolling = (rolling * FACTOR + h) & MASK
        if i >= ROLLING_LINES:
            rolling = (rolling - hashes[i - ROLLING_LINES] * drop) & MASK
        if (rolling >> 32) % MEAN_LINES == 0 and i > start or i == len(hashes) - 1:
            chunks.append((start, i + 1 - start))
            start = i + 1
    return chunks


def _passages(docs: DataFrame, with_body: bool) -> DataFrame:
    """The chunks and pairs of lines of each text, with their key and, on demand, their bytes.

    A pair also names the key and first line of the chunk it lies in, unless it is all of it.
    """
    body = ", body binary" if with_body else ""

    def cut(batches):
        from xxhash import xxh3_64_intdigest

        for batch, texts in slices(batches):
            source, first, count, keys, in_key, in_line, bodies = [], [], [], [], [], [], []

            def add(i, lines, start, n, chunk=None, chunk_line=None):
                joined = b"\n".join(lines[start:start + n])
                key = xxh3_64_intdigest(joined) - (1 << 63)
                for column, value in zip((source, first, count, keys, in_key, in_line), (i, start, n, key, chunk, chunk_line)):
                    column.append(value)
                if with_body:
                    bodies.append(joined)
                return key

            for i, text in enumerate(texts):
                lines = text.split(b"\n")
                for start, n in chunk_lines(lines) if len(lines) > 1 else []:
                    n = min(n + 1, len(lines) - start)
                    chunk = (add(i, lines, start, n), start) if n > 2 else ()
                    for line in range(start, start + n - 1):
                        add(i, lines, line, 2, *chunk)
            where = pa.array(source, pa.int64())
            columns = [batch["doc_id"].take(where), batch["text_hash"].take(where),
                       *[pa.array(c, pa.int64()) for c in (first, count, keys, in_key, in_line)]]
            names = ["doc_id", "text_hash", "first_line", "n_lines", "key", "in_key", "in_line"]
            if with_body:
                columns, names = [*columns, pa.array(bodies, pa.binary())], [*names, "body"]
            yield pa.record_batch(columns, names)

    return as_bytes(docs, "doc_id", "text_hash").mapInArrow(
        cut, "doc_id bigint, text_hash bigint, first_line bigint, n_lines bigint, key bigint, in_key bigint, in_line bigint" + body)


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_removed_lines) for each row of ``docs``.

    A line is removed if it and a line next to it follow one another at an earlier
    place too: in a smaller doc_id, or further up in the text. So the first copy
    of every line stays; ``text`` keeps the lines left in their order. Rows equal
    in doc_id and text count as one document and are treated alike. A null or
    empty text comes back as an empty one, of one line.
    """
    docs = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    place = F.struct(F.col("doc_id"), F.col("text_hash"), F.col("first_line"))
    keys = _passages(docs, with_body=False).groupBy("key").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
    repeated = staged(keys.where(~F.col("kept").eqNullSafe(F.col("last"))).select("key", "kept"), "repeated-chunks")
    small = repeated.count() <= BROADCAST_KEYS
    chunks = repeated.select(F.col("key").alias("in_key"), F.col("kept").alias("in_kept"))
    # The first copy of a pair lies in the first copy of its chunk, so other copies of chunks need no pairs.
    home = F.struct(F.col("doc_id"), F.col("text_hash"), F.col("in_line").alias("first_line"))
    bodies = (_passages(docs, with_body=True).join(F.broadcast(repeated) if small else repeated, "key")
              .join(F.broadcast(chunks) if small else chunks, "in_key", "left")
              .where(F.col("in_kept").isNull() | home.eqNullSafe(F.col("in_kept"))).drop("in_key", "in_line", "in_kept"))
    bodies = staged(bodies.withColumn("first", place.eqNullSafe(F.col("kept"))), "repeated-bodies")
    originals = bodies.where("first").select("key", F.col("body").alias("original")).dropDuplicates(["key"])
    removed = bodies.where("not first").join(originals, "key").where(F.col("body") == F.col("original"))
    spans = removed.groupBy(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_hash")).agg(
        F.sort_array(F.collect_set(F.struct("first_line", "n_lines"))).alias("spans"))

    def rebuild(batches):
        for batch in batches:
            texts, lines, gone = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                parts, left, at = text.split("\n"), [], 0
                for span in spans or []:
                    left += parts[at:span["first_line"]]
                    at = max(at, span["first_line"] + span["n_lines"])
                left += parts[at:]
                lines.append(len(parts))
                gone.append(len(parts) - len(left))
                texts.append("\n".join(left))
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string()), pa.array(lines, pa.int64()),
                                   pa.array(gone, pa.int64())], ["doc_id", "text", "n_lines", "n_removed_lines"])

    return docs.join(spans, docs["doc_id"].eqNullSafe(spans["in_doc"]) & (docs["text_hash"] == spans["in_hash"]), "left").select(
        "doc_id", "text", "spans").mapInArrow(rebuild, "doc_id bigint, text string, n_lines bigint, n_removed_lines bigint")
