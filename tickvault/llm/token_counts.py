"""Token counts of whole documents without tokenizing each document.

A tokenizer that drops white space gives a text the tokens of its words, one
after the other. So every different word of the corpus is tokenized once, its
number of pieces is joined to the word frequencies of each document, and the
products are summed; no token ids are kept.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staged import staged
from tickvault.llm.words import as_bytes, frequent_words, slices, word_counts


def load_tokenizer(path: str):
    """A tokenizers file; the library's own threads are off, since Spark runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def check_drops_white_space(tokenizer) -> None:
    """Raise ValueError unless a text has the same tokens as its words one by one."""
    for words in (["ab", "Cd's", "12", "...", "é"], ["x", "'t", "x"]):
        parts = [i for w in words for i in tokenizer.encode(w, add_special_tokens=False).ids]
        if tokenizer.encode(" \n".join(words) + "\t", add_special_tokens=False).ids != parts:
            raise ValueError("this tokenizer's tokens depend on white space; its words can't be counted one by one")


def piece_counts(words: DataFrame, tokenizer_path: str) -> DataFrame:
    """(word, pieces) for a table of different words."""

    def count(batches):
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch["word"].slice(start, 2000)
                encoded = tokenizer.encode_batch([w.decode("utf-8", "replace") for w in part.to_pylist()],
                                                 add_special_tokens=False)
                yield pa.record_batch([part, pa.array([len(e) for e in encoded], pa.int64())], ["word", "pieces"])

    return words.select("word").mapInArrow(count, "word binary, pieces bigint")


def count_tokens(docs: DataFrame, tokenizer_path: str, broadcast_words: int = 1 << 18) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs``.

    ``tokenizer_path`` names a tokenizers JSON file that drops white space
    (checked; ValueError otherwise). Counts are those of the library's
    ``encode`` without added special tokens. An empty or null text has none.
    The pieces of at most ``broadcast_words`` frequent words are broadcast; the
    other words are joined.
    """
    check_drops_white_space(load_tokenizer(tokenizer_path))
    counts = staged(word_counts(docs), "words")
    pieces = staged(piece_counts(counts, tokenizer_path), "pieces")
    common = pieces.join(frequent_words(counts, broadcast_words), "word", "left_semi").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(
        dict(zip(common["word"].to_pylist(), common["pieces"].to_pylist())))

    def frequencies(batches):
        """A row for each word of a document that isn't broadcast; the first row
        of a document also holds its id, size and the tokens of the others."""
        get, row = known.value.get, TaskContext.get().partitionId() << 40
        for batch, texts in slices(batches):
            out = [[], [], [], [], [], []]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
                row += 1
                words = text.split()
                found = list(map(get, words))
                rest = Counter(w for w, n in zip(words, found) if n is None) if None in found else {}
                # White space is in no word, so this key finds none and spreads such rows evenly.
                keys = list(rest) or [b" %d" % row]
                more = [None] * (len(keys) - 1)
                for column, values in zip(out, (keys, list(rest.values()) or [0], [row] * len(keys), [doc_id, *more],
                                                [len(text), *more], [sum(filter(None, found)), *more])):
                    column += values
            yield pa.record_batch([pa.array(c, t) for c, t in zip(out, (pa.binary(), *[pa.int64()] * 5))],
                                  ["word", "n", "row", "doc_id", "n_bytes", "tokens"])

    rows = as_bytes(docs, docs["doc_id"].cast("bigint").alias("doc_id")).mapInArrow(
        frequencies, "word binary, n bigint, row bigint, doc_id bigint, n_bytes bigint, tokens bigint")
    return (rows.join(pieces, "word", "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                 (F.sum(F.coalesce("tokens", F.lit(0))) + F.sum(F.col("n") * F.coalesce("pieces", F.lit(0)))).alias("n_tokens"))
            .drop("row"))
