"""Tokenize documents into compact files of token ids, and read them back.

Files hold the documents in ascending order of their ids. A file is Parquet, so it
is written through Spark's commit protocol to any store; each of its rows packs
some million token ids of whole documents (see :mod:`tickvault.llm.id_coder`)
beside the ids and lengths of these documents.
"""

from __future__ import annotations

import string
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tickvault.llm.id_coder import decode, encode
from tickvault.llm.token_counts import load_tokenizer
from tickvault.llm.words import as_bytes, slices

#: Token ids in a packed row, unless a single document has more.
IDS_PER_ROW = 4_000_000
FILE_SCHEMA = "part bigint, row bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"


class _Numbers(dict):
    """Numbers pieces as they are first looked up, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        number = self[piece] = len(self)
        return number


def _bytes(characters: bytes) -> np.ndarray:
    """Marks these of all 256 bytes."""
    return np.isin(np.arange(256), list(characters))


WHITE = _bytes(b"\t\n\v\f\r ")
#: First bytes of characters that are never white space. Those that some wide space begins with are left out.
SOLID = ~WHITE & ~_bytes(b"\xc2\xe1\xe2\xe3")
WORD = _bytes(string.ascii_letters.encode() + string.digits.encode())
#: An apostrophe can belong to the letters after it.
SIGN = _bytes(string.punctuation.replace("'", "").encode())


class PieceTokenizer:
    """Token ids of texts under a byte-level tokenizer, with the pieces between safe cuts remembered.

    Such a tokenizer starts a new word at the last space before any other
    character, so the pieces have the same ids wherever they stand. With the
    standard pattern for words, other white space and signs stand apart from
    letters too. Texts with an added token in them are tokenized whole."""

    #: Pieces remembered at a time. With 1.4 million the dictionary would double its memory.
    MOST = 1_300_000

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        splitter = self.tokenizer.pre_tokenizer
        if self.tokenizer.normalizer is not None or "ByteLevel" not in str(splitter):
            raise ValueError("a byte-level tokenizer without a normalizer is needed")
        self.standard = isinstance(splitter, ByteLevel) and splitter.use_regex and not splitter.add_prefix_space
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.number = _Numbers()
        self.starts, self.lengths, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of(self, pieces: list[str]) -> list[list[int]]:
        """Under the standard pattern, ASCII letters after at most one space are a single word, which the model takes directly."""
        tokenize = self.tokenizer.model.tokenize
        words = [p[1:] if p[0] == " " else p for p in pieces]
        # The model writes a space as Ġ.
        found = [[token.id for token in tokenize(p.replace(" ", "Ġ"))] if self.standard and w.isascii() and w.isalpha() else None
                 for p, w in zip(pieces, words)]
        others = iter(self._encode([p for p, ids in zip(pieces, found) if ids is None]))
        return [next(others) if ids is None else ids for ids in found]

    def _learn(self, pieces: list[str]) -> None:
        lengths, ids = [], []
        for start in range(0, len(pieces), 20_000):
            found = self._ids_of(pieces[start:start + 20_000])
            lengths.append(np.fromiter(map(len, found), np.int32, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(lengths[-1].sum())))
        new = np.concatenate(lengths)
        self.starts = np.concatenate([self.starts, (len(self.ids) + np.cumsum(new) - new).astype(np.int32)])
        self.lengths = np.concatenate([self.lengths, new])
        self.ids = np.concatenate([self.ids, *ids])

    def _cuts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where pieces start in the bytes of texts that end at ``ends``."""
        cut = np.zeros(len(data) + 1, bool)
        white = WHITE[data] if self.standard else data == ord(" ")
        white[:-1] &= SOLID[data[1:]]
        white[ends - 1] = False
        cut[:-1] = white
        if self.standard:
            cut[1:] |= white & (data != ord(" "))
            word, sign = WORD[data], SIGN[data]
            cut[1:-1] |= word[:-1] & sign[1:] | sign[:-1] & word[1:]
        cut[0] = cut[ends] = True
        return np.flatnonzero(cut)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text."""
        if len(self.number) > self.MOST:
            self.forget()
        data, ends = b"".join(texts), np.cumsum([len(text) for text in texts])
        if not data:
            return [np.zeros(0, np.int32) for _ in texts]
        cuts = self._cuts(np.frombuffer(data, np.uint8), ends[ends > 0])
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False)
        which = np.fromiter(map(self.number.__getitem__, different), np.int32, len(different))[pieces.indices.to_numpy()]
        if self.number.new:
            self._learn(self.number.new)
            self.number.new = []
        sizes = self.lengths[which]
        until = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[which] - until + sizes, sizes) + np.arange(until[-1])]
        out = np.split(ids, np.append(0, until)[np.searchsorted(cuts, ends[:-1])])
        for i, text in enumerate(texts):
            if any(token in text for token in self.added):
                out[i] = np.array(self._encode([text.decode()])[0], np.int32)
        return out


@lru_cache(maxsize=1)
def _tokenizer_of_worker(path: str) -> PieceTokenizer:
    """A Python worker runs many tasks; later ones find the pieces of earlier ones."""
    return PieceTokenizer(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token ids of each row of ``docs``, ``end_id`` after each text, to the new folder ``path``.

    Null texts count as empty ones. Rows of equal doc_id follow one another; those without one come first."""

    def pack(batches):
        tokenizer = _tokenizer_of_worker(tokenizer_path)
        part, row, held, doc_ids, lengths, size = TaskContext.get().partitionId(), 0, [], [], [], 0
        end = np.array([end_id], np.int32)

        def flush():
            ids = np.concatenate(held)
            held.clear()
            return pa.record_batch([pa.array([part]), pa.array([row]), pa.array([len(ids)]), pa.array([doc_ids], pa.list_(pa.int64())),
                                    pa.array([lengths], pa.list_(pa.int64())), pa.array([encode(ids)], pa.binary())],
                                   ["part", "row", "n_ids", "doc_ids", "lengths", "ids"])

        for some, texts in slices(batches):
            for doc_id, ids in zip(some["doc_id"].to_pylist(), tokenizer.encode(texts)):
                if size and size + len(ids) >= IDS_PER_ROW:
                    yield flush()
                    row, held, doc_ids, lengths, size = row + 1, [], [], [], 0
                held += ids, end
                doc_ids.append(doc_id)
                lengths.append(len(ids) + 1)
                size += len(ids) + 1
        if held:
            yield flush()

    rows = as_bytes(docs, docs["doc_id"].cast("bigint").alias("doc_id"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) for each document in the files below ``path``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the
    end id, and ``ids_crc32`` is taken over the ids as little-endian 32-bit integers."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = files.groupBy(F.col("part").alias("of_part")).agg(F.sum("n_ids").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("of_part", F.coalesce(F.sum("n").over(before.orderBy("of_part")), F.lit(0)).alias("part_start"))
    rows = files.select("part", "row", F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("row")), F.lit(0)).alias("row_start"))
    starts = rows.join(parts, rows["part"] == parts["of_part"]).select(
        F.col("part").alias("of_part"), F.col("row").alias("of_row"), (F.col("part_start") + F.col("row_start")).alias("start"))

    def unpack(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = decode(one["ids"][0].as_py()).astype("<u4")
                lengths = np.array(one["lengths"][0].as_py(), np.int64)
                ends = np.cumsum(lengths)
                sums = [crc32(ids[b - n:b]) for b, n in zip(ends, lengths)]
                yield pa.record_batch([pa.array(one["doc_ids"][0].as_py(), pa.int64()), pa.array(one["start"][0].as_py() + ends - lengths),
                                       pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.join(starts, (files["part"] == starts["of_part"]) & (files["row"] == starts["of_row"]))
            .select("start", "doc_ids", "lengths", "ids")
            .mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
