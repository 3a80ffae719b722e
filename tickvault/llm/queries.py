"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables below
``data_dir`` and returns one row per document unless it says otherwise.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import (class_lm, decontamination, line_chunks, mixing, packing, phrases, quality, simhash,
                           suffix_dedup, token_counts, token_files, toxicity)
from tickvault.llm.staged import new_folder
from tickvault.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, context: int = 2048) -> DataFrame:
    """Tokens of each document, and whether they exceed the context length: to size training runs."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", counts["n_tokens"] > context)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by SimHash of 3-word shingles at most 3 bits apart."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document, with cutoffs proven on the labelled ones."""
    return quality.judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of the benchmark: hit words, and the items they come from as a digest."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def deduplicated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier one holds."""
    return line_chunks.drop_repeated_chunks(table(spark, data_dir, "documents"))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mix of all documents in which no source is read over twice as often as another."""
    return mixing.mix(table(spark, data_dir, "documents"), max_repeats=2.0)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of the corpus: to find odd texts."""
    documents = table(spark, data_dir, "documents")
    return class_lm.score(documents, F.crc32(documents["doc_id"].cast("string").cast("binary")) % 7 != 2)


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """A toxicity score for each document; a third of the ids is held out, so that the scores can be judged there."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    scores = toxicity.score(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), training)
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def written_token_ids(docs: DataFrame, end_id: int = 2) -> DataFrame:
    """Write the documents as token files to the shared checkpoint folder, and describe them as read back."""
    spark = docs.sparkSession
    path = new_folder(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id)
    return token_files.read_token_files(spark, path)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files of the whole corpus."""
    return written_token_ids(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without its bytes in strings of 200 that the corpus holds twice."""
    cut = suffix_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, context: int = 1024) -> DataFrame:
    """The training sequence and place in it of each document: as few sequences of the context length as possible."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 2, context)


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of up to four words in each language whose words belong together most."""
    return phrases.collocations(table(spark, data_dir, "documents"))
