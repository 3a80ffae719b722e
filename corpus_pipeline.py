"""From raw documents to packed training tokens, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, written as
Parquet before the next stage reads it. All but the last return the columns of
the documents. Rows without a doc_id can't be named in a verdict and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import decontamination, mixing, quality, queries, simhash
from tickvault.llm.staged import staged

#: Ids of rejected documents up to this number are broadcast (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't in ``rejected``."""
    ids = staged(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return _without(docs, quality.judge(docs, queries.table(spark, data_dir, "labels")).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    return _without(docs, groups.where("doc_id <> component_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents with passages of the benchmark."""
    return _without(docs, decontamination.contamination(docs, queries.table(spark, data_dir, "benchmark")).where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that none is read over twice as often as another."""
    return mixing.mix(docs, max_repeats=2.0).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files, and list each document's place in them."""
    return queries.written_token_ids(docs)


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "stage-" + "".join(c if c.isalnum() else "-" for c in name.lower()))
    return docs
