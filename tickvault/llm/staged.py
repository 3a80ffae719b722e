"""Tables written once to the shared checkpoint folder and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickvault.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that doesn't exist yet, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tickvault/llm/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return it
    as read from there. It cuts the lineage, so later steps (and retries after a
    lost executor) start from the files."""
    path = new_folder(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
