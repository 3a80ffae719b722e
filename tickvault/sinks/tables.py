"""Table sinks: partition overwrite, keyed append, and reading back.

* :func:`overwrite_partitions` replaces only the partitions present in the
  new rows (dynamic partition overwrite); other days stay as they were.
* :func:`replace_partitions` also empties listed partitions without new rows.
* :func:`append_new_keys` appends rows whose key the stored table does not
  hold yet. The check is an anti join, so a rerun appends nothing.

Both write through Spark's commit protocol: a failed task is retried and a
failed job leaves no partial files, so lost executors do not corrupt a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None,
                   fmt: str = "parquet") -> DataFrame | None:
    """Read a table written by these sinks, or None when nothing is there yet."""
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by these sinks with its declared schema; an empty
    table when the job has written nothing there yet."""
    df = read_if_exists(spark, path, schema, fmt)
    if df is None:
        df = spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                         fmt: str = "parquet", **options) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, days: DataFrame, partition_cols: Sequence[str],
                       schema: StructType) -> None:
    """Replace the partitions of ``path`` that ``days`` lists by their rows in ``df``.

    A listed partition that ``df`` has no row for is left empty. ``schema`` is
    that of the stored table, partition columns included.
    """
    spark = df.sparkSession
    stored = read_if_exists(spark, path, schema)
    if stored is not None:
        emptied = (stored.select(*partition_cols, F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1).alias("folder"))
                   .join(days.select(*partition_cols).distinct(), list(partition_cols), "left_semi")
                   .join(df.select(*partition_cols).distinct(), list(partition_cols), "left_anti")
                   .select("folder").distinct())
        nothing = df.where(F.lit(False)).drop(*partition_cols)
        for row in emptied.collect():
            nothing.write.mode("overwrite").parquet(unquote(row["folder"]))
    overwrite_partitions(df, path, partition_cols)


def new_keys_only(rows: DataFrame, stored: Sequence[DataFrame | None], keys: Sequence[str]) -> DataFrame:
    """Rows whose key none of the stored tables holds."""
    out = rows
    for table in stored:
        if table is not None:
            out = out.join(table.select(*keys).distinct(), list(keys), "left_anti")
    return out


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str],
                    stored: Sequence[DataFrame | None] = (), partition_cols: Sequence[str] = ()) -> DataFrame:
    """Append rows with keys not yet in ``path`` (nor in ``stored`` tables).

    Returns the rows that were appended, as a DataFrame over what was written.
    """
    existing = read_if_exists(spark, path, rows.schema if not partition_cols else None)
    fresh = new_keys_only(rows, [*stored, existing], keys)
    writer = fresh.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return fresh
