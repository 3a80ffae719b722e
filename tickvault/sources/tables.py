"""Batch readers for the pipeline's tables.

A table lives at ``{data_dir}/{name}.parquet`` (a file or a folder of files).
Readers pass the declared schema, so no inference pass runs and a scan reads
only the columns and row groups a query needs (Catalyst pushes projections and
filters into the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the pipeline's tables with its declared schema."""
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*schema.fieldNames())


def read_csv(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """Read CSV with a header; with ``schema`` nothing is inferred."""
    reader = spark.read.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
