"""Keyed loads into a relational table over JDBC.

A relational raw or processed table has a unique key; Spark commits a JDBC
write per task, so a duplicate key met half-way would leave a partial load.
The key rule is therefore checked before anything is written:

* ``on_conflict="error"``: fail the whole load if any key repeats within the
  rows or is already stored;
* ``on_conflict="skip"``: load only rows whose key is new (an anti join
  against the stored keys), the rule the batch jobs use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_keys(spark: SparkSession, url: str, table: str, keys: Sequence[str], properties: dict) -> DataFrame:
    """The key columns of a stored table (only those columns are read)."""
    query = f"(SELECT {', '.join(keys)} FROM {table}) stored_keys"
    return spark.read.jdbc(url, query, properties=properties)


def load_keyed(spark: SparkSession, rows: DataFrame, url: str, table: str, keys: Sequence[str],
               properties: dict, on_conflict: str = "error") -> DataFrame:
    """Append ``rows`` to ``table`` under its unique ``keys``; returns the rows loaded."""
    keys = list(keys)
    stored = stored_keys(spark, url, table, keys, properties)
    if on_conflict == "error":
        repeated = rows.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
        clashing = rows.join(stored, keys, "left_semi").limit(1).count()
        if repeated or clashing:
            raise ValueError(f"load into {table} breaks its unique key {keys}; nothing was written")
        fresh = rows
    elif on_conflict == "skip":
        fresh = rows.join(stored, keys, "left_anti").dropDuplicates(keys)
    else:
        raise ValueError("on_conflict must be 'error' or 'skip'")
    fresh.write.jdbc(url, table, mode="append", properties=properties)
    return fresh
