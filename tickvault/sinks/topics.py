"""Topic publishing: messages keyed by instrument.

With ``fmt="kafka"`` the rows go to a Kafka topic as (key, value) records,
keyed by ``series`` so that one instrument's messages share a partition and
keep their order. Otherwise the topic is a folder of Parquet files holding the
message columns, which the stream readers in ``tickvault.sources`` consume; an
instrument with many messages is spread over several files, in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, target: str, order: Sequence[str], fmt: str = "parquet", **options) -> None:
    """Write messages keyed by ``series``, each instrument's in ``order``."""
    if fmt == "kafka":
        ordered = messages.repartition("series").sortWithinPartitions("series", *order)
        writer = ordered.select(F.col("series").alias("key"), F.col("value")).write.format("kafka")
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.option("topic", target).save()
        return
    (
        messages.repartitionByRange("series", *order)
        .sortWithinPartitions("series", *order)
        .write.mode("append")
        .format(fmt)
        .save(target)
    )
