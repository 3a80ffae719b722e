"""Publish every message once, also when a run breaks off.

A publisher that notes a message as sent before sending it can lose it, and one that
notes it afterwards can send it twice. So the log of sent messages is only a
shortcut here: a message that it lacks is looked up in the topic itself, and is
sent only if it isn't there either. Whatever the topic holds is then noted, so the
next run has to look up little.

Keys that identify a message must be columns of the topic's records. For a topic of
files that is so anyway; for a broker, pass what a read of the topic gives as ``held``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import materialize
from tickvault.sinks.tables import read_if_exists
from tickvault.sinks.topics import publish


def publish_missing(keys: DataFrame, messages: Callable[[DataFrame], DataFrame], topic: str, log: str, run: int,
                    order: Sequence[str], held: DataFrame | None = None, fmt: str = "parquet", **options) -> None:
    """Send the messages of those ``keys`` that the topic doesn't hold yet.

    ``keys`` names every message once; ``messages`` makes the messages of given keys, so sent ones aren't built
    again. A topic of files keeps each run in a folder of its own, so its readers see the column ``run``.
    """
    spark, names = keys.sparkSession, keys.columns
    noted = read_if_exists(spark, log)
    unsure = materialize(keys if noted is None else keys.join(noted, names, "left_anti"))
    if unsure.isEmpty():
        return
    if held is None:
        held = read_if_exists(spark, topic)
    missing = materialize(unsure if held is None else unsure.join(held.select(names).distinct(), names, "left_anti"))
    if not missing.isEmpty():
        target = topic if fmt == "kafka" else f"{topic}/run={run}"
        publish(messages(missing), target, order, fmt, **options)
    unsure.withColumn("noted_by", F.lit(run)).write.mode("append").parquet(log)
