"""The named queries and jobs, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickvault.plans import forecasts, history, lake, serving, training

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Every query by name, for the command-line runner."""
    modules = [history, lake, training, serving, forecasts]
    found: dict[str, Query] = {}
    for module in modules:
        for name in getattr(module, "QUERIES", ()):
            found[name] = getattr(module, name)
    return found
