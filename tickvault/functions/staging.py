"""Compute expensive columns once per row.

Catalyst inlines a projected expression into every later use of its column,
so a JSON parse referenced five times runs five times. Passing the columns
through a one-element ``inline`` (a generator, which later projections are
not merged into) makes them plain input columns of the next step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df``, each evaluated once per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
