"""Boosted regression trees whose cost follows the variety of the rows, not their number.

Trees only ask on which side of a border a value lies, and they know at most
:data:`LEVELS` - 1 borders for each feature. Rows that lie between the same borders
are one to them. So each value is rounded to the nearest of :data:`LEVELS` levels,
equal rows are merged into one with their number as weight and their mean label, and
Spark's trees are fitted on those. With squared error this gives the trees of all
rows: a sum over rows is the sum over merged rows, and the spread of labels inside
a merged row is the same for every split.

Borders of the trees lie midway between levels, just where rounding changes, so the
model takes unrounded values as they are. Four features have at most a million
different rows. The latest closes of an instrument are mostly near one level, so
windows of them merge well too.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import materialize

#: Values that are told apart in each feature.
LEVELS = 32
#: How far the rank of a level may be off, as a share of all rows.
RANK_ERROR = 0.002
#: Merged rows for each task. The trees take hundreds of short jobs, in which small tasks cost more to start than to run.
TASK_ROWS = 50_000


def feature_levels(rows: DataFrame, features: str) -> np.ndarray:
    """For each position of the array ``features`` its levels, which are quantiles; the last one fills up the row."""
    first = rows.select(F.size(features)).first()
    if first is None:
        raise ValueError("there are no rows to train on")
    names = [f"f{i}" for i in range(first[0])]
    shares = [(i + 0.5) / LEVELS for i in range(LEVELS)]
    found = rows.select(*[F.col(features)[i].alias(name) for i, name in enumerate(names)]).approxQuantile(names, shares, RANK_ERROR)
    return np.array([np.pad(levels, (0, LEVELS - len(levels)), "edge") for levels in map(np.unique, found)])


def merged_rows(rows: DataFrame, features: str, label: str, levels: np.ndarray | None = None) -> DataFrame:
    """(``features``, ``label``, weight): rows with features rounded to levels, equal ones merged.

    ``levels`` are those of :func:`feature_levels`, unless given."""
    rows = rows.select(vector_to_array(features).alias("values"), F.col(label).cast("double").alias("label"))
    if levels is None:
        levels = feature_levels(rows, "values")
    borders = [(low + high) / 2 for low, high in ((np.unique(x)[:-1], np.unique(x)[1:]) for x in levels)]

    def place(batches):
        for batch in batches:
            values = batch["values"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(levels))
            if not np.isfinite(values).all():
                raise ValueError("training row with a feature that is not a finite number")
            cells = np.column_stack([np.searchsorted(b, x) for b, x in zip(borders, values.T)]).astype(np.uint8)
            yield pa.record_batch([pa.array(map(bytes, cells), pa.binary()), batch["label"]], ["cell", "label"])

    def unplace(batches):
        for batch in batches:
            cells = np.frombuffer(b"".join(batch["cell"].to_pylist()), np.uint8).reshape(-1, len(levels))
            values = levels[np.arange(len(levels)), cells]
            yield pa.record_batch([pa.array(list(values), pa.list_(pa.float64())), batch["label"], batch["weight"]],
                                  ["values", "label", "weight"])

    cells = rows.mapInArrow(place, "cell binary, label double").groupBy("cell").agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    return cells.mapInArrow(unplace, "values array<double>, label double, weight double").select(
        array_to_vector("values").alias(features), F.col("label").alias(label), "weight")


def fit_trees(rows: DataFrame, trees: GBTRegressor, levels: np.ndarray | None = None) -> GBTRegressionModel:
    """Fit ``trees`` on ``rows``, which are read three times, or once if their ``levels`` are given."""
    merged = materialize(merged_rows(rows, trees.getFeaturesCol(), trees.getLabelCol(), levels))
    n = merged.count()
    # Spark looks for borders in as many rows as the square of this number: so it sees every level.
    bins = max(LEVELS, isqrt(n) + 1)
    return trees.copy({trees.weightCol: "weight", trees.maxBins: bins}).fit(merged.coalesce(n // TASK_ROWS + 1))
