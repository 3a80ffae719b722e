"""Boosted trees on merged rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tickvault.models import trees
from tickvault.models.training import gbt


@pytest.fixture(scope="module")
def rows(spark):
    # made-up rows: whole and half numbers, so that some values lie on borders; the second feature has 5 values
    rnd = random.Random(5)
    made = [([rnd.randrange(400) / 2, float(rnd.randrange(5))], rnd.uniform(0, 1)) for _ in range(20_000)]
    data = spark.createDataFrame(made, "x array<double>, noise double")
    return data.select(array_to_vector("x").alias("vector"), (F.col("x")[0] * (F.col("x")[1] + 1) + F.col("noise")).alias("label")).persist()


def test_merged_rows_are_few_and_keep_all_labels(rows):
    merged = trees.merged_rows(rows, "vector", "label")
    n, weight, total = merged.select(F.count("*"), F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
    assert n <= trees.LEVELS * 5
    assert weight == rows.count()
    assert total == pytest.approx(rows.select(F.sum("label")).first()[0])


def test_trees_take_rows_like_their_merged_ones(rows):
    """Every row gets the prediction of the levels that it was rounded to."""
    model = trees.fit_trees(rows, gbt(rounds=5))
    levels = trees.feature_levels(rows.select(vector_to_array("vector").alias("x")), "x")
    at = {tuple(r["x"]): r["prediction"] for r in model.transform(trees.merged_rows(rows, "vector", "label").drop("label")).select(
        vector_to_array("vector").alias("x"), "prediction").collect()}
    scored = model.transform(rows).select(vector_to_array("vector").alias("x"), "label", "prediction").collect()
    for r in scored:
        # argmin takes the lower of two levels that are equally near, as trees do.
        near = tuple(float(line[np.argmin(np.abs(line - x))]) for line, x in zip(levels, r["x"]))
        assert r["prediction"] == at[near]
    labels = np.array([r["label"] for r in scored])
    assert np.mean([(r["label"] - r["prediction"]) ** 2 for r in scored]) < 0.05 * labels.var()


def test_a_feature_that_is_no_number_fails(spark):
    bad = spark.createDataFrame([([1.0, float("nan")], 1.0), ([1.0, 2.0], 1.0)], "x array<double>, label double")
    with pytest.raises(Exception, match="not a finite number"):
        trees.merged_rows(bad.select(array_to_vector("x").alias("vector"), "label"), "vector", "label").collect()
