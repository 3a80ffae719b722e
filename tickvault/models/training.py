"""Training rows, the reproducible split and boosted-tree models (Spark ML).

Two models are trained:

* the **monthly model** regresses the next close on four bar features
  (``price_avg, price_change, moving_avg, volatility``) of one warehouse month;
* the **lookback forecaster** regresses the next close on the 32 latest
  closes, standardized position by position; the live job scores tick windows
  with it.

Both use gradient-boosted regression trees: 100 rounds, depth 5, step 0.1,
squared error, fitted on merged rows (see :mod:`tickvault.models.trees`).
The split is a fixed function of the row key (an MD5 hash of seed, series and
timestamp), so it does not depend on partitioning or cluster size and reruns agree
row by row. Because neighbouring bars share overlapping windows and the split is
not by time, the held-out error is optimistic.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import MinMaxScaler, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.config import (FEATURE_COLUMNS, GBT_DEPTH, GBT_ROUNDS, GBT_STEP, SPLIT_SEED, TEST_FRACTION,
                              TIME_FORMAT)
from tickvault.models.trees import feature_levels, fit_trees


def latest_month(warehouse: DataFrame) -> tuple[int, int]:
    """The greatest (year, month) among the warehouse's partition columns."""
    row = warehouse.select(F.max(F.struct("year", "month")).alias("m")).first()
    if row["m"] is None:
        raise ValueError("the warehouse holds no rows")
    return int(row["m"]["year"]), int(row["m"]["month"])


def month_rows(warehouse: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Warehouse rows of one month by partition columns; default: the latest month."""
    if year is None or month is None:
        year, month = latest_month(warehouse)
    return warehouse.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


def checked_features(cols=FEATURE_COLUMNS) -> Column:
    """The feature array; a null feature fails the job instead of being skipped."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    arr = F.array(*[F.col(c) for c in cols])
    return F.when(any_null, F.raise_error(F.lit("training row with a null feature"))).otherwise(arr)


def training_rows(rows: DataFrame) -> DataFrame:
    """series, timestamp, features (array in fixed order) and label = future_close."""
    return rows.select("series", "timestamp", checked_features().alias("features"),
                       F.col("future_close").alias("label"))


def split_unit(seed: int = SPLIT_SEED) -> Column:
    """A number in [0, 1) fixed by seed, series and timestamp (first 32 bits of MD5)."""
    key = F.concat_ws("|", F.lit(str(seed)), F.col("series"), F.date_format("timestamp", TIME_FORMAT))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_label(seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> Column:
    return F.when(split_unit(seed) < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def split_by_time(windows: DataFrame, border: str) -> tuple[DataFrame, DataFrame]:
    """(train, test): windows whose bars, that of the label included, all lie before ``border``, or all from it on.

    Windows across the border are in neither part, so unlike in the random split no bar is in both.
    """
    border = F.lit(border).cast("timestamp_ntz")
    return windows.where(F.col("label_timestamp") < border), windows.where(F.col("first_timestamp") >= border)


def gbt(features_col: str = "vector", label_col: str = "label", rounds: int = GBT_ROUNDS) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=features_col, labelCol=label_col, predictionCol="prediction",
        maxIter=rounds, maxDepth=GBT_DEPTH, stepSize=GBT_STEP, lossType="squared", seed=SPLIT_SEED,
        checkpointInterval=10,
    )


def as_vector(df: DataFrame, array_col: str = "features", vector_col: str = "vector") -> DataFrame:
    return df.withColumn(vector_col, array_to_vector(array_col))


def fit_month(rows: DataFrame, rounds: int = GBT_ROUNDS):
    """Split one month's rows and fit the monthly model on the train side.

    Returns (model, train, test); train and test carry ``vector`` and ``label``.
    Train is persisted; the caller releases it.
    """
    assembled = as_vector(training_rows(rows)).withColumn("split", split_label())
    train = assembled.where(F.col("split") == "train").persist()
    return PipelineModel([fit_trees(train, gbt(rounds=rounds))]), train, assembled.where(F.col("split") == "test")


def rmse_and_count(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> tuple[float, int]:
    """Root mean squared error and number of rows, one distributed aggregate."""
    diff = F.col(prediction) - F.col(label)
    error, count = predictions.select(F.sqrt(F.avg(diff * diff)), F.count("*")).first()
    return float("nan") if error is None else float(error), int(count)


def rmse(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    return rmse_and_count(predictions, label, prediction)[0]


def save_model(model: PipelineModel, path: str) -> None:
    """Save to one fixed location, replacing the previous model."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def scaler(kind: str, input_col: str, output_col: str) -> StandardScaler | MinMaxScaler:
    """A scaler for each position of a vector: ``standard`` (mean 0, deviation 1) or ``minmax`` (0 to 1)."""
    if kind == "minmax":
        return MinMaxScaler(inputCol=input_col, outputCol=output_col)
    if kind != "standard":
        raise ValueError(f"no scaler called {kind}")
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=True, withStd=True)


def window_levels(data: DataFrame, scaling_model) -> np.ndarray:
    """The levels of each position of the vectors ``window``, scaled (see :mod:`tickvault.models.trees`).

    A close moves through all positions, from the newest to the oldest. So the positions share the
    levels of their closes, and one column of quantiles serves them all."""
    closes = data.select(vector_to_array("window").alias("closes"))
    ends = closes.select(F.explode(F.array(F.get("closes", F.lit(0)), F.element_at("closes", -1))).alias("close"))
    levels = feature_levels(ends.select(F.array("close").alias("close")), "close")[0]
    size = len(closes.first()["closes"])
    shared = data.sparkSession.range(1).select(F.explode(F.lit(levels.tolist())).alias("close")).select(
        F.array_repeat("close", size).alias("closes"))
    scaled = scaling_model.transform(as_vector(shared, "closes", "window")).select(vector_to_array("scaled")).collect()
    return np.sort([row[0] for row in scaled], axis=0).T


def fit_lookback(windows: DataFrame, rounds: int = GBT_ROUNDS, scaling: str = "standard") -> PipelineModel:
    """Fit the forecaster: scale ``closes`` position-wise (see :func:`scaler`), then boosted trees."""
    data = as_vector(windows, "closes", "window").select("window", "label").persist()
    scaling_model = scaler(scaling, "window", "scaled").fit(data)
    trees = fit_trees(scaling_model.transform(data), gbt("scaled", "label", rounds), window_levels(data, scaling_model))
    data.unpersist()
    return PipelineModel([scaling_model, trees])


def score_windows(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """Predict the next close of each ``closes`` window (adds ``prediction``)."""
    return model.transform(as_vector(windows, "closes", "window")).drop("window", "scaled")


def feature_drift(warehouse: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """Per series and month: row count, mean and sample deviation of each
    training feature, and the change of each mean against the series'
    previous month present (null for its first month).

    One aggregation per (series, year, month); the month-to-month step is a
    window over that small result (one row per series and month).
    """
    from pyspark.sql import Window

    stats = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        stats += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd")]
    monthly = warehouse.groupBy("series", "year", "month").agg(*stats)
    w = Window.partitionBy("series").orderBy("year", "month")
    return monthly.select(
        "*", *[(F.col(f"{c}_mean") - F.lag(f"{c}_mean").over(w)).alias(f"{c}_mean_change") for c in cols]
    )
