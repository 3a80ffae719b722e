"""Warehouse reads and model jobs: the monthly retrain and the lookback forecaster.

Models are saved under ``{spark.checkpoint.dir}/tickvault/models``: the
monthly model at one fixed location (each retrain replaces it), the lookback
forecaster per input table folder, as one pipeline holding the position-wise
standardization and the trees, which the live job loads once at start.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.config import GBT_ROUNDS, HORIZON_MINUTES, LOOKBACK
from tickvault.functions.timetext import plus_minutes
from tickvault.models import training as M
from tickvault.operators import ticks as TK
from tickvault.operators.clean import clean_bars
from tickvault.operators.sequence import ordered_positions, trailing_values
from tickvault.schemas import WAREHOUSE_FEATURES
from tickvault.session import checkpoint_root, ensure_spark_checkpointing
from tickvault.sinks.tables import read_if_exists
from tickvault.sources.tables import read_table

WAREHOUSE_COLUMNS = WAREHOUSE_FEATURES.fieldNames()

def _warehouse(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_features")


def models_root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/tickvault/models"


def monthly_model_path(spark: SparkSession) -> str:
    return f"{models_root(spark)}/monthly_gbt"


def lookback_model_path(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS) -> str:
    tag = hashlib.sha1(f"{data_dir.rstrip('/')} {rounds}".encode()).hexdigest()[:12]
    return f"{models_root(spark)}/lookback_forecaster/{tag}"


def warehouse_latest_month(spark: SparkSession, data_dir: str, year: int | None = None,
                           month: int | None = None) -> DataFrame:
    """Every warehouse row of the given month, or of the latest month present."""
    return M.month_rows(_warehouse(spark, data_dir), year, month).select(*WAREHOUSE_COLUMNS)


_LATEST_MONTH_CTE = """
WITH m AS (SELECT year, month FROM warehouse_features ORDER BY year DESC, month DESC LIMIT 1),
rows AS (SELECT w.* FROM warehouse_features w JOIN m USING (year, month))
"""

WAREHOUSE_LATEST_MONTH_SQL = _LATEST_MONTH_CTE + "SELECT * FROM rows"


def assemble_training_rows(spark: SparkSession, data_dir: str, year: int | None = None,
                           month: int | None = None) -> DataFrame:
    """One month as training rows: the four features in fixed order and the label."""
    return M.training_rows(M.month_rows(_warehouse(spark, data_dir), year, month))


ASSEMBLE_TRAINING_ROWS_SQL = _LATEST_MONTH_CTE + """
SELECT series, "timestamp", [price_avg, price_change, moving_avg, volatility] AS features, future_close AS label
FROM rows
"""


def train_test_split(spark: SparkSession, data_dir: str, year: int | None = None,
                     month: int | None = None) -> DataFrame:
    """One month's rows marked 'train' or 'test' by a fixed hash of their key."""
    rows = M.month_rows(_warehouse(spark, data_dir), year, month)
    return rows.select("series", "timestamp", M.split_label().alias("split"))


TRAIN_TEST_SPLIT_SQL = _LATEST_MONTH_CTE + """
SELECT series, "timestamp",
  CASE WHEN ('0x' || substr(md5(concat_ws('|', '42', series, strftime("timestamp", '%Y-%m-%d %H:%M:%S'))), 1, 8))::UBIGINT
            / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM rows
"""

RETRAIN_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
])


def _retrain(spark: SparkSession, warehouse: DataFrame, year: int, month: int, save_to: str | None, rounds: int) -> Row:
    model, train, test = M.fit_month(M.month_rows(warehouse, year, month), rounds)
    n_train = train.count()
    train.unpersist()
    error, n_test = M.rmse_and_count(model.transform(test))
    if save_to:
        M.save_model(model, save_to)
    return Row(year=year, month=month, n_train=n_train, n_test=n_test, rmse=error)


def monthly_retrain(spark: SparkSession, data_dir: str, year: int | None = None,
                    month: int | None = None, rounds: int = GBT_ROUNDS) -> DataFrame:
    """Train, evaluate and save the monthly model on one warehouse month."""
    ensure_spark_checkpointing(spark)
    warehouse = _warehouse(spark, data_dir)
    if year is None or month is None:
        year, month = M.latest_month(warehouse)
    result = _retrain(spark, warehouse, year, month, monthly_model_path(spark), rounds)
    return spark.createDataFrame([result], RETRAIN_SCHEMA)


def holdout_predictions(spark: SparkSession, data_dir: str, year: int | None = None,
                        month: int | None = None, rounds: int = GBT_ROUNDS) -> DataFrame:
    """The held-out rows of one month scored by the model fitted on the rest."""
    ensure_spark_checkpointing(spark)
    model, train, test = M.fit_month(M.month_rows(_warehouse(spark, data_dir), year, month), rounds)
    train.unpersist()
    return model.transform(test).select("series", "timestamp", "label", "prediction")


def retrain_every_month(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS) -> DataFrame:
    """Backtest the monthly retrain: one independent model per warehouse month.

    The month list is small (one entry per month); each month is one
    distributed fit.
    """
    ensure_spark_checkpointing(spark)
    warehouse = _warehouse(spark, data_dir)
    months = [(r["year"], r["month"]) for r in
              warehouse.select("year", "month").distinct().orderBy("year", "month").collect()]
    results = [_retrain(spark, warehouse, y, m, None, rounds) for y, m in months]
    return spark.createDataFrame(results, RETRAIN_SCHEMA)


def warehouse_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the four training features move from month to month per instrument."""
    return M.feature_drift(_warehouse(spark, data_dir))


WAREHOUSE_DRIFT_SQL = """
WITH m AS (
  SELECT series, year, month, count(*) AS n_rows,
         avg(price_avg) AS price_avg_mean, stddev_samp(price_avg) AS price_avg_sd,
         avg(price_change) AS price_change_mean, stddev_samp(price_change) AS price_change_sd,
         avg(moving_avg) AS moving_avg_mean, stddev_samp(moving_avg) AS moving_avg_sd,
         avg(volatility) AS volatility_mean, stddev_samp(volatility) AS volatility_sd
  FROM warehouse_features GROUP BY series, year, month
)
SELECT *,
  price_avg_mean - lag(price_avg_mean) OVER w AS price_avg_mean_change,
  price_change_mean - lag(price_change_mean) OVER w AS price_change_mean_change,
  moving_avg_mean - lag(moving_avg_mean) OVER w AS moving_avg_mean_change,
  volatility_mean - lag(volatility_mean) OVER w AS volatility_mean_change
FROM m WINDOW w AS (PARTITION BY series ORDER BY year, month)
"""


def bar_windows(bars: DataFrame, size: int = LOOKBACK) -> DataFrame:
    """Training windows of the lookback forecaster from history bars.

    Clean bars per series in time order (no daily restart); every bar with
    ``size - 1`` earlier bars and a following bar gives ``closes`` (the
    ``size`` latest closes, oldest first), the newest bar's ``timestamp`` and
    ``label`` = the following close; ``first_timestamp`` and ``label_timestamp``
    are those of the oldest and the following bar. Built as trailing windows of ``size + 1``
    bars, so no unbounded per-series window is needed.
    """
    clean = clean_bars(bars).select("series", "timestamp", "close")
    positioned = ordered_positions(clean, ["series"], ["timestamp"])
    # A row here is the following bar, at the end of its span.
    spans = trailing_values(positioned, ["series"], "position", "close", size + 1, "_span",
                            also={"_first": F.first("timestamp"), "_newest": F.nth_value("timestamp", size)})
    return spans.select(
        "series",
        F.col("_newest").alias("timestamp"),
        F.slice("_span", 1, size).alias("closes"),
        F.col("_span")[size].alias("label"),
        F.col("_first").alias("first_timestamp"),
        F.col("timestamp").alias("label_timestamp"),
    )


def fit_lookback_forecaster(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS):
    """Fit the lookback forecaster on the history and save it for the live job."""
    ensure_spark_checkpointing(spark)
    windows = bar_windows(read_table(spark, data_dir, "minute_bars"))
    model = M.fit_lookback(windows, rounds)
    M.save_model(model, lookback_model_path(spark, data_dir, rounds))
    return model, windows


def load_or_fit_forecaster(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS):
    """The saved forecaster of ``data_dir``'s history; fitted first if absent."""
    path = lookback_model_path(spark, data_dir, rounds)
    if read_if_exists(spark, f"{path}/metadata", fmt="text") is None:
        return fit_lookback_forecaster(spark, data_dir, rounds)[0]
    return M.load_model(path)


def fit_lookback_model(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS) -> DataFrame:
    """Train the live forecaster on standardized 32-close windows of the history."""
    model, windows = fit_lookback_forecaster(spark, data_dir, rounds)
    return M.score_windows(model, windows).select("series", "timestamp", "label", "prediction")


def batch_tick_forecast(spark: SparkSession, data_dir: str, rounds: int = GBT_ROUNDS) -> DataFrame:
    """Score every full tick window with the saved forecaster, in batch."""
    model = load_or_fit_forecaster(spark, data_dir, rounds)
    windows = TK.windows(TK.valid(read_table(spark, data_dir, "tick_messages")))
    scored = M.score_windows(model, windows)
    return scored.select(
        "msg_offset", "series",
        plus_minutes("timestamp", HORIZON_MINUTES).alias("forecast_timestamp"),
        F.col("prediction").alias("close"),
    )


# The queries this module offers, by name.
QUERIES = (
    "warehouse_latest_month",
    "assemble_training_rows",
    "train_test_split",
    "monthly_retrain",
    "holdout_predictions",
    "retrain_every_month",
    "fit_lookback_model",
    "batch_tick_forecast",
    "warehouse_drift",
)
