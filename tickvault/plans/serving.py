"""Serving queries over the put log of the two serving tables (``serving_puts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.operators import serving as S
from tickvault.sources.tables import read_table


def _current(spark, data_dir) -> DataFrame:
    return S.current_rows(read_table(spark, data_dir, "serving_puts"))


def serving_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current content of both serving tables: the latest put per key, decoded."""
    return _current(spark, data_dir)


def latest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest point of each instrument in each serving table."""
    return S.latest(_current(spark, data_dir))


def recent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 100 distinct points per instrument and table, newest first."""
    return S.recent(_current(spark, data_dir))


def live_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest real and predicted price per instrument, null where missing."""
    return S.live_values(_current(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real and predicted prices of each instrument on one time axis."""
    return S.actual_vs_predicted(_current(spark, data_dir))


def chart_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both recent series of each instrument as arrays of points, oldest first."""
    puts = read_table(spark, data_dir, "serving_puts")
    return S.chart(S.current_rows(puts), puts.select("series").distinct())


def forecast_error_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the live forecasts per instrument and day."""
    return S.daily_error(S.actual_vs_predicted(_current(spark, data_dir)))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of real points per instrument and day that have a forecast for the same minute."""
    return S.coverage(S.actual_vs_predicted(_current(spark, data_dir)))


def forecast_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trading on the forecasts would have earned per instrument, day by day, against holding it."""
    return S.trading_backtest(S.actual_vs_predicted(_current(spark, data_dir)))


def forecast_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long before each real point its forecast was written, per instrument and day."""
    return S.lead_times(read_table(spark, data_dir, "serving_puts"))


# The same results in SQL over the put log.
_CURRENT_CTE = r"""
WITH last_put AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, series, row_key ORDER BY put_id DESC) AS rn
    FROM serving_puts) WHERE rn = 1
), cur AS (
  SELECT table_name, series, row_key, put_id,
         CASE WHEN regexp_full_match(time_cell, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(time_cell, '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         CASE WHEN regexp_full_match(trim(close_cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(close_cell) AS DOUBLE))
              THEN TRY_CAST(trim(close_cell) AS DOUBLE) END AS "close"
  FROM last_put
), pts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, series, "timestamp" ORDER BY put_id DESC) AS rn2
    FROM cur WHERE "timestamp" IS NOT NULL) WHERE rn2 = 1
), pairs AS (
  SELECT series, "timestamp",
         max("close") FILTER (WHERE table_name = 'real_stream') AS actual_close,
         max("close") FILTER (WHERE table_name = 'pred_stream') AS predicted_close
  FROM pts GROUP BY series, "timestamp"
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, series ORDER BY "timestamp" DESC, put_id DESC) AS rk
    FROM cur WHERE "timestamp" IS NOT NULL) WHERE rk = 1
)
"""

SERVING_CURRENT_ROWS_SQL = _CURRENT_CTE + 'SELECT table_name, series, row_key, "timestamp", "close", put_id FROM cur'

LATEST_POINT_SQL = _CURRENT_CTE + 'SELECT table_name, series, "timestamp", "close" FROM newest'

RECENT_POINTS_SQL = _CURRENT_CTE + """
SELECT table_name, series, rank, "timestamp", "close" FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name, series ORDER BY "timestamp" DESC) AS INT) AS rank
  FROM pts) WHERE rank <= 100
"""

LIVE_VALUES_SQL = _CURRENT_CTE + """
SELECT s.series, r."timestamp" AS real_timestamp, r."close" AS real_close,
       p."timestamp" AS pred_timestamp, p."close" AS pred_close
FROM (SELECT DISTINCT series FROM serving_puts) s
LEFT JOIN newest r ON r.series = s.series AND r.table_name = 'real_stream'
LEFT JOIN newest p ON p.series = s.series AND p.table_name = 'pred_stream'
"""

ACTUAL_VS_PREDICTED_SQL = _CURRENT_CTE + 'SELECT series, "timestamp", actual_close, predicted_close FROM pairs'

FORECAST_ERROR_DAILY_SQL = _CURRENT_CTE + """
SELECT series, CAST("timestamp" AS DATE) AS date, count(*) AS n_pairs,
       avg(abs(predicted_close - actual_close)) AS mae,
       sqrt(avg(pow(predicted_close - actual_close, 2))) AS rmse,
       avg(predicted_close - actual_close) AS bias
FROM pairs WHERE actual_close IS NOT NULL AND predicted_close IS NOT NULL
GROUP BY ALL
"""

FORECAST_COVERAGE_SQL = _CURRENT_CTE + """
SELECT series, CAST("timestamp" AS DATE) AS date, count(*) AS n_real,
       count(predicted_close) AS n_forecast, count(predicted_close) / count(*) AS coverage
FROM pairs WHERE actual_close IS NOT NULL
GROUP BY ALL
"""


# The queries this module offers, by name.
QUERIES = (
    "forecast_trading_backtest",
    "serving_current_rows",
    "latest_point",
    "recent_points",
    "live_values",
    "actual_vs_predicted",
    "chart_payload",
    "forecast_error_daily",
    "forecast_coverage",
    "forecast_lead_time",
)

FORECAST_LEAD_TIME_SQL = r"""
WITH last_put AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, series, row_key ORDER BY put_id DESC) AS rn
    FROM serving_puts) WHERE rn = 1
), cur AS (
  SELECT table_name, series, put_id, written_at,
         CASE WHEN regexp_full_match(time_cell, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(time_cell, '%Y-%m-%d %H:%M:%S') END AS "timestamp"
  FROM last_put
), pts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, series, "timestamp" ORDER BY put_id DESC) AS rn2
    FROM cur WHERE "timestamp" IS NOT NULL) WHERE rn2 = 1
), pairs AS (
  SELECT r.series, r."timestamp", epoch_us(r.written_at) - epoch_us(p.written_at) AS lead_us
  FROM pts r JOIN pts p ON r.series = p.series AND r."timestamp" = p."timestamp"
  WHERE r.table_name = 'real_stream' AND p.table_name = 'pred_stream'
)
SELECT series, CAST("timestamp" AS DATE) AS date, count(*) AS n_pairs,
       avg(lead_us / 1e6) AS mean_lead_seconds, min(lead_us / 1e6) AS min_lead_seconds,
       max(lead_us / 1e6) AS max_lead_seconds
FROM pairs GROUP BY ALL
"""
