"""Constants of the workload, used as defaults everywhere.

They are parameters of the operators, not hard limits; each function that
uses one takes it as an argument.
"""

# Rows in the rolling feature frame: the bar itself and the five before it.
FEATURE_FRAME_ROWS = 6

# Closes in one forecaster input window (the live job's lookback).
LOOKBACK = 32

# Bars in one batch message: one day of one-minute bars.
SLICE_ROWS = 1440

# Points per series kept for the chart.
RECENT_POINTS = 100

# Forecast horizon in minutes: a forecast is stamped one minute after its tick.
HORIZON_MINUTES = 1

# The history is rebased to end here; the live ticks start one minute later.
HISTORY_ANCHOR = "2024-11-30 23:59:00"
LIVE_START = "2024-12-01 00:00:00"

# Text form of timestamps in messages, cells and lake files.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Names of the two serving tables.
REAL_TABLE = "real_stream"
PRED_TABLE = "pred_stream"

# Model settings of the monthly retrain and of the lookback forecaster:
# boosted regression trees with 100 rounds, depth 5, step 0.1, squared error.
GBT_ROUNDS = 100
GBT_DEPTH = 5
GBT_STEP = 0.1
SPLIT_SEED = 42
TEST_FRACTION = 0.2

# Order of the four training features of the monthly model.
FEATURE_COLUMNS = ("price_avg", "price_change", "moving_avg", "volatility")

# Bar value columns, in the order of the lake CSV header.
BAR_VALUES = ("open", "high", "low", "close", "volume")
