"""Spark ML models: the monthly four-feature regressor and the lookback forecaster."""
