"""Structured Streaming jobs: stateful lookback windows and the live forecaster."""
