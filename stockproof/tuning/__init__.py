"""Measure nightly check coverage and evaluate alternative lookback windows and thresholds."""
