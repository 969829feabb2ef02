"""Whole jobs: training and tuning the price model, scoring, backtests, text analysis."""
