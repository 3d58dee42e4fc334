"""Backtests, fitted models and parameter sweeps for selecting and tuning the signal rules."""
