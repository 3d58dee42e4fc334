"""Fit the EWMA smoothing factor that best forecasts each symbol's next squared return."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.research.jumps import compute_log_returns
from candlewick.research.scans import scan_series
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def fit_smoothing(
    closes: DataFrame,
    min_bars: int = 30,
    default_period: int = 26,
    grid_size: int = 100,
) -> DataFrame:
    """Return each symbol's best of ``grid_size`` evenly spaced factors, its MSE, and the default factor's MSE.

    The error can have several local minima, so the full grid is searched, in a single pass over each series.
    """
    if min_bars < 3:
        raise ValueError("a forecast error needs at least three bars")
    factors = np.append(
        np.arange(1, grid_size + 1) / grid_size, 2 / (default_period + 1)
    )
    schema = "symbol string, value_count int, alpha double, fitted_error double, default_error double"
    return scan_series(
        compute_log_returns(closes),
        partial(_grid_search_factors, factors=factors, min_values=min_bars - 1),
        schema,
    )


def _grid_search_factors(
    returns: pa.Table, bounds: np.ndarray, factors: np.ndarray, min_values: int
) -> pa.Table:
    """Evaluate all series and factors at once. Series are sorted longest first, so the active ones form a prefix."""
    squared_returns = (100 * returns["log_return"].to_numpy()) ** 2
    lengths = np.diff(bounds)
    eligible_series = np.argsort(-lengths)[: np.count_nonzero(lengths >= min_values)]
    starts = bounds[eligible_series]
    lengths = lengths[eligible_series]

    ewma = np.repeat(squared_returns[starts, None], len(factors), axis=1)
    errors = np.zeros_like(ewma)
    with np.errstate(invalid="ignore", over="ignore"):
        for step in range(1, lengths.max(initial=0)):
            active_count = np.count_nonzero(lengths > step)
            residuals = (
                squared_returns[starts[:active_count] + step, None]
                - ewma[:active_count]
            )
            errors[:active_count] += residuals * residuals
            ewma[:active_count] += residuals * factors
    errors /= lengths[:, None] - 1
    return pa.table(
        {
            "symbol": returns["symbol"].take(starts),
            "value_count": lengths.astype(np.int32),
            "alpha": factors[errors[:, :-1].argmin(axis=1)],
            "fitted_error": errors[:, :-1].min(axis=1),
            "default_error": errors[:, -1],
        }
    )
