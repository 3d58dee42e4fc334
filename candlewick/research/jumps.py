"""Per-symbol detection of outlier price jumps using iterative sigma clipping."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numbers import log_ratio
from candlewick.operators.series import DAILY
from candlewick.research.scans import scan_series
from candlewick.schemas import KEY_COLUMNS
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Below this standard deviation, returns are constant apart from floating-point noise.
MIN_STDDEV = 1e-9


def compute_log_returns(closes: DataFrame) -> DataFrame:
    """Return the symbol, date and ``log_return`` of each bar that has a previous bar."""
    log_return = log_ratio(F.lag("close").over(DAILY.window), "close")
    return closes.select(*KEY_COLUMNS, log_return.alias("log_return")).filter(
        "log_return IS NOT NULL"
    )


def outlying_returns(closes: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Find returns more than ``deviations`` standard deviations from their symbol's mean.

    ``flagged_round`` is the iteration that flagged the return. Flagged returns are excluded from later
    iterations, so a large outlier cannot mask a smaller one. All iterations run in a single stage, and
    each processes only the symbols that have not yet converged.
    """
    schema = "symbol string, date date, log_return double, flagged_round int"
    return scan_series(
        compute_log_returns(closes), partial(_sigma_clip, deviations=deviations), schema
    )


def _sigma_clip(returns: pa.Table, bounds: np.ndarray, deviations: float) -> pa.Table:
    values = returns["log_return"].to_numpy()
    series_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    flagged_round = np.zeros(len(values), np.int32)
    active_rows, iteration = np.arange(len(values)), 0
    with np.errstate(invalid="ignore", divide="ignore"):
        while len(active_rows):
            iteration += 1
            active_ids, active_values = series_ids[active_rows], values[active_rows]
            counts = np.bincount(active_ids)
            abs_deviation = np.abs(
                active_values
                - (np.bincount(active_ids, active_values) / counts)[active_ids]
            )
            stddev = np.sqrt(
                np.bincount(active_ids, abs_deviation**2) / (counts - 1)
            )[active_ids]
            is_outlier = (stddev >= MIN_STDDEV) & (abs_deviation > deviations * stddev)
            flagged_round[active_rows[is_outlier]] = iteration
            active_rows = active_rows[
                ~is_outlier & (np.bincount(active_ids, is_outlier) > 0)[active_ids]
            ]
    return returns.append_column("flagged_round", pa.array(flagged_round)).filter(
        flagged_round > 0
    )
