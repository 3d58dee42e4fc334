"""Long-only, per-symbol backtests of the composite signal, without transaction costs."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numbers import percent_change
from candlewick.functions.rules import (
    BUY,
    NEUTRAL,
    SELL,
    STRONG_BUY,
    STRONG_SELL,
    TOLERANCE,
)
from candlewick.operators.series import DAILY
from candlewick.research.scans import scan_series
from candlewick.schemas import KEY_COLUMNS
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_BARS_PER_STEP = 32
_TRADE_SCHEMA = "symbol string, entry_date date, entry_close double, exit_date date, exit_close double, bars_held int"


def is_buy_signal() -> Column:
    """Return whether the composite signal is a buy or strong buy."""
    return F.col("composite_signal").isin(BUY, STRONG_BUY)


def is_sell_signal() -> Column:
    """Return whether the composite signal is a sell or strong sell."""
    return F.col("composite_signal").isin(SELL, STRONG_SELL)


def trades_on_signals(signals: DataFrame) -> DataFrame:
    """Enter at the close of a buy signal and exit at the close of the next sell signal. Open trades have a null exit.

    Only the first of consecutive signals in the same direction triggers a trade, so entries and exits are
    exactly the bars where the direction changes, and no position state has to be tracked.
    """
    window = DAILY.window
    direction_changes = (
        signals.withColumns(
            {"bar_no": F.row_number().over(window), "buys": is_buy_signal()}
        )
        .filter(F.col("composite_signal") != NEUTRAL)
        .withColumn("was_holding", F.lag("buys", 1, False).over(window))
        .filter("buys != was_holding")
    )
    trades = direction_changes.select(
        "symbol",
        F.col("date").alias("entry_date"),
        F.col("close").alias("entry_close"),
        F.lead("date").over(window).alias("exit_date"),
        F.lead("close").over(window).alias("exit_close"),
        (F.lead("bar_no").over(window) - F.col("bar_no")).alias("bars_held"),
        "buys",
    )
    return (
        trades.filter("buys")
        .drop("buys")
        .withColumn("return_pct", percent_change("entry_close", "exit_close"))
    )


def trades_with_trailing_stop(signals: DataFrame, stop_share: float = 0.9) -> DataFrame:
    """Enter on a buy signal and exit at the first close below ``stop_share`` times the trade's peak close.

    Whether a signal opens a trade depends on when the previous trade ended, so each series is scanned sequentially.
    """
    bars = signals.select(*KEY_COLUMNS, "close", is_buy_signal().alias("buys"))
    trades = scan_series(
        bars,
        partial(_simulate_trades_with_stop, stop_share=stop_share),
        f"{_TRADE_SCHEMA}, peak_close double",
    )
    return_pct = percent_change("entry_close", "exit_close").alias("return_pct")
    return trades.select(*trades.drop("peak_close").columns, return_pct, "peak_close")


def _simulate_trades_with_stop(
    bars: pa.Table, bounds: np.ndarray, stop_share: float
) -> pa.Table:
    """Simulate trades vectorized across series, advancing each by ``_BARS_PER_STEP`` bars or to its exit per iteration."""
    closes = bars["close"].to_numpy()
    buy_indices = np.append(np.flatnonzero(bars["buys"].to_numpy()), len(bars))
    entry_idx, end_idx = (
        buy_indices[np.searchsorted(buy_indices, bounds[:-1])],
        bounds[1:],
    )
    cursor, peak, trades = entry_idx, closes.take(entry_idx, mode="clip"), []
    while not trades or len(entry_idx):
        entry_idx, cursor, peak, end_idx = (
            values[entry_idx < end_idx] for values in (entry_idx, cursor, peak, end_idx)
        )
        next_indices = cursor[:, None] + np.arange(1, _BARS_PER_STEP + 1)
        prices = np.where(
            next_indices < end_idx[:, None],
            closes.take(next_indices, mode="clip"),
            np.nan,
        )
        running_peaks = np.fmax(np.fmax.accumulate(prices, axis=1), peak[:, None])
        with np.errstate(invalid="ignore"):
            below_stop = stop_share * running_peaks - prices > TOLERANCE
        is_stopped = below_stop.any(axis=1)
        offset = np.where(is_stopped, below_stop.argmax(axis=1), _BARS_PER_STEP - 1)
        cursor, peak = (
            cursor + offset + 1,
            running_peaks[np.arange(len(offset)), offset],
        )
        is_done = is_stopped | (cursor >= end_idx - 1)
        trades.append(
            (entry_idx[is_done], cursor[is_done], peak[is_done], ~is_stopped[is_done])
        )
        entry_idx = np.where(
            is_done,
            buy_indices.take(np.searchsorted(buy_indices, cursor + 1), mode="clip"),
            entry_idx,
        )
        cursor, peak = np.where(is_done, entry_idx, cursor), np.where(
            is_done, closes.take(entry_idx, mode="clip"), peak
        )
    entries, exits, peaks, is_open = map(np.concatenate, zip(*trades, strict=True))
    entry_bars = bars.take(entries)
    exit_bars = bars.take(pa.array(exits, mask=is_open))
    return pa.table(
        {
            "symbol": entry_bars["symbol"],
            "entry_date": entry_bars["date"],
            "entry_close": entry_bars["close"],
            "exit_date": exit_bars["date"],
            "exit_close": exit_bars["close"],
            "bars_held": pa.array(exits - entries, pa.int32(), mask=is_open),
            "peak_close": peaks,
        }
    )
