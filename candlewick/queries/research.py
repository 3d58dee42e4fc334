"""Backtests, parameter sweeps and fitted models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.functions.dates import LOOKBACK_DAYS
from candlewick.operators import market
from candlewick.operators.indicators import to_gold
from candlewick.queries import inputs
from candlewick.queries.inputs import TODAY
from candlewick.research import (
    anomalies,
    clusters,
    correlation,
    direction,
    jumps,
    portfolio,
    splits,
    sweeps,
    trades,
    volatility,
    votes,
)
from candlewick.sources.inputs import read_input
from candlewick.sources.responses import parse_range_bars


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns for each rule label and composite signal.

    Comparing a label with neutral shows whether its rule has any predictive value.
    """
    return market.forward_returns(inputs.signals(spark, data_dir))


def signal_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades that enter on a buy signal and exit on the next sell signal."""
    return trades.trades_on_signals(inputs.signals(spark, data_dir))


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades that enter on a buy signal and exit on a 10% trailing stop."""
    return trades.trades_with_trailing_stop(inputs.signals(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily equity curve of a portfolio of up to 20 positions that trades all symbols' signals.

    Unlike the single-symbol backtests, it must skip buy signals when it is fully invested.
    Prices and signals are split-adjusted.
    """
    return portfolio.compute_equity_curve(
        splits.compute_adjusted_signals(inputs.read_closes(spark, data_dir))
    )


def portfolio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every position opened in the portfolio backtest, with its size and, if closed, its exit."""
    return portfolio.positions(
        splits.compute_adjusted_signals(inputs.read_closes(spark, data_dir))
    )


def sma_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the SMA crossover strategy on each symbol with nine period pairs."""
    return sweeps.sweep_periods(inputs.read_closes(spark, data_dir))


def sma_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each symbol's best period pair to date against the default pair on the following year.

    Selecting on earlier years only shows how much of the sweep's best return is due to look-ahead bias.
    """
    return sweeps.walk_forward(inputs.read_closes(spark, data_dir))


def rsi_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the RSI rule's signal frequency and five-bar hit rate across a range of thresholds."""
    return sweeps.sweep_rsi_thresholds(inputs.read_gold_closes(spark, data_dir))


def detected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected stock splits for manual review before prices are adjusted."""
    splits_df = _bars_with_splits(spark, data_dir).filter("split_ratio IS NOT NULL")
    return splits_df.select(
        *schemas.KEY_COLUMNS, "close", "split_ratio", "split_evidence"
    )


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust all bars for detected stock splits and compute indicators from the adjusted closes.

    Without adjustment, a split looks like a price crash to the indicators and triggers false signals.
    """
    return to_gold(splits.adjust_for_splits(_bars_with_splits(spark, data_dir)))


def correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with a return correlation of at least 0.8 over the last three months.

    Trading the signals of both symbols in a pair duplicates the same exposure.
    """
    return correlation.find_correlated_pairs(
        inputs.read_closes(spark, data_dir),
        TODAY - timedelta(LOOKBACK_DAYS["3M"]),
        TODAY,
    )


def price_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price jumps that are outliers for their symbol.

    A close that is off by a factor of ten passes the range check, but is an outlier among the symbol's returns.
    """
    return jumps.outlying_returns(inputs.read_closes(spark, data_dir))


def ema_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the EMA smoothing factor that best forecasts each symbol's next-bar volatility."""
    return volatility.fit_smoothing(inputs.read_closes(spark, data_dir))


def learned_vote_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each rule's vote from historical data.

    The composite signal weights the four votes equally; the fitted weights test that assumption.
    """
    return votes.fit_vote_weights(inputs.signals(spark, data_dir))


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each bar's next close is higher, using a model trained on prior years.

    The current year is held out. Training and holdout log loss are reported alongside an RSI-only baseline.
    """
    return direction.forecast_direction(
        inputs.read_gold_closes(spark, data_dir), TODAY.replace(month=1, day=1)
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by their price and signal features."""
    return clusters.cluster_symbols(
        clusters.compute_symbol_features(inputs.signals(spark, data_dir))
    )


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each incoming bar, using a model fitted on historical bars.

    Later loads never update a stored bar, so bad bars need to be caught before ingestion.
    """
    return anomalies.score_incoming(
        inputs.gold(spark, data_dir), read_input(spark, data_dir, "incoming_bars")
    )


def _bars_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    silver_df = inputs.silver(spark, data_dir).select(
        *schemas.KEY_COLUMNS, *schemas.BAR_NUMERIC_COLUMNS
    )
    return splits.with_splits(
        silver_df, parse_range_bars(read_input(spark, data_dir, "range_responses"))
    )
