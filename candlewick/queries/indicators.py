"""Queries for technical indicators at standard and custom periods, and the signals derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.operators import episodes, indicators
from candlewick.operators.indicators import BollingerConfig
from candlewick.operators.smoothing import MacdConfig
from candlewick.queries import inputs
from candlewick.schemas import KEY_COLUMNS


def simple_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-, 50- and 200-bar SMAs of the close and the 20-bar SMA of volume."""
    bars_df = inputs.silver(spark, data_dir).select(*KEY_COLUMNS, "close", "volume")
    bars_df = indicators.with_sma(bars_df, {"sma_20": 20, "sma_50": 50, "sma_200": 200})
    return indicators.with_sma(bars_df, {"volume_sma_20": 20}, "volume").drop(
        "close", "volume"
    )


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-, 26- and 200-bar EMAs of the close."""
    periods = {"ema_12": 12, "ema_26": 26, "ema_200": 200}
    return indicators.with_ema(inputs.read_closes(spark, data_dir), periods).drop(
        "close"
    )


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar and 3-bar RSI."""
    return indicators.with_rsi(
        inputs.read_closes(spark, data_dir), {"rsi_14": 14, "rsi_3": 3}
    ).drop("close")


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram for the standard periods and a faster configuration."""
    return indicators.macd_by_setting(
        inputs.read_closes(spark, data_dir), [MacdConfig(), MacdConfig(3, 7, 3)]
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard Bollinger bands and a wider variant with a longer period."""
    return indicators.bollinger_bands_by_setting(
        inputs.read_closes(spark, data_dir), [BollingerConfig(), BollingerConfig(50, 3)]
    )


def weekly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly bars and compute the main indicators on the weekly closes."""
    weekly_df = indicators.resample_weekly(inputs.silver(spark, data_dir))
    gold_df = indicators.to_gold(weekly_df, indicators.WEEKLY)
    return gold_df.select(*weekly_df.columns, "sma_20", "ema_12", "rsi_14", "macd_line")


def indicator_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven standard indicators for each bar, without auditing or persisting them."""
    return inputs.read_gold_closes(spark, data_dir).select(
        *schemas.INDICATOR_FACTS.names
    )


def signal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule labels and composite signal for each bar, without auditing or persisting them."""
    return inputs.signals(spark, data_dir)


def rsi_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols are overbought or oversold on their latest bar, and for how long."""
    return episodes.current_rsi_states(inputs.signals(spark, data_dir))


def crossover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all MACD crossovers, golden crosses and death crosses."""
    return episodes.crossovers(inputs.signals(spark, data_dir))


def band_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive bars that closed outside the Bollinger bands."""
    return episodes.band_breaches(inputs.signals(spark, data_dir))


def signal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's consecutive bars with the same composite signal into streaks."""
    return episodes.composite_streaks(inputs.signals(spark, data_dir))


def vote_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each combination of the four rule labels."""
    return episodes.vote_pattern_counts(inputs.signals(spark, data_dir))
