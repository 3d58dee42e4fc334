"""Signals layer: evaluate four trading rules on each bar and combine them into a composite signal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions import rules
from candlewick.functions.rules import OVERBOUGHT, OVERSOLD
from candlewick.operators.formulas import select_unique_columns
from candlewick.operators.series import DAILY, SeriesSpec


def with_rule_labels(
    gold_df: DataFrame,
    oversold: float = OVERSOLD,
    overbought: float = OVERBOUGHT,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add label columns for the RSI, MACD crossover, Bollinger and SMA crossover rules."""
    close = F.col("close")
    side_columns = {
        "_macd_side": rules.crossover_side(
            F.col("macd_line"), F.col("macd_signal"), close
        ),
        "_sma_side": rules.crossover_side(F.col("sma_20"), F.col("sma_50"), close),
    }
    label_columns = {
        "signal_rsi": rules.threshold_label(F.col("rsi_14"), oversold, overbought),
        "signal_macd": rules.crossover_label(F.col("_macd_side"), series.window),
        "signal_bb": rules.band_label(close, F.col("bb_lower"), F.col("bb_upper")),
        "signal_sma_cross": rules.crossover_label(F.col("_sma_side"), series.window),
    }
    return (
        gold_df.withColumns(side_columns).withColumns(label_columns).drop(*side_columns)
    )


def with_composite_signal(labeled_df: DataFrame) -> DataFrame:
    """Add the bullish and bearish vote counts, the composite signal and its strength (-1 to 1)."""
    counts_df = labeled_df.withColumns(
        {
            "bullish_count": rules.count_label(schemas.RULE_COLUMNS, rules.BULLISH),
            "bearish_count": rules.count_label(schemas.RULE_COLUMNS, rules.BEARISH),
        }
    )
    net_votes = F.expr("bullish_count - bearish_count")
    return counts_df.withColumns(
        {
            "composite_signal": rules.composite_label(net_votes),
            "signal_strength": net_votes / len(schemas.RULE_COLUMNS),
        }
    )


def to_signals(
    gold_df: DataFrame,
    oversold: float = OVERSOLD,
    overbought: float = OVERBOUGHT,
    series: SeriesSpec = DAILY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one Signals row per Gold row, passing through the columns in ``keep``.

    Adds no shuffle when applied to freshly computed Gold.
    """
    signals_df = with_composite_signal(
        with_rule_labels(gold_df, oversold, overbought, series)
    )
    signals_df = signals_df.withColumnRenamed("macd_signal", "macd_signal_line")
    return select_unique_columns(
        signals_df,
        series.keys,
        [series.time],
        schemas.RULE_INPUT_COLUMNS,
        schemas.RULE_COLUMNS,
        schemas.COMPOSITE_SIGNAL_COLUMNS,
        keep,
    )
