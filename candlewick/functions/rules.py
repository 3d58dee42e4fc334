"""Trading signal rules. Each returns bullish, bearish or neutral; null or NaN inputs are neutral."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

BULLISH = "bullish"
BEARISH = "bearish"
NEUTRAL = "neutral"
STRONG_BUY = "strong_buy"
BUY = "buy"
SELL = "sell"
STRONG_SELL = "strong_sell"
LABELS = (BULLISH, BEARISH, NEUTRAL)
COMPOSITE_LABELS = (STRONG_BUY, BUY, NEUTRAL, SELL, STRONG_SELL)

# RSI thresholds for oversold and overbought conditions.
OVERSOLD, OVERBOUGHT = 30, 70
# Minimum absolute net votes for a strong buy or strong sell signal.
STRONG_VOTE_THRESHOLD = 3

# Differences this small, relative to the price, are floating-point noise and count as equality.
TOLERANCE = 1e-9


def threshold_label(
    indicator: Column, oversold: float = OVERSOLD, overbought: float = OVERBOUGHT
) -> Column:
    """Return bullish strictly below ``oversold`` and bearish strictly above ``overbought``."""
    value = _nan_to_null(indicator)
    return _signal_label(value < oversold - TOLERANCE, value > overbought + TOLERANCE)


def band_label(price: Column, lower: Column, upper: Column) -> Column:
    """Return bullish below the lower band and bearish above the upper band. Both bands must be present."""
    has_inputs = _nan_to_null(price + lower + upper).isNotNull()
    tolerance = F.abs(price) * TOLERANCE
    return _signal_label(
        has_inputs & (lower - price > tolerance),
        has_inputs & (price - upper > tolerance),
    )


def crossover_side(fast: Column, slow: Column, price: Column) -> Column:
    """Return 1 if ``fast`` is above ``slow``, -1 if below, and 0 if they are equal or an input is missing."""
    spread = _nan_to_null(fast - slow)
    return F.when(F.abs(spread) > F.abs(price) * TOLERANCE, F.signum(spread)).otherwise(
        0.0
    )


def crossover_label(current_side: Column, window: WindowSpec) -> Column:
    """Return bullish when ``crossover_side`` flips from below to above, and bearish for the reverse.

    The comparison is strict on both bars, so the sequence below, equal, above is not a crossover.
    """
    side_change = current_side - F.lag(current_side).over(window)
    return F.coalesce(
        F.try_element_at(
            F.expr(f"map(2D, '{BULLISH}', -2D, '{BEARISH}')"), side_change
        ),
        F.lit(NEUTRAL),
    )


def count_label(rule_columns: Sequence[str], label: str) -> Column:
    """Count how many of the rule columns equal ``label`` in each row."""
    return reduce(
        add, (F.expr(f"int(`{column}` = '{label}')") for column in rule_columns)
    )


def label_to_vote(label: Column) -> Column:
    """Map a label to a vote: 1 for bullish, -1 for bearish and 0 for neutral."""
    return F.when(label == BULLISH, 1).when(label == BEARISH, -1).otherwise(0)


def composite_label(net_votes: Column) -> Column:
    """Map net votes (bullish minus bearish) to a composite signal."""
    return (
        F.when(net_votes <= -STRONG_VOTE_THRESHOLD, STRONG_SELL)
        .when(net_votes < 0, SELL)
        .when(net_votes == 0, NEUTRAL)
        .when(net_votes < STRONG_VOTE_THRESHOLD, BUY)
        .otherwise(STRONG_BUY)
    )


def _signal_label(is_bullish: Column, is_bearish: Column) -> Column:
    return F.when(is_bullish, BULLISH).when(is_bearish, BEARISH).otherwise(NEUTRAL)


def _nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, which would make it look overbought."""
    return F.nanvl(value, F.lit(None))
