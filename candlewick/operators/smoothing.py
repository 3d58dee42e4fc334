"""Exponential moving averages (EMA) and MACD as native window functions, without a Python worker.

Each EMA is tracked as its distance from the value (value minus EMA). With ``decay = (period - 1) / (period + 1)``,

    distance[t] = decay * (distance[t-1] + change[t])

All changes in a constant series are zero, so its EMA is exactly that constant.

Any recurrence ``y[t] = decay * y[t-1] + impulse[t]`` can be rewritten as a cumulative sum. With weights
``w[i] = decay^(end - i)``, it becomes ``y[t] = sum(impulse[i] * w[i]) / w[t]``. The weights would underflow on
a long series, so the sum restarts for each block of rows and the totals of earlier blocks are carried forward.

Staying in the JVM lets Spark prune unused averages, spill a long series to disk, and reuse one
shuffle for all downstream windows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from candlewick.operators.formulas import (
    Formulas,
    Indicator,
    validate_periods,
    double_literal,
)
from candlewick.operators.series import SeriesSpec, quoted

# Lower bound on the weight of a block's first row. Leaves half of a double's exponent range for the values.
_MIN_WEIGHT = 1e-150


class MacdConfig(NamedTuple):
    """Periods of the fast EMA, the slow EMA and the signal line (the EMA of their difference)."""

    fast: int = 12
    slow: int = 26
    signal: int = 9


class MacdColumns(NamedTuple):
    """Output column names for the two underlying EMAs and the three MACD results."""

    fast: str = "ema_fast"
    slow: str = "ema_slow"
    line: str = "macd_line"
    signal: str = "macd_signal"
    histogram: str = "macd_histogram"


class _Recurrence(NamedTuple):
    """Linear recurrence with ``y[0] = start`` and ``y[t] = decay * y[t-1] + impulse[t]``.

    ``start`` and ``impulse`` are SQL expressions.
    """

    decay: float
    impulse: str
    start: str = "0D"


def exponential_moving_averages(
    periods: Mapping[str, int], series: SeriesSpec
) -> Indicator:
    """Build EMAs from a mapping of output column name to period. Null inputs are forward-filled."""
    validate_periods(periods.values())
    recurrences = {
        f"_behind_{period}": _ema_distance_recurrence(period)
        for period in periods.values()
    }
    return _solve_recurrences(
        recurrences,
        {name: f"_latest - _behind_{period}" for name, period in periods.items()},
        series,
    )


def macd(
    config: MacdConfig, columns: MacdColumns, series: SeriesSpec, resume: bool = False
) -> Indicator:
    """Build the fast and slow EMAs, the MACD line (their difference), the signal line (its EMA) and the histogram.

    The MACD line equals the slow distance minus the fast distance, so the signal line is a difference of
    averaged distances. It needs no extra window, because the EMA of a distance is a multiple of that distance
    plus a remainder that depends directly on the changes. With ``g`` as the signal line's decay:

        average[t]   = coeff * distance[t] + remainder[t]
        remainder[t] = g * remainder[t-1] - g * coeff * change[t]

    With ``resume``, the input must already contain the output columns. A series whose first row has values
    in them uses those as its initial state instead of starting from scratch.
    """
    validate_periods(config)

    def combine_distances(
        fast_sql: str, slow_sql: str, position_sql: str = "_position"
    ) -> str:
        fast_coeff, slow_coeff = (
            _signal_coefficient_sql(period, config.signal, position_sql)
            for period in (config.fast, config.slow)
        )
        return f"({slow_coeff} * {slow_sql} - {fast_coeff} * {fast_sql})"

    signal_decay = _decay_factor(config.signal)
    fast = _ema_distance_recurrence(config.fast)
    slow = _ema_distance_recurrence(config.slow)
    remainder = _Recurrence(
        signal_decay,
        f"{double_literal(-signal_decay)} * {combine_distances('_change', '_change', '(_position - 1)')}",
    )
    if resume:
        fast = fast._replace(start=f"(_latest - {quoted(columns.fast)})")
        slow = slow._replace(start=f"(_latest - {quoted(columns.slow)})")
        remainder = remainder._replace(
            start=f"{quoted(columns.signal)} - {combine_distances(fast.start, slow.start)}"
        )

    recurrences = {
        f"_{columns.fast}_behind": fast,
        f"_{columns.slow}_behind": slow,
        f"_{columns.signal}_rest": remainder,
    }
    fast_distance_col, slow_distance_col, remainder_col = recurrences
    line_sql = f"((_latest - {fast_distance_col}) - (_latest - {slow_distance_col}))"
    signal_sql = (
        f"({combine_distances(fast_distance_col, slow_distance_col)} + {remainder_col})"
    )
    results = {
        columns.fast: f"_latest - {fast_distance_col}",
        columns.slow: f"_latest - {slow_distance_col}",
        columns.line: line_sql,
        columns.signal: signal_sql,
        columns.histogram: f"{line_sql} - {signal_sql}",
    }
    return _solve_recurrences(recurrences, results, series)


def _decay_factor(period: int) -> float:
    return (period - 1) / (period + 1)


def _ema_distance_recurrence(period: int) -> _Recurrence:
    return _Recurrence(
        _decay_factor(period), f"{double_literal(_decay_factor(period))} * _change"
    )


def _signal_coefficient_sql(period: int, signal_period: int, position_sql: str) -> str:
    """Return SQL for the coefficient of a distance in its own EMA. For equal periods it grows with the row position."""
    ema_decay = _decay_factor(period)
    signal_decay = _decay_factor(signal_period)
    return (
        f"({double_literal(1 - signal_decay)} * {position_sql})"
        if ema_decay == signal_decay
        else double_literal((1 - signal_decay) * ema_decay / (ema_decay - signal_decay))
    )


def _solve_recurrences(
    recurrences: Mapping[str, _Recurrence], results: Formulas, series: SeriesSpec
) -> Indicator:
    """Solve each recurrence into a column named after its key, sizing blocks so the fastest decay cannot underflow."""
    min_decay = min(
        (recurrence.decay for recurrence in recurrences.values() if recurrence.decay),
        default=0.5,
    )
    block_size = int(math.log(_MIN_WEIGHT, min_decay))
    block_window = SeriesSpec((*series.keys, "_block"), series.time).over(
        "ROWS UNBOUNDED PRECEDING"
    )
    preceding_window = series.over("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    weights = {"_block": f"_position DIV {block_size}"}
    block_sums = {}
    block_totals = {}
    solutions = {}
    for name, (decay, step_impulse, start) in recurrences.items():
        impulse = f"if(_position = 0, coalesce({start}, 0D), {step_impulse})"
        if not decay:
            solutions[name] = impulse
            continue
        weights[f"{name}_weight"] = (
            f"pow({double_literal(decay)}, {block_size - 1} - _position % {block_size})"
        )
        block_sums[f"{name}_sum"] = f"sum({impulse} * {name}_weight) {block_window}"
        block_totals[f"{name}_totals"] = (
            f"collect_list(if(_position % {block_size} = {block_size - 1}, {name}_sum, NULL)) {preceding_window}"
        )
        carry_sql = f"aggregate({name}_totals, 0D, (carry, total) -> (carry + total) * {double_literal(decay**block_size)})"
        solutions[name] = (
            f"({name}_sum + if(_position < {block_size}, 0D, {carry_sql})) / {name}_weight"
        )
    return Indicator(
        steps_between=[weights, block_sums],
        second_windows=block_totals,
        steps_after=[solutions],
        results=results,
    )
