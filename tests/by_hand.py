"""Pure-Python reference implementations of the indicators."""

import statistics


def trailing_windows(values, period):
    return [
        [v for v in values[max(0, end - period) : end] if v is not None]
        for end in range(1, len(values) + 1)
    ]


def sma(values, period):
    return [
        statistics.fmean(window) if window else None
        for window in trailing_windows(values, period)
    ]


def rolling_stddev(values, period):
    return [
        statistics.stdev(window) if len(window) > 1 else None
        for window in trailing_windows(values, period)
    ]


def ema(values, period):
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + (value - averages[-1]) * 2 / (period + 1))
    return averages


def rsi(values, period):
    changes = [
        value - previous
        for previous, value in zip([values[0], *values], values, strict=False)
    ]
    return [
        (
            100 * sum(change for change in window if change > 0) / sum(map(abs, window))
            if any(window)
            else None
        )
        for window in trailing_windows(changes, period)
    ]


def macd(values, fast, slow, signal):
    macd_line = [
        a - b for a, b in zip(ema(values, fast), ema(values, slow), strict=True)
    ]
    signal_line = ema(macd_line, signal)
    return (
        macd_line,
        signal_line,
        [a - b for a, b in zip(macd_line, signal_line, strict=True)],
    )
