"""Technical indicators and the Gold layer transform that computes the standard set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import smoothing, trailing
from candlewick.operators.formulas import (
    validate_periods,
    double_literal,
    select_unique_columns,
    with_formulas,
    with_indicators,
)
from candlewick.operators.series import DAILY, SeriesSpec, repartition_by_series
from candlewick.operators.smoothing import MacdColumns, MacdConfig

GOLD_SMA_PERIODS = {"sma_20": 20, "sma_50": 50}
GOLD_MACD = MacdColumns(fast="ema_12", slow="ema_26")
# The longest rolling window of any Gold indicator, in bars, including the current bar.
MAX_WINDOW_ROWS = max(GOLD_SMA_PERIODS.values())
# Persisted state columns from which the EMAs can resume.
GOLD_STATE_COLUMNS = [GOLD_MACD.fast, GOLD_MACD.slow, GOLD_MACD.signal]

WEEKLY = SeriesSpec(time="week_start")

# EMAs share window operators if their periods are within this ratio of each other.
_SHARED_PERIOD_RATIO = 20


class BollingerConfig(NamedTuple):
    """The period of Bollinger bands, and their distance from the mean in standard deviations."""

    period: int = 20
    width: float = 2


def with_sma(
    rows: DataFrame,
    periods: Mapping[str, int],
    column: str = "close",
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add a simple moving average of ``column`` per name and period in ``periods``. Early rows use partial windows."""
    return with_indicators(
        rows, column, series, trailing.rolling_moments(periods, {}, series)
    )


def with_ema(
    rows: DataFrame,
    periods: Mapping[str, int],
    column: str = "close",
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add an exponential moving average of ``column`` per name and period in ``periods``.

    Each average is seeded with the first value and uses a smoothing factor of ``2 / (period + 1)``.
    """
    validate_periods(periods.values())
    max_shared_period = min(periods.values()) * _SHARED_PERIOD_RATIO
    shared_periods = {
        name: period for name, period in periods.items() if period <= max_shared_period
    }
    longer_periods = {
        name: period for name, period in periods.items() if period > max_shared_period
    }
    smoothed = with_indicators(
        rows,
        column,
        series,
        smoothing.exponential_moving_averages(shared_periods, series),
    )
    return (
        with_ema(smoothed, longer_periods, column, series)
        if longer_periods
        else smoothed
    )


def with_rsi(
    rows: DataFrame,
    periods: Mapping[str, int],
    column: str = "close",
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add relative strength indices from simple sums of gains and losses, without Wilder's smoothing."""
    return with_indicators(
        rows, column, series, trailing.relative_strength(periods, series)
    )


def with_macd(
    rows: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    column: str = "close",
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add ``ema_fast``, ``ema_slow``, ``macd_line``, ``macd_signal`` and ``macd_histogram``."""
    macd = smoothing.macd(MacdConfig(fast, slow, signal), MacdColumns(), series)
    return with_indicators(rows, column, series, macd)


def with_bollinger_bands(
    rows: DataFrame,
    period: int = 20,
    width: float = 2,
    column: str = "close",
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add Bollinger bands: the rolling mean, plus and minus ``width`` sample standard deviations."""
    stats = with_indicators(
        rows,
        column,
        series,
        trailing.rolling_moments({"_centre": period}, {"_sigma": period}, series),
    )
    return with_formulas(
        stats, _bollinger_expressions("_centre", "_sigma", width)
    ).drop("_centre", "_sigma")


def bollinger_bands_by_setting(
    rows: DataFrame,
    settings: Sequence[BollingerConfig],
    column: str = "close",
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Return one row of Bollinger bands per input row and ``setting`` (e.g. 20/2), using a single shuffle."""
    mean_periods = {f"_centre_{period}": period for period, _ in settings}
    stddev_periods = {f"_sigma_{period}": period for period, _ in settings}
    stats = with_indicators(
        rows,
        column,
        series,
        trailing.rolling_moments(mean_periods, stddev_periods, series),
    )
    exprs_by_setting = {
        f"{n}/{width:g}": _bollinger_expressions(f"_centre_{n}", f"_sigma_{n}", width)
        for n, width in settings
    }
    return _unpivot_settings(stats, exprs_by_setting, series)


def macd_by_setting(
    rows: DataFrame,
    settings: Sequence[MacdConfig],
    column: str = "close",
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Return one row of MACD results per input row and ``setting`` (e.g. 12/26/9), using a single shuffle."""
    indicators, exprs_by_setting = [], {}
    for index, setting in enumerate(settings):
        names = MacdColumns(*(f"_{field}_{index}" for field in MacdColumns._fields))
        indicators.append(smoothing.macd(setting, names, series))
        results = {
            "macd_line": names.line,
            "macd_signal": names.signal,
            "macd_histogram": names.histogram,
        }
        exprs_by_setting["/".join(map(str, setting))] = results
    return _unpivot_settings(
        with_indicators(rows, column, series, *indicators), exprs_by_setting, series
    )


def to_gold(
    bars: DataFrame, series: SeriesSpec = DAILY, resume: bool = False
) -> DataFrame:
    """Add the eleven standard indicators to cleaned bars, using a single shuffle and no Python UDFs.

    With ``resume``, the EMAs continue from the state stored in the first row of each series.
    """
    bollinger_config = BollingerConfig()
    indicators_df = with_indicators(
        bars,
        "close",
        series,
        trailing.relative_strength({"rsi_14": 14}, series),
        trailing.rolling_moments(
            GOLD_SMA_PERIODS, {"_sigma": bollinger_config.period}, series
        ),
        smoothing.macd(MacdConfig(), GOLD_MACD, series, resume),
    )
    return select_unique_columns(
        with_formulas(
            indicators_df,
            _bollinger_expressions("sma_20", "_sigma", bollinger_config.width),
        ),
        bars.columns,
        schemas.INDICATOR_COLUMNS,
    )


def resample_weekly(silver: DataFrame) -> DataFrame:
    """Aggregate daily bars into Monday-to-Sunday weeks. Weeks with no bars are omitted.

    The result is partitioned by symbol, so indicators on the weekly series need no further shuffle.
    """
    return (
        repartition_by_series(silver)
        .groupBy("symbol", F.date_sub("date", F.weekday("date")).alias("week_start"))
        .agg(
            F.count("*").cast("int").alias("bar_count"),
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.try_sum("volume").alias("volume"),
        )
    )


def _bollinger_expressions(mean: str, stddev: str, width: float) -> dict[str, str]:
    if width < 0:
        raise ValueError("the width of a band cannot be negative")
    band_offset = f"{double_literal(width)} * {stddev}"
    return {
        "bb_upper": f"{mean} + {band_offset}",
        "bb_middle": mean,
        "bb_lower": f"{mean} - {band_offset}",
    }


def _unpivot_settings(
    rows: DataFrame,
    exprs_by_setting: Mapping[str, Mapping[str, str]],
    series: SeriesSpec,
) -> DataFrame:
    setting_structs = [
        F.struct(
            F.lit(setting).alias("setting"),
            *(F.expr(f"{sql} AS {name}") for name, sql in exprs.items()),
        )
        for setting, exprs in exprs_by_setting.items()
    ]
    return rows.select(*series.keys, series.time, F.inline(F.array(*setting_structs)))
