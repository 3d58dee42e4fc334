"""Rolling means, standard deviations and RSI over trailing window frames.

Spark re-aggregates a sliding frame for every row, so a 200-row mean costs 200 operations per row.
This module splits the frame into short tiles instead. Each tile is aggregated once, at the row where
it ends, and later rows read that partial aggregate with ``lag``. A 30-row sum, for example, is

    tile = sum(value) OVER (ROWS 9 PRECEDING)
    tile + lag(tile, 10) + lag(tile, 20)

Unlike subtracting cumulative sums, this keeps values outside the frame from affecting the result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping
from typing import NamedTuple

from candlewick.operators.formulas import Indicator, validate_periods, double_literal
from candlewick.operators.series import SeriesSpec

_TILE_STATISTICS = {
    "sum": "coalesce(sum(_value) {frame}, 0D)",
    "count": "count(_value) {frame}",
    "variance": "coalesce(var_pop(_value) {frame}, 0D)",
}


class _Tile(NamedTuple):
    """A range of ``size`` consecutive rows ending ``offset`` rows before the current row."""

    size: int
    offset: int

    def column(self, statistic: str) -> str:
        return f"_{statistic}_{self.size}_{self.offset}"


def rolling_moments(
    means: Mapping[str, int], deviations: Mapping[str, int], series: SeriesSpec
) -> Indicator:
    """Build rolling means and sample standard deviations from mappings of output column name to period.

    Frames include the current row and are partial at the start of a series. Nulls occupy a row in the frame
    but are excluded from the statistics. A constant frame has exactly that value as its mean and a standard
    deviation of exactly 0.
    """
    validate_periods([*means.values(), *deviations.values()])
    tiles = _tiles_by_period({*means.values(), *deviations.values()})

    tile_aggregates, lagged_aggregates = {}, {}
    for period in tiles:
        for statistic in (
            _TILE_STATISTICS if period in deviations.values() else ("sum", "count")
        ):
            for tile in tiles[period]:
                current_tile_col = _Tile(tile.size, 0).column(statistic)
                frame = series.over(f"ROWS {tile.size - 1} PRECEDING")
                tile_aggregates[current_tile_col] = _TILE_STATISTICS[statistic].format(
                    frame=frame
                )
                if tile.offset:
                    lagged_aggregates[tile.column(statistic)] = (
                        f"lag({current_tile_col}, {tile.offset}, 0) {series.over()}"
                    )

    frame_aggregates = {}
    for period in tiles:
        total, count = (
            " + ".join(tile.column(statistic) for tile in tiles[period])
            for statistic in ("sum", "count")
        )
        frame_aggregates |= {
            f"_count_{period}": count,
            f"_mean_{period}": f"coalesce(try_divide({total}, {count}), 0D)",
        }
    stddevs = {
        f"_deviation_{period}": _stddev_sql(period, tiles[period])
        for period in deviations.values()
    }

    results = {
        name: _snap_to_flat_result(f"_mean_{n}", "_latest", n, min_values=1)
        for name, n in means.items()
    }
    results |= {
        name: _snap_to_flat_result(f"_deviation_{n}", "0D", n, min_values=2)
        for name, n in deviations.items()
    }
    return Indicator(
        first_windows=tile_aggregates,
        second_windows=lagged_aggregates,
        steps_after=[frame_aggregates, stddevs],
        results=results,
    )


def relative_strength(periods: Mapping[str, int], series: SeriesSpec) -> Indicator:
    """Build the RSI: gains as a percentage of the total absolute change in the frame, or null if nothing changed."""
    validate_periods(periods.values())
    gain_ratios = {}
    for period in periods.values():
        frame = series.over(f"ROWS {period - 1} PRECEDING")
        gain_ratios[f"_upward_{period}"] = (
            f"try_divide(sum(greatest(_change, 0D)) {frame}, sum(abs(_change)) {frame})"
        )
    # Divide before scaling so floating-point rounding cannot push the result above 100.
    return Indicator(
        second_windows=gain_ratios,
        results={name: f"100 * _upward_{n}" for name, n in periods.items()},
    )


def _tiles_by_period(periods: set[int]) -> dict[int, list[_Tile]]:
    """Split each period into tiles.

    A tile size near the square root of the period is cheapest, and rounding it to a multiple of ten lets
    the common periods share tiles.
    """
    tile_size = 10 * max(1, round(math.sqrt(max(periods)) / 10))
    return {
        n: [
            _Tile(min(tile_size, n - offset), offset)
            for offset in range(0, n, tile_size)
        ]
        for n in sorted(periods)
    }


def _stddev_sql(period: int, tiles: list[_Tile]) -> str:
    """Return SQL for the sample standard deviation.

    Combines the within-tile and between-tile sums of squares (Chan, Golub and LeVeque, 1979).
    """

    def sum_of_squares_sql(tile: _Tile) -> str:
        total, count, variance = map(tile.column, _TILE_STATISTICS)
        between_tiles = (
            f"try_divide(pow({total} - {count} * _mean_{period}, 2), {count})"
        )
        return f"{count} * {variance} + coalesce({between_tiles}, 0D)"

    return f"sqrt(try_divide({' + '.join(map(sum_of_squares_sql, tiles))}, _count_{period} - 1))"


def _snap_to_flat_result(
    result: str, flat_result: str, period: int, min_values: int
) -> str:
    """Return SQL that snaps ``result`` to ``flat_result`` when they differ only by summation error.

    ``flat_result`` is the exact result for a constant frame. Frames with fewer than ``min_values`` values yield null.
    """
    tolerance = double_literal(period * sys.float_info.epsilon)
    return f"""CASE WHEN _count_{period} < {min_values} THEN NULL
                    WHEN abs({result} - {flat_result}) < {tolerance} * abs(_latest) THEN {flat_result}
                    ELSE {result} END"""
