"""Detect stock splits missed by the insert-only history and back-adjust the history for them.

After a split the service restates all earlier prices, but Bronze keeps the original ones, so the stored
series has a discontinuity that every indicator interprets as a crash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import finite_or_null, log_ratio
from candlewick.operators.cleaning import with_parsed_dates
from candlewick.operators.feed_reports import latest_offers
from candlewick.operators.indicators import to_gold
from candlewick.operators.series import DAILY, repartition_by_series
from candlewick.operators.signals import to_signals
from candlewick.schemas import KEY_COLUMNS

# New shares per old share; a reverse split uses the reciprocal.
WHOLE_RATIOS = (2, 3, 4, 5, 6, 7, 10, 15, 20)
# Real price moves of this size are too common to infer these splits from prices alone.
SMALL_RATIOS = (5 / 4, 4 / 3, 3 / 2)

# Maximum log distance from a split ratio, for price steps (which include that day's market move) and for restatements.
PRICE_TOLERANCE, RESTATED_TOLERANCE = 0.07, 0.005
# Number of bars on each side of a step that must hold a stable level, which rules out bad ticks.
STEADY_BARS = 3


def with_splits(silver: DataFrame, range_bars: DataFrame | None = None) -> DataFrame:
    """Add ``split_ratio`` and ``split_evidence`` to the first bar after each split; elsewhere they are null.

    The evidence is ``restated`` if the service now reports the bar before the step rescaled by a split
    ratio relative to the bar after it. It is ``price_step`` if the stored closes shift by an integer ratio
    from one stable level to another, which also detects splits that no later backfill has covered.
    """
    if range_bars is None:
        bars = silver.withColumn("offered_close", F.lit(None).cast("double"))
    else:
        bars = silver.join(
            with_parsed_dates(latest_offers(range_bars)).select(
                *KEY_COLUMNS, "offered_close"
            ),
            KEY_COLUMNS,
            "left",
        )
    bars = repartition_by_series(bars).withColumns(
        {
            "_price": finite_or_null(F.ln("close")),
            "_restatement": finite_or_null(log_ratio("offered_close", "close")),
        }
    )
    bars = bars.withColumns(
        {name: _surrounding_levels(name) for name in ("_price", "_restatement")}
    )
    bars = bars.withColumns(
        {name: _sustained_drop(name) for name in ("_price", "_restatement")}
    )
    bars = bars.withColumns(
        {
            "_restated": _match_split_ratio(
                "_restatement", SMALL_RATIOS + WHOLE_RATIOS, RESTATED_TOLERANCE
            ),
            "_stepped": _match_split_ratio("_price", WHOLE_RATIOS, PRICE_TOLERANCE),
        }
    )
    return bars.selectExpr(
        *silver.columns,
        "coalesce(_restated, _stepped) AS split_ratio",
        "CASE WHEN _restated > 0 THEN 'restated' WHEN _stepped > 0 THEN 'price_step' END AS split_evidence",
    )


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Back-adjust prices and volumes from ``with_splits`` to the current share basis. ``adjustment`` is the factor used."""
    later_bars_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment = F.coalesce(
        F.product("split_ratio").over(later_bars_window), F.lit(1.0)
    )
    bars = bars.withColumns({"stored_close": F.col("close"), "adjustment": adjustment})
    adjusted_prices = {
        name: F.expr(f"{name} / adjustment")
        for name in ("open", "high", "low", "close", "vwap")
    }
    adjusted_volume = F.expr(
        "if(adjustment = 1, volume, try_cast(rint(volume * adjustment) AS bigint))"
    )
    adjusted_columns = adjusted_prices | {"volume": adjusted_volume}
    return bars.withColumns(
        {
            name: adjusted_columns[name]
            for name in bars.columns
            if name in adjusted_columns
        }
    )


def compute_adjusted_signals(silver: DataFrame) -> DataFrame:
    """Compute signals from split-adjusted closes, detecting splits from price steps alone."""
    return to_signals(
        to_gold(
            adjust_for_splits(with_splits(silver.select(*KEY_COLUMNS, "close"))).select(
                *KEY_COLUMNS, "close"
            )
        )
    )


def _surrounding_levels(level_col: str) -> Column:
    """Return an array of ``level_col`` for the ``STEADY_BARS`` preceding bars and as many starting at the current bar."""
    return F.array(
        *(
            F.lead(level_col, offset).over(DAILY.window)
            for offset in range(-STEADY_BARS, STEADY_BARS)
        )
    )


def _sustained_drop(levels_col: str) -> Column:
    """Return the drop at the midpoint of a ``_surrounding_levels`` array, or null unless both sides are stable."""
    before_idx = STEADY_BARS - 1
    after_idx = STEADY_BARS
    drop_expr = f"{levels_col}[{before_idx}] - {levels_col}[{after_idx}]"
    stability_checks = (
        f"abs({levels_col}[{i}] - {levels_col}[{before_idx if i < after_idx else after_idx}]) < abs({drop_expr}) / 3"
        for i in range(2 * STEADY_BARS)
        if i not in (before_idx, after_idx)
    )
    return F.expr(f"if({' AND '.join(stability_checks)}, {drop_expr}, NULL)")


def _match_split_ratio(
    log_step_col: str, ratios: tuple[float, ...], tolerance: float
) -> Column:
    """Return the forward or reverse split ratio within ``tolerance`` of a log step, or null if none matches."""
    cases = " ".join(
        f"WHEN abs(abs({log_step_col}) - ln({ratio!r}D)) <= {tolerance} THEN {ratio!r}D"
        for ratio in ratios
    )
    return F.expr(f"pow(CASE {cases} END, sign({log_step_col}))")
