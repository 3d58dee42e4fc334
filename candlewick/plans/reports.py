"""Reports over a lake's stored tables, each named after the equivalent built-in query."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlewick.functions.dates import LOOKBACK_DAYS
from candlewick.operators import (
    cleaning,
    episodes,
    headlines,
    hindsight,
    market,
    profiles,
    quality,
    revisions,
)
from candlewick.research import (
    clusters,
    correlation,
    jumps,
    portfolio,
    splits,
    sweeps,
    trades,
    volatility,
    votes,
)
from candlewick.sources.lake import Lake


class ReportSpec(NamedTuple):
    """A report's source layer and operator. If ``dated`` is set, the operator also takes an as-of date."""

    layer: str
    operator: Callable[..., DataFrame]
    dated: bool = False


def run_report(lake: Lake, name: str, as_of: date | None = None) -> DataFrame:
    """Run a report from ``REPORTS`` on the live tables. Lookback ranges end on ``as_of``, which defaults to today."""
    spec = REPORTS[name]
    source_df = getattr(lake, spec.layer).read()
    return (
        spec.operator(source_df, as_of or datetime.now(UTC).date())
        if spec.dated
        else spec.operator(source_df)
    )


def _make_lookback_report(
    layer: str, operator: Callable[[DataFrame], DataFrame]
) -> ReportSpec:
    return ReportSpec(
        layer,
        lambda df, as_of: operator(headlines.in_lookback(df, as_of=as_of)),
        dated=True,
    )


def _recent_correlations(silver: DataFrame, as_of: date) -> DataFrame:
    return correlation.find_correlated_pairs(
        silver, as_of - timedelta(days=LOOKBACK_DAYS["3M"]), as_of
    )


def _compute_symbol_clusters(signals: DataFrame) -> DataFrame:
    return clusters.cluster_symbols(clusters.compute_symbol_features(signals))


REPORTS = {
    "approx_bronze_coverage": ReportSpec("bronze", profiles.load_coverage),
    "bar_revisions": ReportSpec("bronze", revisions.close_versions),
    "dropped_bars": ReportSpec("bronze", cleaning.dropped_rows),
    "load_lateness": ReportSpec("bronze", revisions.lateness_by_month),
    "point_in_time_signals": ReportSpec("bronze", hindsight.signals_as_first_known),
    "correlated_symbols": ReportSpec("silver", _recent_correlations, dated=True),
    "ema_volatility_fit": ReportSpec("silver", volatility.fit_smoothing),
    "inconsistent_bars": ReportSpec("silver", quality.bar_faults),
    "lookback_performance": ReportSpec("silver", market.range_performance, dated=True),
    "portfolio_backtest": ReportSpec(
        "silver",
        lambda silver: portfolio.compute_equity_curve(
            splits.compute_adjusted_signals(silver)
        ),
    ),
    "price_jump_outliers": ReportSpec("silver", jumps.outlying_returns),
    "sma_period_sweep": ReportSpec("silver", sweeps.sweep_periods),
    "sma_walk_forward": ReportSpec("silver", sweeps.walk_forward),
    "approx_indicator_quantiles": ReportSpec("gold", profiles.monthly_quantiles),
    "latest_metrics": _make_lookback_report("gold", headlines.headline_metrics),
    "rsi_threshold_sweep": ReportSpec("gold", sweeps.sweep_rsi_thresholds),
    "band_breach_episodes": ReportSpec("signals", episodes.band_breaches),
    "crossover_events": ReportSpec("signals", episodes.crossovers),
    "latest_day_signals": ReportSpec("signals", headlines.signals_on_latest_date),
    "latest_signal": _make_lookback_report("signals", headlines.current_verdicts),
    "learned_vote_weights": ReportSpec("signals", votes.fit_vote_weights),
    "market_breadth": ReportSpec("signals", market.daily_breadth),
    "rsi_screen": ReportSpec("signals", episodes.current_rsi_states),
    "signal_forward_returns": ReportSpec("signals", market.forward_returns),
    "signal_streaks": ReportSpec("signals", episodes.composite_streaks),
    "signal_trades": ReportSpec("signals", trades.trades_on_signals),
    "symbol_clusters": ReportSpec("signals", _compute_symbol_clusters),
    "top_movers": ReportSpec("signals", market.biggest_movers),
    "trailing_stop_trades": ReportSpec("signals", trades.trades_with_trailing_stop),
    "vote_patterns": ReportSpec("signals", episodes.vote_pattern_counts),
}
