"""Audits and reports on data quality issues and revisions in the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import (
    audits,
    cleaning,
    coverage,
    feed_reports,
    hindsight,
    profiles,
    quality,
    revisions,
)
from candlewick.operators.indicators import to_gold
from candlewick.operators.signals import to_signals
from candlewick.plans.loading import default_run_date
from candlewick.queries import inputs
from candlewick.sources.folders import materialize
from candlewick.sources.inputs import read_input
from candlewick.sources.responses import parse_range_bars


def audit_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data quality checks that gate publishing Silver."""
    return audits.run_checks(
        inputs.read_closes(spark, data_dir),
        audits.silver_checks(inputs.watchlist(spark, data_dir)),
    )


def audit_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four data quality checks that gate publishing Gold."""
    silver_df = materialize(inputs.read_closes(spark, data_dir))
    checks = audits.gold_checks(
        inputs.watchlist(spark, data_dir), audits.row_count_subquery(silver_df)
    )
    return audits.run_checks(to_gold(silver_df), checks)


def audit_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three data quality checks that gate publishing Signals."""
    closes_df = materialize(inputs.read_closes(spark, data_dir))
    # Gold has one row per close, so count the closes instead to avoid a shuffle by symbol.
    checks = audits.signal_checks(
        inputs.watchlist(spark, data_dir), audits.row_count_subquery(closes_df)
    )
    return audits.run_checks(to_signals(to_gold(closes_df)), checks)


def audit_incoming_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five data quality checks on each incoming batch before it is loaded.

    Rejecting a bad batch here is cheaper than quarantining it after it has blocked Silver.
    """
    incoming_df = read_input(spark, data_dir, "incoming_bars")
    return audits.run_checks(
        incoming_df, audits.delivery_checks(), by=["batch_id"]
    ).drop("message")


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the input and output row counts of each derived layer.

    Only cleaning may drop rows, so row loss in any other step is an error.
    """
    silver_df = inputs.read_closes(spark, data_dir)
    gold_df = to_gold(silver_df)
    layers = {"silver": silver_df, "gold": gold_df, "signals": to_signals(gold_df)}
    return quality.reconcile_layers(inputs.bronze(spark, data_dir), layers)


def dropped_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Bronze row dropped during cleaning, with the reason.

    The dropped and Silver row counts sum to the Bronze row count.
    """
    return cleaning.dropped_rows(inputs.bronze(spark, data_dir))


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist symbols that are missing from Silver or lag behind its latest date.

    The audit passes as long as a symbol has at least one bar, so only this report detects a stalled feed.
    """
    return coverage.find_lagging_symbols(
        inputs.read_closes(spark, data_dir), inputs.watchlist(spark, data_dir)
    )


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each watchlist symbol's series, for the next backfill.

    Indicator windows count bars rather than days, so they silently span these gaps.
    """
    holidays_df = read_input(spark, data_dir, "market_holidays")
    return coverage.find_trading_day_gaps(
        inputs.read_closes(spark, data_dir),
        inputs.watchlist(spark, data_dir),
        holidays_df,
    )


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date-range requests needed to backfill every watchlist symbol through yesterday."""
    return coverage.build_backfill_requests(
        inputs.read_closes(spark, data_dir),
        inputs.watchlist(spark, data_dir),
        read_input(spark, data_dir, "market_holidays"),
        since=inputs.BACKFILL_SINCE,
        through=default_run_date(inputs.REFERENCE_TIME),
    )


def inconsistent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver bars with missing or inconsistent values in the unvalidated columns.

    Cleaning and the audit validate only the close, but charts also use open, high, low and volume.
    """
    return quality.bar_faults(inputs.silver(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each corrected bar's close.

    Each version includes its validity period, so a past report can be traced to the values it used.
    """
    return revisions.close_versions(inputs.bronze(spark, data_dir))


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving, reloaded and corrected bars per month."""
    return revisions.lateness_by_month(inputs.bronze(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that have changed at the source and that insert-only loads will not update."""
    source_df = parse_range_bars(read_input(spark, data_dir, "range_responses"))
    return feed_reports.unapplied_corrections(inputs.bronze(spark, data_dir), source_df)


def signal_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical signals added or changed by bars ingested since the last build.

    Indicators depend on earlier bars, so a correction can also change the signals of later dates whose own
    bars were correct.
    """
    return revisions.find_restated_signals(
        inputs.bronze(spark, data_dir), inputs.LAST_BUILD
    )


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of the close, RSI and MACD histogram across all symbols.

    Use these to compare audit bounds and signal thresholds with the distribution of the data.
    """
    return profiles.monthly_quantiles(inputs.read_gold_closes(spark, data_dir))


def approx_bronze_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with approximate distinct bar counts per ingestion month to estimate compaction savings."""
    return profiles.load_coverage(inputs.bronze(spark, data_dir))


def point_in_time_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's signal using only the data available when the bar was first ingested.

    Backtests on the current Signals table have look-ahead bias from corrections and late bars; these signals avoid it.
    """
    return hindsight.signals_as_first_known(inputs.bronze(spark, data_dir))
