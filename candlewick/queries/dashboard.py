"""Dashboard queries: per request, per symbol and market-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import headlines, market, views
from candlewick.operators.indicators import to_gold
from candlewick.operators.signals import to_signals
from candlewick.plans import serving
from candlewick.queries import inputs
from candlewick.queries.inputs import TODAY
from candlewick.schemas import KEY_COLUMNS
from candlewick.sources.folders import materialize
from candlewick.sources.inputs import read_input
from candlewick.sources.lake import Lake

DASHBOARD_SYMBOL = "OMNIDX"


def lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dashboard request to a date range."""
    return views.requested_ranges(read_input(spark, data_dir, "chart_requests"))


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three serving tables and query them for each request's summary metrics."""
    return views.pages(
        lookback(spark, data_dir),
        *map(serving.read_facts, _lake_with_facts(spark, data_dir).facts),
    )


def symbol_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three serving tables and query them for ``DASHBOARD_SYMBOL`` over the default range."""
    return serving.symbol_rows(
        _lake_with_facts(spark, data_dir), DASHBOARD_SYMBOL, as_of=TODAY
    )


def empty_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dashboard requests that return no data, by symbol and reason."""
    return views.unanswered(
        lookback(spark, data_dir), inputs.read_closes(spark, data_dir)
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and indicator series to chart for each request.

    Indicators are computed over the full history, so the warm-up period does not distort a chart's first days.
    """
    ranges_df = materialize(lookback(spark, data_dir))
    gold_df = to_gold(
        views.of_requested_symbols(inputs.silver(spark, data_dir), ranges_df)
    )
    facts_df = materialize(
        views.in_span_of(ranges_df, gold_df).select(
            *KEY_COLUMNS, *views.CHART_PRICES, *views.CHART_INDICATORS
        )
    )
    return views.charts(
        ranges_df,
        facts_df.select(*KEY_COLUMNS, *views.CHART_PRICES),
        facts_df.select(*KEY_COLUMNS, *views.CHART_INDICATORS),
    )


def signal_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal rows within each request's date range."""
    ranges_df = materialize(lookback(spark, data_dir))
    closes_df = views.of_requested_symbols(
        inputs.read_closes(spark, data_dir), ranges_df
    )
    return views.signal_tables(ranges_df, to_signals(to_gold(closes_df)))


def latest_day_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals for all symbols on the latest date.

    Symbols with no bar on that date are omitted; use ``latest_signal`` for each symbol's most recent signal.
    """
    return headlines.signals_on_latest_date(inputs.signals(spark, data_dir))


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close, price change and main indicators in the default range.

    The change is computed within the range, so it is 0 for a symbol with only one bar in it.
    """
    return headlines.headline_metrics(
        headlines.in_lookback(inputs.read_gold_closes(spark, data_dir), as_of=TODAY)
    )


def formatted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's summary metrics formatted as display strings."""
    return headlines.metrics_as_text(latest_metrics(spark, data_dir))


def latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest composite signal in the default range."""
    return headlines.current_verdicts(_recent_signals(spark, data_dir))


def signal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four rule votes that make up each symbol's latest signal."""
    return headlines.current_votes(_recent_signals(spark, data_dir))


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last ten signal rows, formatted for display."""
    return headlines.recent_signals(_recent_signals(spark, data_dir))


def lookback_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return, volatility and maximum drawdown over each dashboard range."""
    return market.range_performance(inputs.read_closes(spark, data_dir), TODAY)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols that advanced, declined and had each composite signal, per day.

    Shows whether a move was market-wide or driven by a few symbols.
    """
    return market.daily_breadth(inputs.signals(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return market.biggest_movers(inputs.signals(spark, data_dir))


def _recent_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return headlines.in_lookback(inputs.signals(spark, data_dir), as_of=TODAY)


def _lake_with_facts(spark: SparkSession, data_dir: str) -> Lake:
    lake = inputs.create_lake_with_gold(spark, data_dir)
    serving.export_gold(lake)
    serving.export(lake.signal_facts, to_signals(lake.gold.read()))
    return lake
