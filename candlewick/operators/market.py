"""Market-wide summaries: breadth, top movers, performance, and forward returns by signal."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions.dates import PRESETS, lookback_start
from candlewick.functions.numbers import percent_change
from candlewick.functions.rules import COMPOSITE_LABELS
from candlewick.operators.ordering import with_running_totals
from candlewick.operators.series import DAILY, SeriesSpec


def daily_breadth(signals: DataFrame) -> DataFrame:
    """Return daily counts of advancers, decliners and symbols with each composite signal."""
    daily_counts = (
        signals.withColumn("previous", F.lag("close").over(DAILY.window))
        .groupBy("date")
        .agg(
            F.expr("count(*) AS symbols"),
            F.expr("count_if(close > previous) AS advancers"),
            F.expr("count_if(close < previous) AS decliners"),
            *(
                F.expr(f"count_if(composite_signal = '{label}') AS {label}")
                for label in COMPOSITE_LABELS
            ),
            F.avg("signal_strength").alias("mean_strength"),
        )
        .withColumn("net", F.expr("advancers - decliners"))
    )
    return with_running_totals(daily_counts, {"advance_decline_line": "net"}).select(
        "date",
        "symbols",
        "advancers",
        "decliners",
        "advance_decline_line",
        *COMPOSITE_LABELS,
        "mean_strength",
    )


def biggest_movers(signals: DataFrame, places: int = 10) -> DataFrame:
    """Return the top gainers and losers per date. Each task keeps only its local top N before the shuffle."""
    moves = signals.withColumn("previous", F.lag("close").over(DAILY.window)).filter(
        "close != previous"
    )
    moves = moves.withColumns(
        {
            "side": F.expr("if(close > previous, 'gainer', 'loser')"),
            "change_pct": percent_change("previous", "close"),
        }
    )
    # Round to nine decimals so that floating-point noise does not affect the ranking.
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.expr("abs(round(change_pct, 9))").desc(), "symbol"
    )
    ranked = moves.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    return ranked.select(
        "date", "side", "place", "symbol", "close", "change_pct", "composite_signal"
    )


def range_performance(
    closes: DataFrame, as_of: date, presets: Sequence[str] = PRESETS
) -> DataFrame:
    """Compute the return, volatility and maximum drawdown per symbol and dashboard date range."""
    end_date = F.lit(as_of)
    start_dates = [
        lookback_start(F.lit(preset), end_date).alias("start_date")
        for preset in presets
    ]
    ranges = [
        F.struct(F.lit(preset).alias("preset"), start)
        for preset, start in zip(presets, start_dates, strict=True)
    ]
    # Repartition before exploding bars into their date ranges, so each bar is shuffled only once.
    bars = closes.filter(
        F.col("date").between(F.array_min(F.array(*start_dates)), end_date)
    ).repartition("symbol")
    bars = bars.select(
        *schemas.KEY_COLUMNS, "close", F.inline(F.array(*ranges))
    ).filter("date >= start_date")
    range_series = SeriesSpec(keys=("symbol", "preset"))
    bars = bars.withColumns(
        {
            "previous": F.lag("close").over(range_series.window),
            "peak": F.max("close").over(range_series.so_far),
        }
    )
    return bars.groupBy("symbol", "preset", "start_date").agg(
        F.expr("int(count(*)) AS bar_count"),
        percent_change(F.min_by("close", "date"), F.max_by("close", "date")).alias(
            "return_pct"
        ),
        F.stddev_samp(percent_change("previous", "close")).alias("volatility_pct"),
        F.expr("max(100 * (1 - try_divide(close, peak))) AS max_drawdown_pct"),
    )


def forward_returns(
    signals: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute the mean forward return and the share of price increases per signal, label and horizon (in bars).

    Bars are pre-aggregated by label combination, of which there are 81, so only those partial sums are
    exploded across signals and horizons.
    """
    signal_columns = [*schemas.RULE_COLUMNS, "composite_signal"]
    forward_closes = signals.withColumns(
        {
            f"later_{horizon}": F.lead("close", horizon).over(DAILY.window)
            for horizon in horizons
        }
    )
    horizon_aggs = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.count(f"later_{horizon}").alias("bars"),
            F.sum(percent_change("close", f"later_{horizon}")).alias("total"),
            F.expr(f"count_if(later_{horizon} > close) AS rises"),
        )
        for horizon in horizons
    ]
    label_structs = [
        F.struct(F.lit(name).alias("signal_name"), F.col(name).alias("signal_value"))
        for name in signal_columns
    ]
    return (
        forward_closes.groupBy(*signal_columns)
        .agg(F.array(*horizon_aggs).alias("outcomes"))
        .select("outcomes", F.inline(F.array(*label_structs)))
        .select("signal_name", "signal_value", F.inline("outcomes"))
        .filter("bars > 0")
        .groupBy("signal_name", "signal_value", "horizon")
        .agg(
            F.expr("sum(bars) AS bar_count"),
            F.expr("sum(total) / sum(bars) AS mean_return_pct"),
            F.expr("sum(rises) / sum(bars) AS up_share"),
        )
    )
