"""Aggregate per-bar signals into events, runs and pattern counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions.rules import LABELS, NEUTRAL
from candlewick.operators.series import DAILY, SeriesSpec, get_last_rows, with_run_start
from candlewick.operators.signals import with_composite_signal

_RUN_SERIES = SeriesSpec(time="run_start")
_RUN_LENGTH_SQL = "int(count(*))"


def current_rsi_states(labelled: DataFrame) -> DataFrame:
    """Return each symbol's latest RSI, its label, and the number of consecutive bars with that label."""
    runs = (
        with_run_start(
            labelled.select(*schemas.KEY_COLUMNS, "close", "rsi_14", "signal_rsi"),
            "signal_rsi",
        )
        .groupBy("symbol", "run_start", "signal_rsi")
        .agg(
            F.max("date").alias("date"),
            F.max_by("close", "date").alias("close"),
            F.max_by("rsi_14", "date").alias("rsi_14"),
            F.expr(_RUN_LENGTH_SQL).alias("bars_in_state"),
        )
    )
    return get_last_rows(runs, series=_RUN_SERIES).select(
        *schemas.KEY_COLUMNS, "close", "rsi_14", "signal_rsi", "bars_in_state"
    )


def crossovers(signals: DataFrame) -> DataFrame:
    """Return every MACD and SMA crossover, with the bars elapsed since the symbol's previous one of that type."""
    numbered = signals.withColumn("bar_no", F.row_number().over(DAILY.window))
    # Unlike unpivot, stack preserves the partitioning by symbol, so the next window needs no shuffle.
    stack_sql = "stack(2, 'macd', signal_macd, 'sma', signal_sma_cross) AS (cross_type, direction)"
    events = numbered.selectExpr("*", stack_sql)
    cross_type_window = Window.partitionBy("symbol", "cross_type").orderBy("date")
    return events.filter(F.col("direction") != NEUTRAL).select(
        *schemas.KEY_COLUMNS,
        "cross_type",
        "direction",
        "close",
        F.lag("date").over(cross_type_window).alias("previous_date"),
        (F.col("bar_no") - F.lag("bar_no").over(cross_type_window)).alias("bars_since"),
    )


def band_breaches(labelled: DataFrame) -> DataFrame:
    """Return runs of consecutive closes outside the same Bollinger band, with the maximum excess in percent."""
    bars = labelled.selectExpr(
        *schemas.KEY_COLUMNS,
        "signal_bb",
        "100 * try_divide(greatest(bb_lower - close, close - bb_upper), close) AS excess_pct",
    )
    return (
        with_run_start(bars, "signal_bb")
        .filter(F.col("signal_bb") != NEUTRAL)
        .groupBy(
            "symbol",
            F.col("run_start").alias("start_date"),
            F.col("signal_bb").alias("direction"),
        )
        .agg(
            F.max("date").alias("end_date"),
            F.expr(_RUN_LENGTH_SQL).alias("bar_count"),
            F.max("excess_pct").alias("max_excess_pct"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            "direction",
            "bar_count",
            "max_excess_pct",
        )
    )


def composite_streaks(signals: DataFrame) -> DataFrame:
    """Return runs of consecutive bars with the same composite signal, each with the previous run's signal."""
    streaks = (
        with_run_start(
            signals.select(*schemas.KEY_COLUMNS, "close", "composite_signal"),
            "composite_signal",
        )
        .groupBy("symbol", "run_start", "composite_signal")
        .agg(
            F.max("date").alias("end_date"),
            F.expr(_RUN_LENGTH_SQL).alias("bar_count"),
            F.min_by("close", "date").alias("start_close"),
            F.max_by("close", "date").alias("end_close"),
        )
    )
    return streaks.select(
        "symbol",
        F.col("run_start").alias("start_date"),
        "end_date",
        "composite_signal",
        F.lag("composite_signal").over(_RUN_SERIES.window).alias("previous_signal"),
        "bar_count",
        "start_close",
        "end_close",
    )


def vote_pattern_counts(signals: DataFrame) -> DataFrame:
    """Return every possible combination of rule labels with its composite signal, bar count and symbol count."""
    all_patterns = signals.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS count"
    )
    for rule in schemas.RULE_COLUMNS:
        all_patterns = all_patterns.withColumn(rule, F.explode(F.lit(list(LABELS))))
    observed_patterns = signals.groupBy("symbol", *schemas.RULE_COLUMNS).count()
    counts = (
        observed_patterns.unionByName(all_patterns, allowMissingColumns=True)
        .groupBy(*schemas.RULE_COLUMNS)
        .agg(F.sum("count").alias("bar_count"), F.count("symbol").alias("symbol_count"))
    )
    return with_composite_signal(counts).select(
        *schemas.RULE_COLUMNS,
        *schemas.COMPOSITE_SIGNAL_COLUMNS,
        "bar_count",
        "symbol_count",
    )
