"""Reports on how late-arriving and corrected data changed previously reported values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.dates import to_utc, date_in_zone, lineage_timestamp
from candlewick.operators.cleaning import (
    CLOSE_PRECEDENCE,
    get_latest_per_key,
    filter_valid_rows,
)
from candlewick.operators.indicators import to_gold
from candlewick.operators.series import SeriesSpec
from candlewick.operators.signals import to_signals
from candlewick.operators.skew import ROWS_PER_SLICE, with_ordered_slices
from candlewick.schemas import KEY_COLUMNS
from candlewick.sources.folders import materialize

_SLICE_KEY = [*KEY_COLUMNS, "slice"]


def close_versions(
    bronze: DataFrame, loads_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the SCD Type 2 history of each corrected bar's close, with a validity interval per version.

    A bar can be reloaded any number of times, so to limit skew its loads are split into slices once they exceed
    ``loads_per_slice``. Each slice is processed independently, then linked using one summary row per slice.
    """
    loads = with_ordered_slices(
        _get_corrected_bar_loads(bronze), KEY_COLUMNS, "ingested_at", loads_per_slice
    )
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("ingested_at")
    # A change point ("turn" in column names) is the first load of a slice, or a later load that changes the close.
    change_points = materialize(
        loads.withColumn("previous", F.lag("close").over(slice_window))
        .filter("NOT close <=> previous")
        .withColumns(
            {
                "place": F.row_number().over(slice_window),
                "next_turn": F.lead("ingested_at").over(slice_window),
            }
        )
    )
    return (
        change_points.join(_link_adjacent_slices(change_points), _SLICE_KEY)
        .filter("place > repeats")
        .selectExpr(
            *KEY_COLUMNS,
            "int(versions_before + place - repeats) AS version_no",
            "close",
            "ingested_at AS valid_from",
            "coalesce(next_turn, next_version) AS valid_to",
        )
        .filter("version_no > 1 OR valid_to IS NOT NULL")
    )


def find_restated_signals(bronze: DataFrame, last_build: datetime) -> DataFrame:
    """Return signals dated before ``last_build`` that were added or changed by later loads, with the cause.

    A single aggregation finds each bar's close in both builds. Indicators are then computed only for symbols
    with at least one differing close, as two co-partitioned series that are compared without a join.
    """
    precedence = F.struct(*CLOSE_PRECEDENCE)
    closes = (
        filter_valid_rows(bronze)
        .filter(F.col("date") < to_utc(last_build).date())
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max(
                F.when(F.col("ingested_at") < lineage_timestamp(last_build), precedence)
            )["close"].alias("old"),
            F.max(precedence)["close"].alias("new"),
        )
        .withColumn(
            "restated", F.expr("max(NOT old <=> new) OVER (PARTITION BY symbol)")
        )
        .filter("restated")
        .selectExpr(*KEY_COLUMNS, "stack(2, 'old', old, 'new', new) AS (build, close)")
        .filter("close IS NOT NULL")
    )
    build_series = SeriesSpec(keys=("symbol", "build"))
    pivot_aggs = (
        F.max(F.when(F.col("build") == build, F.col(column))).alias(f"{build}_{name}")
        for name, column in {"close": "close", "signal": "composite_signal"}.items()
        for build in ("old", "new")
    )
    cause = """CASE WHEN old_close IS NULL THEN 'late_bar'
                    WHEN old_close != new_close THEN 'corrected_close'
                    WHEN old_signal != new_signal THEN 'changed_history' END"""
    signals = to_signals(to_gold(closes, build_series), series=build_series)
    return (
        signals.groupBy(*KEY_COLUMNS)
        .agg(*pivot_aggs)
        .withColumn("cause", F.expr(cause))
        .filter("cause IS NOT NULL")
    )


def lateness_by_month(bronze: DataFrame, grace_days: int = 4) -> DataFrame:
    """Return counts of late, reloaded and corrected bars and the maximum ingestion delay per trading month.

    A bar is late if its first valid load arrived more than ``grace_days`` after its date; the default allows
    for a long weekend. The results show how far back incremental jobs should expect to reprocess.
    """
    bars = (
        filter_valid_rows(bronze)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.min("ingested_at").alias("first_load"),
            F.expr("min(ingested_at) != max(ingested_at) AS reloaded"),
            F.expr("min(close) != max(close) AS corrected"),
        )
        .withColumn("wait", F.datediff(date_in_zone(F.col("first_load")), "date"))
    )
    return bars.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("bars"),
        F.count_if(F.col("wait") > grace_days).alias("late_bars"),
        F.count_if("reloaded").alias("reloaded_bars"),
        F.count_if("corrected").alias("corrected_bars"),
        F.max("wait").alias("longest_wait_days"),
    )


def _get_corrected_bar_loads(bronze: DataFrame) -> DataFrame:
    """Return one close per bar and load time, for bars with more than one distinct close."""
    valid_df = filter_valid_rows(bronze)
    flagged_keys = valid_df.groupBy(*KEY_COLUMNS).agg(
        F.expr("min(close) != max(close) AS corrected")
    )
    loads = get_latest_per_key(
        valid_df, [*KEY_COLUMNS, "ingested_at"], CLOSE_PRECEDENCE[1:]
    ).select(*KEY_COLUMNS, "ingested_at", "close")
    # Materialize the few corrected keys so Spark knows their size when deciding whether to broadcast them.
    return materialize(
        loads.join(
            materialize(flagged_keys.filter("corrected")), KEY_COLUMNS, "left_semi"
        )
    )


def _link_adjacent_slices(change_points: DataFrame) -> DataFrame:
    """Return each slice's version offset, the next version's start time, and whether it ``repeats`` the prior close."""
    slices = change_points.groupBy(*_SLICE_KEY).agg(
        F.count("*").alias("turns"),
        F.min("ingested_at").alias("first_turn"),
        F.min("next_turn").alias("second_turn"),
        F.min_by("close", "ingested_at").alias("first_close"),
        F.max_by("close", "ingested_at").alias("last_close"),
    )
    bar_window = Window.partitionBy(*KEY_COLUMNS).orderBy("slice")
    repeats_previous_close = (
        F.col("first_close")
        .eqNullSafe(F.lag("last_close").over(bar_window))
        .cast("int")
    )
    new_version_count = F.expr("turns - repeats")
    first_version_start = F.expr("if(repeats = 1, second_turn, first_turn)")
    return slices.withColumn("repeats", repeats_previous_close).select(
        *_SLICE_KEY,
        "repeats",
        (F.sum(new_version_count).over(bar_window) - new_version_count).alias(
            "versions_before"
        ),
        F.min(first_version_start)
        .over(bar_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_version"),
    )
