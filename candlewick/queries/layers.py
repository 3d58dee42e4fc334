"""Queries that build, publish and export Silver, Gold and Signals.

If an audit blocks a layer, the job failure is reported and the query returns the empty live table.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.operators import cleaning
from candlewick.operators.signals import to_signals
from candlewick.plans import incremental, rebuilding, serving, workflows
from candlewick.plans.loading import EmptyBackfill, append_bars, initialize_lake
from candlewick.plans.publishing import AuditFailed
from candlewick.queries import inputs
from candlewick.queries.inputs import REFERENCE_TIME
from candlewick.sources import exports
from candlewick.sources.folders import materialize, create_scratch_folder
from candlewick.sources.inputs import empty_dataframe, read_input
from candlewick.sources.lake import Lake


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of every Bronze row, using null where the string is not a valid yyyy-MM-dd date."""
    return cleaning.with_parsed_dates(inputs.bronze(spark, data_dir))


def valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that pass validation, with parsed dates and without deduplication."""
    return cleaning.filter_valid_rows(inputs.bronze(spark, data_dir))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Silver rows without auditing or writing them."""
    return inputs.silver(spark, data_dir)


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean Bronze, audit the result and publish it as Silver.

    Deduplication keeps the latest valid row per symbol and date, so an invalid reload cannot overwrite a
    valid bar.
    """
    lake = inputs.create_empty_lake(spark)
    bronze_df = inputs.bronze(spark, data_dir)
    with suppress(AuditFailed):
        rebuilding.rebuild_silver(
            lake, inputs.watchlist(spark, data_dir), REFERENCE_TIME, bronze=bronze_df
        )
    return lake.silver.read_or_empty()


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators from the Silver table, audit the result and publish it as Gold.

    The full history is recomputed, so a late-arriving bar is reflected in all subsequent indicators.
    """
    lake = inputs.create_empty_lake(spark)
    lake.silver.replace(inputs.silver(spark, data_dir))
    with suppress(AuditFailed):
        rebuilding.rebuild_gold(lake, inputs.watchlist(spark, data_dir))
    return lake.gold.read_or_empty()


def signals_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules to the Gold table, audit and publish Signals, and return the exported facts."""
    lake = inputs.create_lake_with_gold(spark, data_dir)
    with suppress(AuditFailed):
        rebuilding.rebuild_signals(lake, inputs.watchlist(spark, data_dir))
    return serving.read_facts(lake.signal_facts)


def serving_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Gold to the price and indicator fact tables, then join them back together.

    Facts are written with upper-case names, as SQL warehouses expect. Types and nulls are preserved.
    """
    lake = inputs.create_lake_with_gold(spark, data_dir)
    serving.export_gold(lake)
    return serving.served_gold(lake)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yesterday's bars, rebuild Silver and Gold, and return the serving facts.

    Each task reads the table published by its upstream task, and a failed audit stops all downstream tasks.
    """
    lake = inputs.create_lake_with_bronze(spark, data_dir)
    responses_df = read_input(spark, data_dir, "daily_responses")
    with suppress(AuditFailed):
        workflows.run_daily(
            lake,
            responses_df,
            inputs.watchlist(spark, data_dir),
            clock=REFERENCE_TIME,
            with_signals=False,
        )
    return serving.served_gold(lake)


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the date-range responses and return the serving facts.

    Bronze is compacted and loaded first, so downstream layers are rebuilt only once for all new dates.
    """
    lake = inputs.create_lake_with_bronze(spark, data_dir)
    responses_df = read_input(spark, data_dir, "range_responses")
    with suppress(AuditFailed, EmptyBackfill):
        workflows.run_backfill(
            lake,
            responses_df,
            inputs.watchlist(spark, data_dir),
            REFERENCE_TIME,
            with_signals=False,
        )
    return serving.served_gold(lake)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows ingested since the last build into Silver and return each bar with its merge action.

    The values match a full rebuild, but only partitions with new or corrected bars are rewritten.
    """
    lake = _run_before_and_after_last_build(spark, data_dir, incremental.merge_silver)
    return (
        incremental.merged_silver(lake)
        .read_or_empty()
        .drop("transformed_at")
        .fillna({"merge_action": "kept"})
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh Gold from the last build and flag the recomputed rows.

    Each symbol is recomputed from its earliest new bar onward; earlier rows keep their stored values.
    """
    lake = _run_before_and_after_last_build(spark, data_dir, incremental.refresh_gold)
    gold_df = incremental.refreshed_gold(lake).read_or_empty()
    return gold_df.select(
        *schemas.KEY_COLUMNS, "close", *schemas.INDICATOR_COLUMNS, "refreshed"
    ).fillna({"refreshed": False})


def daily_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving facts after two incremental runs, flagging rows recomputed by either run.

    The first run loads yesterday. The second is a late run for an earlier date and uses that date's run time.
    """
    lake = inputs.create_lake_with_bronze(spark, data_dir, buckets=1)
    watchlist_df = inputs.watchlist(spark, data_dir)
    responses_df = read_input(spark, data_dir, "daily_responses")
    facts_df = serving.served_facts(lake)
    with suppress(AuditFailed):
        workflows.update_layers(lake, watchlist_df, REFERENCE_TIME)
        for run_time in (REFERENCE_TIME, REFERENCE_TIME - timedelta(days=2)):
            workflows.run_daily_incremental(
                lake, responses_df, watchlist_df, clock=run_time
            )
        facts_df = serving.served_facts(lake)
    flags_df = (
        incremental.refreshed_gold(lake)
        .read_or_empty()
        .filter("refreshed")
        .select(*schemas.KEY_COLUMNS, "refreshed")
    )
    return (
        facts_df.drop("transformed_at")
        .join(flags_df, schemas.KEY_COLUMNS, "left")
        .fillna({"refreshed": False})
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source's corrections and return the serving facts with each bar's previous close and signal.

    A correction also affects the symbol's subsequent indicators, so signals can change on uncorrected bars.
    """
    lake = inputs.create_lake_with_bronze(spark, data_dir, buckets=1)
    watchlist_df = inputs.watchlist(spark, data_dir)
    corrected_df = snapshot_df = empty_dataframe(spark, schemas.SIGNALS)
    facts_df = serving.served_facts(lake)
    with suppress(AuditFailed):
        workflows.update_layers(lake, watchlist_df, REFERENCE_TIME)
        snapshot_df = materialize(
            lake.signals.read().select(
                *schemas.KEY_COLUMNS, "close", "composite_signal"
            )
        )
        corrected_df = workflows.run_corrections(
            lake,
            read_input(spark, data_dir, "range_responses"),
            watchlist_df,
            REFERENCE_TIME,
        )
        facts_df = serving.served_facts(lake)
    flags_df = corrected_df.selectExpr(*schemas.KEY_COLUMNS, "true AS corrected")
    old_df = snapshot_df.selectExpr(
        *schemas.KEY_COLUMNS, "close AS old_close", "composite_signal AS old_signal"
    )
    new_df = facts_df.drop(
        "transformed_at", *schemas.RULE_COLUMNS, "bullish_count", "bearish_count"
    )
    return (
        new_df.join(flags_df, schemas.KEY_COLUMNS, "left")
        .join(old_df, schemas.KEY_COLUMNS, "left")
        .fillna({"corrected": False})
    )


def serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each exported serving table contains exactly the rows of its source layer."""
    lake = inputs.create_lake_with_gold(spark, data_dir)
    lake.signals.replace(to_signals(lake.gold.read()))
    serving.export_gold(lake)
    serving.export_signals(lake)
    return serving.reconcile_facts(lake)


def restore_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast archived price facts from strings back to their schema types.

    Legacy exports encoded missing values as nan or None. Unparseable values become null, never NaN or 0.
    """
    return exports.typed_facts(
        read_input(spark, data_dir, "archived_prices"), schemas.PRICE_FACTS
    )


def ordered_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main Gold columns to files, globally sorted by symbol and date.

    Tools outside Spark can read the files in filename order to get each series complete and sorted.
    """
    gold_df = materialize(
        inputs.read_gold_closes(spark, data_dir).select(*exports.REVIEW_COLUMNS)
    )
    return exports.write_ordered(
        gold_df, f"{create_scratch_folder(spark, 'export')}/series"
    )


def _run_before_and_after_last_build(
    spark: SparkSession, data_dir: str, job: Callable[[Lake, datetime], None]
) -> Lake:
    """Run ``job`` on a new lake as of the last build, append the remaining Bronze rows, and run it again."""
    lake = inputs.create_empty_lake(spark, inputs.NUM_BUCKETS)
    initialize_lake(lake, inputs.read_bronze_at_last_build(spark, data_dir))
    job(lake, inputs.LAST_BUILD)
    append_bars(lake, inputs.read_bronze_since_last_build(spark, data_dir))
    job(lake, REFERENCE_TIME)
    return lake
