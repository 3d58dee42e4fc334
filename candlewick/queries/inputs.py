"""Shared query inputs: a fixed reference time, layers derived from a data directory, and temporary lakes."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.dates import lineage_timestamp
from candlewick.operators.cleaning import silver_closes, to_silver
from candlewick.operators.indicators import to_gold
from candlewick.operators.series import SeriesSpec
from candlewick.operators.signals import to_signals
from candlewick.plans.loading import initialize_lake
from candlewick.plans.rebuilding import clusters_for
from candlewick.sources.folders import create_scratch_folder
from candlewick.sources.inputs import read_input
from candlewick.sources.lake import Lake

REFERENCE_TIME = datetime(2026, 3, 14, 21, 30, tzinfo=UTC)
TODAY = REFERENCE_TIME.date()
# Incremental jobs and restatements treat rows ingested before this time as already processed.
LAST_BUILD = datetime(2026, 3, 1, tzinfo=UTC)
# Backfill start date for a symbol that has no history yet.
BACKFILL_SINCE = date(2025, 12, 1)
# Number of symbol buckets for jobs that apply corrections, which touch a long date range for only a few symbols.
NUM_BUCKETS = 8


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw Bronze bars."""
    return read_input(spark, data_dir, "bronze_bars")


def read_bronze_at_last_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze rows ingested before ``LAST_BUILD``."""
    return bronze(spark, data_dir).filter(
        F.col("ingested_at") < lineage_timestamp(LAST_BUILD)
    )


def read_bronze_since_last_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze rows ingested at or after ``LAST_BUILD``."""
    return bronze(spark, data_dir).filter(
        F.col("ingested_at") >= lineage_timestamp(LAST_BUILD)
    )


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the symbols that loads and audits expect."""
    return read_input(spark, data_dir, "watchlist")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated, deduplicated Silver bars."""
    return to_silver(bronze(spark, data_dir), REFERENCE_TIME)


def read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver with ``close`` as its only price column."""
    return silver_closes(bronze(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold: the Silver bars with their indicators."""
    return to_gold(silver(spark, data_dir))


def read_gold_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold with ``close`` as its only price column."""
    return to_gold(read_closes(spark, data_dir))


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule labels and composite signal for each bar."""
    return to_signals(read_gold_closes(spark, data_dir))


def create_empty_lake(spark: SparkSession, buckets: int | None = None) -> Lake:
    """Create an empty lake in the shared scratch directory, which is kept until the application ends.

    Queries that upsert pass ``buckets``. The others read and write each derived table in full.
    """
    return Lake(
        spark,
        create_scratch_folder(spark, "lake"),
        buckets=buckets,
        whole_layers=buckets is None,
    )


def create_lake_with_bronze(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> Lake:
    """Create a lake whose Bronze table is a copy of the raw input bars."""
    lake = create_empty_lake(spark, buckets)
    initialize_lake(lake, bronze(spark, data_dir))
    return lake


def create_lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with only a Gold table, built from the raw input bars without audits."""
    lake = create_empty_lake(spark)
    bronze_df = bronze(spark, data_dir)
    clusters = clusters_for(lake, bronze_df)
    lake.gold.clustered(clusters).replace(
        to_gold(
            to_silver(bronze_df, REFERENCE_TIME, clusters), SeriesSpec(tasks=clusters)
        )
    )
    return lake
