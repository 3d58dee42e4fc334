"""Queries that parse API responses and load Bronze."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.operators import cleaning, feed_reports
from candlewick.plans import loading
from candlewick.queries import inputs
from candlewick.queries.inputs import REFERENCE_TIME
from candlewick.sources import responses
from candlewick.sources.folders import create_scratch_folder
from candlewick.sources.inputs import input_path, read_external_parquet, read_input
from candlewick.sources.lake import Lake


def layer_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a catalog-registered lake from the raw history and look up each layer in the catalog.

    Initialization runs twice to show that it is idempotent on an existing lake.
    """
    lake = Lake(
        spark,
        create_scratch_folder(spark, "lake"),
        catalog_prefix=f"candlewick_{uuid.uuid4().hex[:12]}",
    )
    for _ in range(2):
        loading.initialize_lake(lake, inputs.bronze(spark, data_dir))
    return lake.inventory()


def decode_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid single-day response into a raw bar.

    Failed requests and malformed bodies produce no bar. Missing numeric fields default to 0, and bars from
    repeated requests are not deduplicated.
    """
    return responses.parse_daily_bars(
        read_input(spark, data_dir, "daily_responses")
    ).drop("fetched_at")


def decode_range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all date-range responses into raw bars.

    Each bar's date is the UTC date of its own timestamp, and ``element_no`` is its position in the response.
    """
    return responses.parse_range_bars(
        read_input(spark, data_dir, "range_responses")
    ).drop("fetched_at")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars fetched and the expected symbols skipped for each run date."""
    parsed_df = responses.parse_daily_responses(
        read_input(spark, data_dir, "daily_responses")
    )
    return feed_reports.ingest_summary(parsed_df, inputs.watchlist(spark, data_dir))


def skipped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected symbols that returned no bar on each trading day, with the reason.

    A daily load succeeds even if some symbols fail, so this report surfaces those failures.
    """
    parsed_df = responses.parse_daily_responses(
        read_input(spark, data_dir, "daily_responses")
    )
    return feed_reports.symbols_without_bar(
        parsed_df, inputs.watchlist(spark, data_dir)
    )


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date-range responses for each expected or requested symbol."""
    elements_df = responses.parse_range_elements(
        read_input(spark, data_dir, "range_responses")
    )
    return feed_reports.backfill_summary(elements_df, inputs.watchlist(spark, data_dir))


def bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incoming bars, timestamping complete rows and flagging the rest with their missing field.

    Only symbol, date and source are required. Bronze stores all other fields as delivered and leaves them
    to the cleaning step.
    """
    incoming_df = read_external_parquet(
        spark, input_path(data_dir, "incoming_bars"), schemas.INCOMING_BARS
    )
    return cleaning.validate_batch(incoming_df, REFERENCE_TIME)


def insert_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming bars twice and return Bronze; the second load inserts nothing.

    The first write for a symbol and date wins, which makes loads idempotent.
    """
    lake = inputs.create_lake_with_bronze(spark, data_dir)
    for _ in range(2):
        loading.insert_bars(
            lake, read_input(spark, data_dir, "incoming_bars"), REFERENCE_TIME
        )
    return lake.bronze.read()


def daily_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yesterday's responses into Bronze and return all rows for that date.

    Existing bars are not updated, even if the API now returns different values.
    """
    lake = inputs.create_lake_with_bronze(spark, data_dir)
    responses_df = read_input(spark, data_dir, "daily_responses")
    loading.load_day(
        lake, responses_df, inputs.watchlist(spark, data_dir), clock=REFERENCE_TIME
    )
    return cleaning.rows_of_day(
        lake.bronze.read(), loading.default_run_date(REFERENCE_TIME)
    )


def bars_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows already in the raw history for yesterday."""
    return cleaning.rows_of_day(
        inputs.bronze(spark, data_dir), loading.default_run_date(REFERENCE_TIME)
    )


def daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed run dates into Bronze and return a load summary per date.

    Catches up on any number of missed runs in one pass over Bronze.
    """
    lake = inputs.create_lake_with_bronze(spark, data_dir)
    return loading.load_all_run_dates(
        lake, read_input(spark, data_dir, "daily_responses"), REFERENCE_TIME
    )


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze to the latest row per symbol and date, and return the rewritten table.

    Rows are not validated, so a newer invalid row replaces an older valid one.
    """
    lake = inputs.create_lake_with_bronze(spark, data_dir)
    loading.compact_bronze_table(lake)
    return lake.bronze.read()
