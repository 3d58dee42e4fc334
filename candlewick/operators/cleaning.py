"""Transform raw bars into Silver: ingestion timestamps, validation and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions.dates import (
    is_iso_date_format,
    parse_iso_date,
    lineage_timestamp,
)
from candlewick.operators.skew import (
    input_chunk_id,
    salted_left_join,
    split_by_hot_keys,
)
from candlewick.schemas import KEY_COLUMNS

REQUIRED_COLUMNS = ("symbol", "date", "source")

# Deduplication keeps the greatest row in this ordering: the latest ingestion, with ties broken by value.
PRECEDENCE = ("ingested_at", *schemas.BAR_NUMERIC_COLUMNS, "source")
# The prefix of that ordering that determines which close is kept.
CLOSE_PRECEDENCE = PRECEDENCE[: PRECEDENCE.index("close") + 1]

# Close prices outside these bounds are treated as feed errors.
MIN_PRICE, MAX_PRICE = 0.01, 1_000_000.0

# A batch's keys are broadcast only if their measured size is within this threshold.
BROADCAST_THRESHOLD_BYTES = 32 * 1024**2
_BYTES_PER_ROW = 48

# Eighty years of trading days. A symbol with more raw rows than this has many duplicates.
BUSY_SYMBOL_ROWS = 20_000

# Sentinel group id for the top-ranked row of each input chunk. It never collides with a chunk id.
_WINNERS = -1


def validate_batch(batch: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Set ``ingested_at`` on complete raw bars, and ``missing_field`` to the first null required column on the rest."""
    schemas.require_columns(batch.columns, schemas.RAW_BAR)
    missing_field = F.coalesce(
        *(F.when(F.isnull(name), name) for name in REQUIRED_COLUMNS)
    )
    return batch.withColumns(
        {
            "ingested_at": F.when(missing_field.isNull(), lineage_timestamp(clock)),
            "missing_field": missing_field,
        }
    )


def rows_of_day(bronze: DataFrame, day: date) -> DataFrame:
    """Return the Bronze rows for one trading day, sorted by symbol. Duplicates of a bar can span several tasks."""
    return bronze.filter(F.col("date") == day.isoformat()).orderBy(
        "symbol", input_chunk_id()
    )


def with_parsed_dates(bronze: DataFrame) -> DataFrame:
    """Parse the ``date`` string column. Values that are not valid yyyy-MM-dd dates become null."""
    return bronze.withColumn("date", parse_iso_date(F.col("date")))


def filter_valid_rows(bronze: DataFrame) -> DataFrame:
    """Keep rows with a non-null symbol, a valid date and a positive close. Other columns are not checked."""
    candidates_df = bronze.filter("symbol IS NOT NULL AND close > 0").filter(
        is_iso_date_format(F.col("date"))
    )
    return candidates_df.withColumn("date", F.expr("try_cast(date AS date)")).filter(
        "date IS NOT NULL"
    )


def get_latest_per_key(
    rows: DataFrame,
    key: Sequence[str] = tuple(KEY_COLUMNS),
    precedence: Sequence[str] = PRECEDENCE,
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate by ``key``, returning the ``precedence`` columns of the greatest row and any ``extra_aggs``.

    Partial aggregation reduces each task's duplicates of a key to one row before the shuffle,
    so even a key that was loaded millions of times causes no skew.
    """
    aliased_aggs = (agg.alias(name) for name, agg in extra_aggs.items())
    latest_df = rows.groupBy(*key).agg(
        F.max(F.struct(*precedence)).alias("_winner"), *aliased_aggs
    )
    return latest_df.select(*key, "_winner.*", *extra_aggs)


def compacted(bronze: DataFrame) -> DataFrame:
    """Return the latest Bronze row per symbol and raw date string, whether or not it is valid."""
    return get_latest_per_key(bronze).select(*schemas.BRONZE.names)


def to_silver(
    bronze: DataFrame, clock: datetime | None = None, tasks: int = 0
) -> DataFrame:
    """Return the latest valid row per symbol and date. An older valid row takes precedence over a newer invalid one.

    If ``tasks`` is set, rows are repartitioned by symbol into that many partitions, so no series is split.
    Hot symbols are first deduplicated to one row per date to avoid partition skew.
    """
    valid_df = filter_valid_rows(bronze)
    if tasks:
        hot_df, other_df = split_by_hot_keys(
            valid_df.select(*KEY_COLUMNS, *PRECEDENCE), ["symbol"], BUSY_SYMBOL_ROWS
        )
        valid_df = other_df.unionByName(get_latest_per_key(hot_df)).repartition(
            tasks, "symbol"
        )
    return (
        get_latest_per_key(valid_df)
        .withColumn("transformed_at", lineage_timestamp(clock))
        .select(*schemas.SILVER.names)
    )


def silver_closes(bronze: DataFrame) -> DataFrame:
    """Return Silver's symbol, date and close, without shuffling columns that cannot affect the close."""
    return get_latest_per_key(
        filter_valid_rows(bronze), precedence=CLOSE_PRECEDENCE
    ).select(*KEY_COLUMNS, "close")


def invalid_reason() -> Column:
    """Return the reason a Bronze row fails validation, or null if it is valid."""
    return (
        F.when(F.isnull("symbol"), "null_symbol")
        .when(F.isnull(parse_iso_date(F.col("date"))), "bad_date")
        .when(F.expr("close IS NULL OR close <= 0"), "bad_close")
    )


def has_out_of_range_close() -> Column:
    """Return whether a Bronze row passes cleaning but has a close that would block publishing Silver."""
    return invalid_reason().isNull() & ~F.col("close").between(MIN_PRICE, MAX_PRICE)


def dropped_rows(bronze: DataFrame) -> DataFrame:
    """Return every Bronze row that is excluded from Silver, with the ``reason``.

    Rows are ranked in two stages so that no task receives all duplicates of a hot key. The first stage ranks
    within each input chunk. The second ranks the top rows of all chunks together; other rows keep their group.
    """
    labelled_df = bronze.withColumn("reason", invalid_reason())
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS, "_group").orderBy(*map(F.desc, PRECEDENCE))
    )
    superseded_df = (
        labelled_df.filter("reason IS NULL")
        .withColumn("_group", input_chunk_id())
        .withColumn(
            "_group", F.when(row_number == 1, _WINNERS).otherwise(F.col("_group"))
        )
        .withColumn("_kept", (F.col("_group") == _WINNERS) & (row_number == 1))
        .filter("NOT _kept")
        .select(*bronze.columns, F.lit("superseded").alias("reason"))
    )
    return labelled_df.filter("reason IS NOT NULL").union(superseded_df)


def key_bytes() -> Column:
    """Return an aggregate that estimates the broadcast size, in bytes, of the raw bars' symbol and date keys."""
    return F.expr(
        f"coalesce(sum(octet_length(symbol) + octet_length(date) + {_BYTES_PER_ROW}), 0) AS key_bytes"
    )


def anti_join_stored(
    batch: DataFrame, stored_df: DataFrame, batch_key_bytes: int
) -> DataFrame:
    """Return the rows of ``batch`` whose symbol and date are not in ``stored_df``, keeping duplicates in the batch.

    If ``batch_key_bytes`` is within ``BROADCAST_THRESHOLD_BYTES``, the batch keys are broadcast, so the stored table
    is only scanned. A larger batch uses a shuffle join, with stored keys deduplicated and its own hot keys salted.
    """
    if batch_key_bytes <= BROADCAST_THRESHOLD_BYTES:
        existing_keys_df = (
            stored_df.select(*KEY_COLUMNS)
            .join(F.broadcast(batch.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_semi")
            .distinct()
        )
        return batch.join(
            F.broadcast(existing_keys_df), KEY_COLUMNS, "left_anti"
        ).select(*batch.columns)
    existing_keys_df = (
        stored_df.select(*KEY_COLUMNS).distinct().withColumn("_known", F.lit(True))
    )
    return (
        salted_left_join(batch, existing_keys_df, KEY_COLUMNS, input_chunk_id())
        .filter("_known IS NULL")
        .select(*batch.columns)
    )
