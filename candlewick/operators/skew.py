"""Data skew handling: keep tasks balanced when a few hot keys hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import quoted

# Cap the number of hot keys to bound the broadcast size. Any key past the cap has under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Row count above which a key is considered hot.
ROWS_PER_SLICE = 100_000
# Slices per hot key: the maximum when salting, and the exact number when range partitioning.
MAX_SLICES, ORDERED_SLICES = 4_096, 1_024
CHUNK_ROWS = 10_000


def input_chunk_id() -> Column:
    """Return an ID for each chunk of ``CHUNK_ROWS`` rows of a stored table, so even exact duplicates can be salted.

    Scan order is deterministic, so a retried task produces the same IDs.
    """
    return F.expr(f"monotonically_increasing_id() DIV {CHUNK_ROWS}")


def salted_left_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_source: Column,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Left join ``skewed_df`` to ``lookup_df`` on ``join_keys``, salting hot keys to spread them across tasks.

    Rows with a hot key are assigned to slices by hashing ``salt_source``, and the matching lookup rows are
    replicated to every slice. Other keys join as usual. Adaptive query execution alone misses this skew
    when the join input is small and the expensive work happens downstream.
    """
    hot_keys_df = _find_hot_keys(skewed_df, join_keys, rows_per_slice)
    num_slices = F.expr(
        f"int(least(ceil(coalesce(_rows, 1) / {rows_per_slice}), {MAX_SLICES}))"
    )

    def with_hot_key_counts(df: DataFrame) -> DataFrame:
        return _with_key_hash(df, join_keys).join(
            F.broadcast(hot_keys_df), "_key_hash", "left"
        )

    salted_df = with_hot_key_counts(
        skewed_df.withColumn("_spread", F.hash(salt_source))
    )
    salted_df = salted_df.select(
        *skewed_df.columns, F.pmod("_spread", num_slices).alias("_slice")
    )
    replicated_df = with_hot_key_counts(lookup_df).select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("_slice"),
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, "_slice"], "left"
    ).drop("_slice")


def with_ordered_slices(
    df: DataFrame,
    key_columns: Sequence[str],
    order_column: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add a ``slice`` column that range partitions each hot key by the quantiles of ``order_column``.

    All other keys get slice 0. Within a key, ``slice`` is non-decreasing in ``order_column``, so window
    functions can run per slice and their results can be combined afterwards.
    """
    hashed_df = _with_key_hash(df, key_columns)
    percentiles = F.expr(
        f"array({', '.join(str(i / ORDERED_SLICES) for i in range(1, ORDERED_SLICES))})"
    )
    boundaries_df = (
        hashed_df.join(
            F.broadcast(_find_hot_keys(df, key_columns, rows_per_slice)),
            "_key_hash",
            "left_semi",
        )
        .groupBy("_key_hash")
        .agg(F.percentile_approx(order_column, percentiles).alias("_cuts"))
    )
    sliced_df = hashed_df.join(
        F.broadcast(boundaries_df), "_key_hash", "left"
    ).withColumn("slice", F.lit(0))
    # Binary search for the number of boundaries below the row's value.
    step = ORDERED_SLICES
    while step := step // 2:
        is_above_boundary = f"get(_cuts, slice + {step - 1}) < {quoted(order_column)}"
        sliced_df = sliced_df.withColumn(
            "slice", F.expr(f"slice + if({is_above_boundary}, {step}, 0)")
        )
    return sliced_df.select(*df.columns, "slice")


def split_by_hot_keys(
    df: DataFrame, key_columns: Sequence[str], min_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of the hottest keys with more than ``min_rows`` rows, and all other rows.

    Only the per-key counts are shuffled.
    """
    flagged_df = _with_key_hash(df, key_columns).join(
        F.broadcast(_find_hot_keys(df, key_columns, min_rows)), "_key_hash", "left"
    )
    return flagged_df.filter("_rows IS NOT NULL").select(
        *df.columns
    ), flagged_df.filter("_rows IS NULL").select(*df.columns)


def _find_hot_keys(
    df: DataFrame, key_columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Return the hashes of the hottest keys, with their row counts in ``_rows``."""
    key_counts_df = (
        _with_key_hash(df, key_columns)
        .groupBy("_key_hash")
        .agg(F.count("*").alias("_rows"))
    )
    return (
        key_counts_df.filter(F.col("_rows") > min_rows)
        .orderBy(F.desc("_rows"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def _with_key_hash(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.withColumn("_key_hash", F.xxhash64(*key_columns))
