"""Skew-resistant alternatives to per-group window functions, using only the DataFrame API.

Each group is split into salt buckets (``_lane``) so that no task has to process a whole group. Rows are aggregated
per bucket, a window combines each group's few partial results, and the result is joined back on group and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate function and its input column. The function must be able to merge its own partial results, as
# min, max and sum can.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    row_key: str,
    aggregates: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Add per-group aggregates to each row, salting by ``row_key``. ``group_cols`` must not contain nulls."""
    salted = df.withColumn(
        "_lane", F.pmod(F.xxhash64(row_key), F.lit(_num_salt_buckets(df)))
    )
    partial_aggs = salted.groupBy(*group_cols, "_lane").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggregates.items())
    )
    group_window = Window.partitionBy(*group_cols)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    # There can be as many groups as rows, so the aggregates must not be broadcast.
    return salted.join(group_aggs.hint("merge"), [*group_cols, "_lane"]).drop("_lane")


def with_group_offsets(
    df: DataFrame, group_col: str, row_key: str, size: Column, seed: int
) -> DataFrame:
    """Add ``offset``, the cumulative ``size`` of the preceding rows in the same group.

    The row order is pseudorandom and depends only on ``row_key``, which must be unique, and ``seed``.
    """
    sort_hash = F.xxhash64(F.lit(seed), row_key)
    # Buckets are contiguous hash ranges, so the number of buckets does not affect the order.
    bucketed = df.withColumn(
        "_lane", F.shiftright(sort_hash, 65 - _num_salt_buckets(df).bit_length())
    )
    bucket_window = Window.partitionBy(group_col).orderBy("_lane")
    bucket_offsets = (
        bucketed.groupBy(group_col, "_lane")
        .agg(F.sum(size).alias("_size"))
        .select(
            group_col,
            "_lane",
            (F.sum("_size").over(bucket_window) - F.col("_size")).alias("_base"),
        )
    )
    running_window = (
        Window.partitionBy(group_col, "_lane")
        .orderBy(sort_hash, row_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("_base") + F.sum(size).over(running_window) - size
    return (
        bucketed.join(bucket_offsets, [group_col, "_lane"])
        .withColumn("offset", offset)
        .drop("_lane", "_base")
    )


def _num_salt_buckets(df: DataFrame) -> int:
    """Return a power of two above the shuffle partition count, so that one group can span all partitions."""
    return (
        2 << int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
    )
