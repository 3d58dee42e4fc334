"""Global row numbers and running totals without a single-partition window.

Both range-partition the data, compute within each partition, and add the total of all preceding partitions.
Only the per-partition totals are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.sources.folders import checkpoint, materialize

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], max_partitions: int = 100_000
) -> DataFrame:
    """Sort ``df`` and prepend a consecutive ``row_no`` column starting at 1.

    The sorted partitions are checkpointed, so the numbering is deterministic across task retries.
    """
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > max_partitions:
        sorted_df = checkpoint(
            df.repartitionByRange(max_partitions, *order_by).sortWithinPartitions(
                *order_by
            )
        )
    else:
        sorted_df = checkpoint(df.orderBy(*order_by))
    partition_sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    local_row_no = (
        F.monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1) + 1
    )
    return sorted_df.select(
        (
            _partition_offset(F.spark_partition_id(), partition_sizes, "bigint")
            + local_row_no
        ).alias("row_no"),
        "*",
    )


def with_running_totals(daily_df: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """Add a running sum per output name and source column in ``totals``. Requires one row per ``date`` and no nulls."""
    daily_df = materialize(daily_df)
    year = F.year("date")
    yearly_df = daily_df.groupBy(year.alias("_year")).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    yearly_rows = yearly_df.collect()
    year_window = (
        Window.partitionBy(year)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {}
    for name, column in totals.items():
        data_type = yearly_df.schema[name].dataType.simpleString()
        offset = _partition_offset(
            year, {row["_year"]: row[name] for row in yearly_rows}, data_type
        )
        running_sums[name] = offset + F.sum(column).over(year_window)
    return daily_df.withColumns(running_sums)


def _partition_offset(
    partition_id: Column, totals: Mapping[int, float], data_type: str
) -> Column:
    """Return the sum of ``totals`` over all partitions with an ID lower than ``partition_id``."""
    min_id = min(totals, default=0)
    max_id = max(totals, default=0)
    offsets = list(
        accumulate((totals.get(i, 0) for i in range(min_id, max_id)), initial=0)
    )
    # Encode the offsets as JSON so the query plan holds a single literal, however many there are.
    return F.get(
        F.from_json(F.lit(json.dumps(offsets)), f"array<{data_type}>"),
        partition_id - min_id,
    )
