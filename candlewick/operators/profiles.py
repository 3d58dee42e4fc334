"""Profile entire layers using fixed-size, mergeable sketches to avoid shuffling rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import date_in_zone

PROFILE_COLUMNS = ("close", "rsi_14", "macd_histogram")
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def monthly_quantiles(
    rows: DataFrame,
    measures: Sequence[str] = PROFILE_COLUMNS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the non-null count and approximate ``QUANTILES`` per month and measure, accurate to ``rank_error``."""
    month_df = rows.select(F.trunc("date", "month").alias("month_start"), *measures)
    unpivoted = month_df.unpivot(
        "month_start", list(measures), "measure", "value"
    ).filter("value IS NOT NULL")
    approx_quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), int(1 / rank_error)
    )
    profile = unpivoted.groupBy("month_start", "measure").agg(
        F.count("*").alias("value_count"), approx_quantiles.alias("found")
    )
    return profile.withColumns(
        {name: F.get("found", index) for index, name in enumerate(QUANTILES)}
    ).drop("found")


def load_coverage(bronze: DataFrame, precision: int = 14) -> DataFrame:
    """Return row counts and approximate distinct symbols and bars per UTC ingestion month, plus an ``all`` total.

    The HyperLogLog sketches have ``2^precision`` registers; the default gives a standard error below 1%.
    """
    load_month = F.substring(date_in_zone(F.col("ingested_at")).cast("string"), 1, 7)
    monthly_sketches = (
        bronze.filter("symbol IS NOT NULL AND date IS NOT NULL")
        .groupBy(load_month.alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("symbol"), precision).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64("symbol", "date"), precision).alias("keys"),
        )
    )
    # This placeholder ensures that the 'all' row is present even when the input is empty.
    empty_total = bronze.sparkSession.sql(
        "SELECT 'all', 0L, binary(NULL), binary(NULL)"
    )
    return (
        monthly_sketches.selectExpr(
            "explode(array(month, 'all')) AS load_month", "row_count", "symbols", "keys"
        )
        .union(empty_total)
        .groupBy("load_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols", True)).alias(
                "symbol_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("keys", True)).alias("key_estimate"),
        )
    )
