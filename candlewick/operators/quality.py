"""Data quality reports for issues the audits do not catch: inconsistent bars and rows lost between tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.audits import row_count_subquery
from candlewick.schemas import KEY_COLUMNS

# A vwap of 0 means that the feed did not supply one.
VIOLATION_CONDITIONS = {
    "missing_value": "open IS NULL OR high IS NULL OR low IS NULL OR volume IS NULL",
    "negative_volume": "volume < 0",
    "high_below_low": "high < low",
    "open_outside_range": "open < low OR open > high",
    "close_outside_range": "close < low OR close > high",
    "vwap_outside_range": "vwap != 0 AND (vwap < low OR vwap > high)",
}


def bar_faults(silver: DataFrame) -> DataFrame:
    """Return one row per bar and matching condition in ``VIOLATION_CONDITIONS``."""
    violations = F.array(
        *(
            F.when(F.expr(condition), name)
            for name, condition in VIOLATION_CONDITIONS.items()
        )
    )
    return silver.select(*KEY_COLUMNS, F.explode(violations).alias("fault")).filter(
        "fault IS NOT NULL"
    )


def compare_checksums(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return a single row indicating whether ``source`` and ``target`` have identical rows in ``target``'s columns.

    The comparison uses an order-independent checksum, so neither table is shuffled.
    """
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = (
        F.xxhash64(*target.columns, *map(F.isnull, target.columns))
        .cast("decimal(20, 0)")
        .alias("row_hash")
    )
    hashes = source.select(row_hash, F.lit(1).alias("side")).union(
        target.select(row_hash, F.lit(-1))
    )
    return hashes.selectExpr(
        "count_if(side = 1) AS source_rows",
        "count_if(side = -1) AS copy_rows",
        "coalesce(sum(side) = 0 AND sum(side * row_hash) = 0, true) AS identical",
    )


def reconcile_layers(source: DataFrame, layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return input, output and dropped row counts and distinct symbols for each successive layer after ``source``."""
    layer_reports = []
    for name, (input_df, output_df) in zip(
        layers, pairwise([source, *layers.values()]), strict=True
    ):
        counts = output_df.selectExpr(
            "count(*) AS rows_out", "count(DISTINCT symbol) AS symbols"
        )
        layer_reports.append(
            counts.withColumns(
                {"layer": F.lit(name), "rows_in": row_count_subquery(input_df)}
            )
        )
    report = reduce(DataFrame.union, layer_reports)
    return report.selectExpr(
        "layer", "rows_in", "rows_out", "rows_in - rows_out AS dropped", "symbols"
    )
