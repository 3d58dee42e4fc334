"""Data quality checks and the check suites that validate each layer.

The table is aggregated once into a per-symbol summary, from which every check in a suite derives its totals
and missing symbols. A whole suite therefore costs one scan and shuffles one row per symbol per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.cleaning import MAX_PRICE, MIN_PRICE
from candlewick.operators.series import quoted

# An audit takes the DataFrame to validate and returns one row per check, with check_name, passed and message.
Audit = Callable[[DataFrame], DataFrame]

MAX_MISSING_EXAMPLES = 10
# Relative tolerance on the bounds of computed columns, so that floating-point rounding never blocks a layer.
FLOAT_TOLERANCE = 1e-12

_ROW_COUNT_AGG = {"_rows": "count(*)"}
_TOTAL_ROWS_SQL = "coalesce(sum(_rows), 0)"


@dataclass(frozen=True)
class Check:
    """A data quality check evaluated on the per-symbol summary.

    ``parts`` are named SQL aggregates computed per symbol. The ``Column`` fields combine those partial aggregates.
    If ``expected`` is set, the summary also has a row for each of its symbols, flagged ``_expected``.
    """

    name: str
    passed: Column
    observed: Column
    message: Column
    parts: Mapping[str, str] = field(default_factory=dict)
    extremes: tuple[Column, Column] | None = None
    expected: DataFrame | None = None

    def result(self) -> Column:
        """Return the check's result row as a single struct aggregate."""
        min_value, max_value = self.extremes or [F.lit(None).cast("double")] * 2
        return F.struct(
            F.lit(self.name).alias("check_name"),
            self.passed.alias("passed"),
            self.observed.alias("observed"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            self.message.alias("message"),
        )


def run_checks(
    rows: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per check, or per check and ``by`` group. A failed check does not stop the others."""
    watchlist_dfs = [check.expected for check in checks if check.expected is not None]
    if not checks or len(watchlist_dfs) > (0 if by else 1):
        raise ValueError(
            "an audit needs a check, and can test completeness only once and only of a whole table"
        )
    partial_aggs = _ROW_COUNT_AGG | {
        name: sql for check in checks for name, sql in check.parts.items()
    }
    summary_df = rows.groupBy(*by, "symbol").agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in partial_aggs.items())
    )
    for watchlist_df in watchlist_dfs:
        expected_df = (
            watchlist_df.select("symbol")
            .distinct()
            .withColumn("_expected", F.lit(True))
        )
        summary_df = summary_df.join(expected_df, "symbol", "full")
    results_df = summary_df.groupBy(*by).agg(
        F.array(*(check.result() for check in checks)).alias("_results")
    )
    return results_df.select(*by, F.inline("_results"))


def build_audit(checks: Sequence[Check]) -> Audit:
    """Return an audit function that runs ``checks``."""
    return partial(run_checks, checks=checks)


def min_rows(minimum: int | Column = 1) -> Check:
    """Check that there are at least ``minimum`` rows."""
    row_count = F.expr(_TOTAL_ROWS_SQL)
    message = F.format_string("%d rows, at least %d needed", row_count, F.lit(minimum))
    return Check("row_count", row_count >= minimum, row_count, message)


def row_count_equals(expected: int | Column) -> Check:
    """Check that the row count equals ``expected``: a number, an aggregate over ``parts`` or a scalar subquery."""
    row_count = F.expr(_TOTAL_ROWS_SQL)
    message = F.format_string(
        "%d rows where %d are expected", row_count, F.lit(expected)
    )
    return Check("row_count_matches", row_count == expected, row_count, message)


def no_nulls(column: str) -> Check:
    """Check that ``column`` has no nulls. NaN and empty strings do not count as null."""
    agg_name = f"_nulls_{column}"
    null_count = F.expr(f"coalesce(sum({quoted(agg_name)}), 0)")
    message = F.format_string("%s is null in %d rows", F.lit(column), null_count)
    return Check(
        f"no_nulls_{column}",
        null_count == 0,
        null_count,
        message,
        {agg_name: f"count_if({quoted(column)} IS NULL)"},
    )


def in_range(column: str, low: float, high: float, rel_tol: float = 0.0) -> Check:
    """Check that all non-null values of ``column`` are within ``[low, high]``. NaN exceeds every bound."""
    partial_aggs = {
        f"_{func}_{column}": f"{func}(double({quoted(column)}))"
        for func in ("count", "min", "max")
    }
    count_col, min_col, max_col = map(quoted, partial_aggs)
    count = F.expr(f"coalesce(sum({count_col}), 0)")
    min_value = F.min(min_col)
    max_value = F.max(max_col)
    is_in_range = (min_value >= low - abs(low) * rel_tol) & (
        max_value <= high + abs(high) * rel_tol
    )
    template = f"%s runs from %.4f to %.4f; allowed are {low:.15g} to {high:.15g}"
    range_message = F.format_string(template, F.lit(column), min_value, max_value)
    message = F.when(count > 0, range_message).otherwise(f"{column} has no values")
    return Check(
        f"range_{column}",
        F.coalesce(is_in_range, F.lit(True)),
        count,
        message,
        partial_aggs,
        (min_value, max_value),
    )


def symbols_complete(watchlist_df: DataFrame) -> Check:
    """Check that every watchlist symbol appears on at least one date. Extra symbols are allowed."""
    is_missing = "_expected AND _rows IS NULL"
    missing_count = F.expr(f"count_if({is_missing})")
    # Take at most one example per hash bucket, so the list stays bounded however many symbols are missing.
    bucket = f"pmod(hash(symbol), {MAX_MISSING_EXAMPLES})"
    example_aggs = (
        f"min(if({is_missing} AND {bucket} = {i}, symbol, NULL))"
        for i in range(MAX_MISSING_EXAMPLES)
    )
    examples = F.expr(f"array_join(sort_array(array({', '.join(example_aggs)})), ', ')")
    failure_message = F.format_string(
        "%d expected symbols are missing, among them %s", missing_count, examples
    )
    message = F.when(missing_count > 0, failure_message).otherwise(
        "no expected symbol is missing"
    )
    return Check(
        "symbols_complete",
        missing_count == 0,
        missing_count,
        message,
        expected=watchlist_df,
    )


def row_count_subquery(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for checks that compare against another table."""
    return rows.groupBy().count().scalar()


def bar_checks() -> list[Check]:
    """Return the checks for any set of cleaned bars: non-null key and close, and close within the price bounds."""
    return [
        *map(no_nulls, ("symbol", "date", "close")),
        in_range("close", MIN_PRICE, MAX_PRICE),
    ]


def indicator_checks() -> list[Check]:
    """Return the checks for any set of Gold rows: RSI and moving average within their valid ranges."""
    return [
        in_range("rsi_14", 0, 100, FLOAT_TOLERANCE),
        in_range("sma_20", MIN_PRICE, MAX_PRICE, FLOAT_TOLERANCE),
    ]


def silver_checks(watchlist_df: DataFrame) -> list[Check]:
    """Return the checks that the full Silver table must pass before it is published."""
    return [min_rows(1), symbols_complete(watchlist_df), *bar_checks()]


def gold_checks(watchlist_df: DataFrame, silver_row_count: int | Column) -> list[Check]:
    """Return the checks that the full Gold table must pass before it is published."""
    return [
        row_count_equals(silver_row_count),
        symbols_complete(watchlist_df),
        *indicator_checks(),
    ]


def signal_checks(watchlist_df: DataFrame, gold_row_count: int | Column) -> list[Check]:
    """Return the checks that the full Signals table must pass before it is published."""
    return [
        min_rows(gold_row_count),
        symbols_complete(watchlist_df),
        in_range("signal_strength", -1, 1),
    ]


def delivery_checks() -> list[Check]:
    """Return the checks that a raw batch passes if cleaning will drop none of its bars as null or duplicate."""
    no_duplicates = replace(
        row_count_equals(F.expr("coalesce(sum(_days), 0)")),
        parts={"_days": "count(DISTINCT struct(date))"},
    )
    return [*bar_checks(), no_duplicates]
