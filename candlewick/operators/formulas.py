"""Define indicators as Spark SQL expressions so that multiple indicators can share window operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

from candlewick.operators.series import SeriesSpec, repartition_by_series, quoted

# Maps new column names to SQL expressions. A leading underscore marks an intermediate column.
Formulas = Mapping[str, str]


@dataclass(frozen=True, kw_only=True)
class Indicator:
    """The SQL formulas for one indicator, grouped into steps that may reference columns from earlier steps.

    Spark adds a window operator, which copies every row, for each ``select`` containing a window function.
    The ``first_windows`` of all indicators therefore share one ``select``, as do their ``second_windows``.

    All formulas can reference ``_value``, the input cast to double. All except ``first_windows`` can also use:

    * ``_position``: the zero-based row index within the series
    * ``_latest``: the value, forward-filled over nulls
    * ``_change``: the difference from the previous non-null value; 0 for the first row and for nulls
    """

    first_windows: Formulas = field(default_factory=dict)
    steps_between: Sequence[Formulas] = ()
    second_windows: Formulas = field(default_factory=dict)
    steps_after: Sequence[Formulas] = ()
    results: Formulas


def with_indicators(
    rows: DataFrame, column: str, series: SeriesSpec, *indicators: Indicator
) -> DataFrame:
    """Compute ``indicators`` on ``column`` and add their result columns, dropping intermediate columns."""
    over_preceding = series.over("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    common_formulas = {
        "_position": f"row_number() {series.over()} - 1",
        "_latest": f"last(_value, true) {series.over('ROWS UNBOUNDED PRECEDING')}",
        "_change": f"coalesce(_value - last(_value, true) {over_preceding}, 0D)",
    }
    results = _merge_formulas(indicator.results for indicator in indicators)
    steps = [
        {"_value": f"double({quoted(column)})"},
        common_formulas
        | _merge_formulas(indicator.first_windows for indicator in indicators),
        *(step for indicator in indicators for step in indicator.steps_between),
        _merge_formulas(indicator.second_windows for indicator in indicators),
        *(step for indicator in indicators for step in indicator.steps_after),
        results,
    ]
    return select_unique_columns(
        reduce(with_formulas, steps, repartition_by_series(rows, series)),
        rows.columns,
        results,
    )


def with_formulas(rows: DataFrame, formulas: Formulas) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    if not formulas:
        return rows
    replaced_columns = ", ".join(
        quoted(name) for name in rows.columns if name in formulas
    )
    passthrough_sql = f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"
    return rows.selectExpr(
        passthrough_sql, *(f"{sql} AS {quoted(name)}" for name, sql in formulas.items())
    )


def select_unique_columns(rows: DataFrame, *column_groups: Iterable[str]) -> DataFrame:
    """Select the named columns in order, skipping duplicate names."""
    return rows.selectExpr(
        *dict.fromkeys(quoted(name) for group in column_groups for name in group)
    )


def double_literal(value: float) -> str:
    """Format a number as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def validate_periods(periods: Iterable[int]) -> None:
    """Raise ``ValueError`` unless ``periods`` is non-empty and contains only positive integers."""
    periods = list(periods)
    if not periods or any(
        not isinstance(period, int) or period < 1 for period in periods
    ):
        raise ValueError(f"periods must be positive integers, not {periods}")


def _merge_formulas(groups: Iterable[Formulas]) -> dict[str, str]:
    return {name: sql for formulas in groups for name, sql in formulas.items()}
