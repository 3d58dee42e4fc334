"""Detect stale series and gaps in the price history, and build the backfill requests that fill them."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import DAILY
from candlewick.schemas import KEY_COLUMNS

# The API returns at most this many bars per date-range request and silently drops the rest.
BARS_PER_REQUEST = 500
# Holidays are inlined as a literal in the query plan. This limit allows ten a year for ten thousand years.
MAX_HOLIDAYS = 100_000
_REFERENCE_MONDAY = "DATE '1970-01-05'"


def find_lagging_symbols(silver_df: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Return the watchlist symbols with no bar on Silver's latest date, and how many days they are behind."""
    last_dates_df = silver_df.groupBy("symbol").agg(F.max("date").alias("last_date"))
    latest_date = silver_df.agg(F.max("date")).scalar()
    return (
        watchlist_df.select("symbol")
        .join(last_dates_df, "symbol", "left")
        .withColumn("days_behind", F.datediff(latest_date, "last_date"))
        .filter("days_behind IS NULL OR days_behind > 0")
    )


def find_trading_day_gaps(
    silver_df: DataFrame, watchlist_df: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the ranges of missing trading days between consecutive bars of each watchlist symbol."""
    date_pairs_df = silver_df.select(*KEY_COLUMNS).withColumn(
        "previous", F.lag("date").over(DAILY.window)
    )
    gaps_df = _TradingCalendar(holidays).spans(
        _with_missing_days(date_pairs_df, watchlist_df)
    )
    return gaps_df.selectExpr(
        "symbol", "start_date AS gap_start", "end_date AS gap_end", "missing_days"
    )


def build_backfill_requests(
    silver_df: DataFrame,
    watchlist_df: DataFrame,
    holidays: DataFrame,
    since: date,
    through: date,
    bars_per_request: int = BARS_PER_REQUEST,
) -> DataFrame:
    """Build date-range requests that cover each watchlist symbol's missing trading days up to ``through``.

    A symbol is backfilled from its first bar, or from ``since`` if it has no bars. Nearby missing days
    are combined into one request, and no request spans more than ``bars_per_request`` weekdays.
    """
    if bars_per_request < 5:
        raise ValueError("a request must be able to hold a week of bars")
    days_per_page = bars_per_request // 5 * 7
    # Add a sentinel bar on the day after ``through``, so that trailing missing days are detected as a gap.
    sentinel_date = F.lit(through + timedelta(days=1))
    bars_df = (
        silver_df.filter(F.col("date") < sentinel_date)
        .select(*KEY_COLUMNS)
        .union(watchlist_df.select("symbol", sentinel_date))
    )
    default_previous = F.when(F.col("date") == sentinel_date, since - timedelta(days=1))
    date_pairs_df = bars_df.withColumn(
        "previous", F.coalesce(F.lag("date").over(DAILY.window), default_previous)
    )
    first_page, last_page = (
        F.floor(F.datediff(F.lit(through), day) / days_per_page)
        for day in ("end_date", "start_date")
    )
    page_end = F.date_sub(F.lit(through), (F.col("page") * days_per_page).cast("int"))
    paged_gaps_df = (
        _with_missing_days(date_pairs_df, watchlist_df)
        .withColumn("page", F.explode(F.sequence(first_page, last_page)))
        .withColumn(
            "start_date",
            F.greatest("start_date", F.date_sub(page_end, days_per_page - 1)),
        )
        .withColumn("end_date", F.least("end_date", page_end))
    )
    agg_exprs = (
        "min(start_date) AS start_date",
        "max(end_date) AS end_date",
        "int(sum(missing_days)) AS missing_days",
    )
    return (
        _TradingCalendar(holidays)
        .spans(paged_gaps_df)
        .groupBy("symbol", "page")
        .agg(*map(F.expr, agg_exprs))
        .drop("page")
    )


def _with_missing_days(date_pairs_df: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Return the ``start_date`` to ``end_date`` range strictly between ``previous`` and ``date`` for watchlist symbols."""
    gaps_df = date_pairs_df.filter("datediff(date, previous) > 1").join(
        watchlist_df, "symbol", "left_semi"
    )
    return gaps_df.selectExpr(
        "symbol", "previous + 1 AS start_date", "date - 1 AS end_date"
    )


class _TradingCalendar:
    """Maps trading days to consecutive indices, so the cost of measuring a gap is independent of its length."""

    def __init__(self, holidays: DataFrame):
        weekday_holidays_df = (
            holidays.filter("weekday(holiday_date) < 5")
            .selectExpr(_weekdays_before_sql("holiday_date"))
            .distinct()
        )
        holiday_indices = sorted(
            index for (index,) in weekday_holidays_df.take(MAX_HOLIDAYS + 1)
        )
        if len(holiday_indices) > MAX_HOLIDAYS:
            raise ValueError(f"a calendar has at most {MAX_HOLIDAYS} holidays")
        self._holidays = f"from_json('{holiday_indices}', 'array<long>')"

    def spans(self, ranges_df: DataFrame) -> DataFrame:
        """Trim each date range to its first and last trading day and count its trading days. Drop ranges with none."""
        return (
            ranges_df.withColumn("first", F.expr(_weekdays_before_sql("start_date")))
            .withColumn("stop", F.expr(_weekdays_before_sql("end_date + 1")))
            .filter("first < stop")
            .withColumns(
                {name: self._open_days_before(name) for name in ("first", "stop")}
            )
            .filter("first < stop")
            .withColumns(
                {
                    "start_date": self._open_day("first"),
                    "end_date": self._open_day("stop - 1"),
                }
            )
            .withColumn("missing_days", F.expr("int(stop - first)"))
        )

    def _open_days_before(self, weekday_index: str) -> Column:
        return F.expr(
            f"{weekday_index} - size(filter({self._holidays}, holiday -> holiday < {weekday_index}))"
        )

    def _open_day(self, trading_day_index: str) -> Column:
        weekday_index = F.expr(
            f"{trading_day_index} + size(filter({self._holidays}, (holiday, at) -> holiday - at <= {trading_day_index}))"
        )
        return F.date_add(
            F.expr(_REFERENCE_MONDAY),
            (weekday_index + 2 * F.floor(weekday_index / 5)).cast("int"),
        )


def _weekdays_before_sql(day: str) -> str:
    return f"5 * floor(datediff({day}, {_REFERENCE_MONDAY}) / 7) + least(weekday({day}), 5)"
