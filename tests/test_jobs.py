from datetime import date

import pytest

from candlewick import schemas
from candlewick.operators.indicators import to_gold
from candlewick.plans import loading
from candlewick.plans.loading import LoadResult
from tests.building import (
    make_bar,
    bronze,
    daily_response,
    day,
    hour,
    to_epoch_millis,
    make_range_response,
    table,
    watchlist,
)
from tests.comparing import assert_same_rows

YESTERDAY = date(2025, 12, 31)
HISTORY_BARS = [
    make_bar("A", 1, 10.0),
    make_bar("A", 1, 10.5, loaded=1),
    make_bar("A", 2, 11.0),
    make_bar("B", 1, 5.0),
]


def make_daily_responses(spark, **closes):
    rows = [
        daily_response(i, symbol, str(YESTERDAY), {"close": closes[symbol]})
        for i, symbol in enumerate(closes)
    ]
    return table(spark, schemas.DAILY_RESPONSES, rows)


def make_range_responses(spark, *dates):
    results = [{"t": to_epoch_millis(bar_date), "c": 12} for bar_date in dates]
    return table(spark, schemas.RANGE_RESPONSES, [make_range_response(1, "A", results)])


def list_tables(lake):
    return [*lake.layers, *lake.facts]


def test_insert_bars_is_idempotent_and_first_write_wins(spark, lake):
    assert loading.insert_bars(
        lake, bronze(spark, [make_bar("A", 1, 10.0)])
    ) == LoadResult(offered=1, refused=0, inserted=1)
    batch_df = bronze(
        spark, [make_bar("A", 1, 99.0), make_bar("A", 2, 12.0), make_bar(None, 2, 1.0)]
    )
    assert loading.insert_bars(lake, batch_df) == LoadResult(
        offered=3, refused=1, inserted=1
    )
    assert loading.insert_bars(lake, batch_df) == LoadResult(
        offered=3, refused=1, inserted=0
    )
    assert_same_rows(lake.bronze.read().select("close"), [(10.0,), (12.0,)])


def test_day_without_bars_writes_nothing_and_reports_skipped_symbols(spark, lake):
    events = []
    result = loading.load_day(
        lake,
        make_daily_responses(spark, A="n/a"),
        watchlist(spark, "A"),
        clock=hour(0),
        report=events.append,
    )
    assert result == LoadResult(0, 0, 0)
    assert not lake.root.exists()
    assert (
        events[0].subject,
        events[0].facts["fetched"],
        events[0].facts["skipped_symbols"],
    ) == ("2025-12-31", 0, 1)


def test_catch_up_is_idempotent(spark, lake):
    results = [
        loading.load_all_run_dates(
            lake, make_daily_responses(spark, A=1, B="n/a")
        ).first()
        for _ in range(2)
    ]
    assert [tuple(row)[1:] for row in results] == [
        (2, 1, 1, "loaded"),
        (2, 1, 0, "unchanged"),
    ]
    assert lake.bronze.read().count() == 1


def test_backfill_and_daily_load_store_the_same_bar(spark, lake, monthly_lake):
    loading.load_day(
        lake, make_daily_responses(spark, A=12), watchlist(spark), clock=hour(0)
    )
    loading.load_ranges(monthly_lake, make_range_responses(spark, YESTERDAY), hour(0))
    assert_same_rows(lake.bronze.read(), monthly_lake.bronze.read())


def test_every_skipped_symbol_is_listed(spark, lake):
    missing_symbols = [f"GONE{i}" for i in range(25)]
    events = []
    responses_df = table(
        spark,
        schemas.DAILY_RESPONSES,
        [daily_response(1, "A", str(day(1)), {"close": 5})],
    )
    for _ in range(2):
        result = loading.load_day(
            lake,
            responses_df,
            watchlist(spark, "A", *missing_symbols),
            day(1),
            report=events.append,
        )
    assert events[0].facts["skipped_symbols"] == 25
    for skipped_df in (
        result.skipped,
        spark.read.parquet(events[0].facts["listed_in"]),
    ):
        assert_same_rows(skipped_df, [(symbol,) for symbol in missing_symbols])
