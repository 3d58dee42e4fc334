"""Tests for the gap, revision and checksum reconciliation reports. Day 0 is a Wednesday."""

import random
from itertools import groupby

import pytest

from candlewick import schemas
from candlewick.operators import coverage, quality, revisions
from tests.building import CLOSES_SCHEMA, make_bar, bronze, day, hour, table, watchlist
from tests.comparing import assert_same_rows, collect_rows


def make_bars_on_days(spark, **days_by_symbol):
    return table(
        spark,
        CLOSES_SCHEMA,
        [
            (symbol, day(i), 1.0)
            for symbol, offsets in days_by_symbol.items()
            for i in offsets
        ],
    )


def holidays(spark, *days):
    return table(spark, schemas.MARKET_HOLIDAYS, [(day(i), None) for i in days])


def test_gap_detection_ignores_weekends_holidays_and_symbols_not_on_watchlist(spark):
    silver_df = make_bars_on_days(spark, A=[0, 2, 6, 14], OTHER=[0, 30])
    gaps_df = coverage.find_trading_day_gaps(
        silver_df, watchlist(spark, "A"), holidays(spark, 5, 8)
    )
    assert_same_rows(gaps_df, [("A", day(1), day(1), 1), ("A", day(7), day(13), 4)])


def test_backfill_requests_are_paginated_and_cover_gaps_stale_and_missing_symbols(
    spark,
):
    silver_df = make_bars_on_days(
        spark, GAPS=[0, 2, 5, 6, 7, 9, 13], STALE=[6], WHOLE=[12, 13, 40], OTHER=[0]
    )
    watchlist_df = watchlist(spark, "GAPS", "STALE", "WHOLE", "NEW")
    requests_df = coverage.build_backfill_requests(
        silver_df,
        watchlist_df,
        holidays(spark, 9),
        since=day(5),
        through=day(13),
        bars_per_request=5,
    )
    expected = [
        ("GAPS", 1, 1, 1),
        ("GAPS", 8, 12, 2),
        ("STALE", 7, 13, 4),
        ("NEW", 5, 6, 2),
        ("NEW", 7, 13, 4),
    ]
    assert_same_rows(
        requests_df,
        [
            (symbol, day(first), day(last), days)
            for symbol, first, last, days in expected
        ],
    )


@pytest.mark.parametrize("loads_per_slice", [100, 1], ids=["whole", "sliced"])
def test_reverting_to_earlier_close_creates_new_version(spark, loads_per_slice):
    loads = [
        (0, 5.0),
        (0.5, 5.0),
        (1, 5.0),
        (1.5, 6.0),
        (2, 6.0),
        (3, 6.0),
        (9, 5.0),
        (9.25, 7.0),
    ]
    rows = [make_bar("A", 1, close, load_hour) for load_hour, close in loads * 2] + [
        make_bar("A", 2, 5.0, 0),
        make_bar("A", 2, 5.0, 4),
    ]
    versions_df = revisions.close_versions(bronze(spark, rows), loads_per_slice).drop(
        *schemas.KEY_COLUMNS
    )
    expected = [
        (5.0, hour(0), hour(1.5)),
        (6.0, hour(1.5), hour(9)),
        (5.0, hour(9), hour(9.25)),
        (7.0, hour(9.25), None),
    ]
    assert_same_rows(
        versions_df, [(number, *version) for number, version in enumerate(expected, 1)]
    )


def test_versions_of_frequently_reloaded_bar_are_contiguous_across_slices(spark):
    rng = random.Random(4)
    closes = [
        close
        for _ in range(300)
        for close in [rng.choice([5.0, 6.0, 7.0])] * rng.choice([1, 2, 40])
    ]
    bronze_df = bronze(
        spark,
        [make_bar("A", 1, close, load_hour) for load_hour, close in enumerate(closes)],
    )
    starts = [
        next(run)[0] for _, run in groupby(enumerate(closes), key=lambda load: load[1])
    ]
    ends = [*map(hour, starts[1:]), None]
    expected = [
        (i + 1, closes[start], hour(start), ends[i]) for i, start in enumerate(starts)
    ]
    assert_same_rows(
        revisions.close_versions(bronze_df, loads_per_slice=100).drop(
            *schemas.KEY_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("copy", "identical"),
    [
        ([(2, 3), (None, 1), (2, 3)], True),
        ([(1, None), (2, 3), (2, 3)], False),
        ([(None, 1), (None, 1), (2, 3)], False),
        ([(None, 1)], False),
    ],
    ids=["reordered", "null moved", "other row doubled", "pair lost"],
)
def test_checksums_match_only_with_same_rows_and_duplicate_counts(
    spark, copy, identical
):
    source_df = table(
        spark, "a int, b int, unexported int", [(None, 1, 7), (2, 3, 8), (2, 3, 9)]
    )
    assert collect_rows(
        quality.compare_checksums(source_df, table(spark, "a int, b int", copy))
    ) == [(3, len(copy), identical)]
