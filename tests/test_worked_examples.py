"""Test queries on small synthetic market datasets against hand-calculated results.

In March 2026, ``A`` closes at 10, 8, 10, 20 and 20. Its RSI is null, 0, 50, 600/7 and 600/7, and its MACD line has a
bullish crossover on the fourth bar, so its composite signals are neutral, buy, neutral, neutral, sell. ``B`` stays at
50 for five bars and then falls to 44, below its lower Bollinger Band of 49 - 2 * sqrt(6). ``a`` falls by 20% on the
same day as ``A``. ``C`` has a single bar with inconsistent OHLC values.
"""

import math
import statistics
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pytest

from candlewick.queries.catalog import discover_queries
from tests.building import (
    make_bar,
    daily_response,
    to_epoch_millis,
    make_range_response,
    write_inputs,
)
from tests.comparing import assert_same_rows

UP, DOWN, NONE = "bullish", "bearish", "neutral"
HIGH_RSI = 600 / 7


def march(number):
    return date(2026, 3, number)


def make_bar_series(symbol, dates, closes, loaded=0):
    return [
        make_bar(symbol, str(day), float(close), loaded)
        for day, close in zip(dates, closes, strict=True)
    ]


def date_range_ending_on(end_date, num_days):
    return [end_date - timedelta(days=offset) for offset in reversed(range(num_days))]


def view(view_id, symbol, preset, day):
    return (
        view_id,
        symbol,
        preset,
        datetime(day.year, day.month, day.day, 23, 59, tzinfo=UTC),
    )


MARKET_DATASETS = {
    "march": {
        "bronze_bars": [
            *make_bar_series("A", map(march, (5, 6, 9, 10, 13)), (10, 8, 10, 20, 20))
            * 2,
            *make_bar_series(
                "B", map(march, (2, 3, 4, 5, 6, 9)), (50, 50, 50, 50, 50, 44)
            ),
            *make_bar_series("a", map(march, (5, 6, 9)), (5, 4, 0)),
            make_bar("C", "2026-03-13", 7.0, open=None, high=6.0, low=8.0, volume=-1),
        ],
        "watchlist": [("A",), ("B",), ("GONE",)],
        "chart_requests": [
            *[view(1, "A", "1M", date(2026, 4, 9))] * 2,
            view(2, "A", "1M", date(2026, 4, 12)),
            view(3, "A", "1m", march(14)),
            view(4, None, None, march(14)),
        ],
        "daily_responses": [
            daily_response(1, "A", "2026-03-13", {}),
            daily_response(2, "A", "2026-03-13", {"close": 1}),
            daily_response(3, "B", "2026-03-13", "{", fetched=1),
            daily_response(4, "B", "2026-03-13", {}, 404, fetched=1),
            daily_response(5, "B", "2026-03-13", None, None, fetched=0),
            daily_response(6, "A", "2026-03-08", {}, 403),
        ],
        "range_responses": [
            make_range_response(
                1,
                "A",
                [{"t": to_epoch_millis(march(day)), "c": 1} for day in (2, 2, 4)]
                + [None],
            ),
            make_range_response(2, "A", [], 500),
            make_range_response(3, "X", [{"c": 1}]),
        ],
    },
    "revised": {
        "bronze_bars": [
            *make_bar_series(
                "R",
                (date(2026, 2, 2), date(2026, 2, 4), date(2026, 2, 5)),
                (10, 9, 9),
                loaded=24 * 36,
            ),
            *make_bar_series(
                "R", (date(2026, 2, 3), date(2026, 2, 5)), (5, 9.5), loaded=24 * 60
            ),
        ]
    },
    "long": {
        "bronze_bars": [
            *make_bar_series(
                "SIXTY", date_range_ending_on(date(2026, 1, 1), 62), range(1, 63)
            ),
            *make_bar_series(
                "SHORT", date_range_ending_on(date(2026, 1, 1), 61), range(1, 62)
            ),
            *make_bar_series(
                "JUMPS",
                date_range_ending_on(date(2025, 6, 30), 30),
                [10] * 10 + [1000] * 10 + [1100] * 10,
            ),
        ]
    },
}

# Maps each query name to (dataset name, filter condition, columns to compare, expected rows).
CASES = {
    "dashboard_pages": (
        *(
            "march",
            "true",
            "view_id, start_date, bar_count, close, close_change, rsi_14, sma_20, signal_label",
        ),
        [
            (1, march(10), 2, 20.0, 0.0, HIGH_RSI, 13.6, "Sell"),
            (2, march(13), 1, 20.0, 0.0, HIGH_RSI, 13.6, "Sell"),
            (3, None, 0, *[None] * 5),
            (4, date(2025, 9, 15), 0, *[None] * 5),
        ],
    ),
    "signal_range": (
        *(
            "march",
            "true",
            "view_id, row_no, date, signal_rsi, signal_macd, composite_signal",
        ),
        [
            (1, 1, march(10), DOWN, UP, NONE),
            (1, 2, march(13), DOWN, NONE, "sell"),
            (2, 1, march(13), DOWN, NONE, "sell"),
        ],
    ),
    "empty_views": (
        *("march", "true", "*"),
        [("A", "unknown_preset", 1, march(13)), (None, "unknown_symbol", 1, None)],
    ),
    "latest_day_signals": (
        *("march", "true", "symbol, date, rsi_14, composite_signal, signal_strength"),
        [("A", march(13), HIGH_RSI, "sell", -0.25), ("C", march(13), None, NONE, 0.0)],
    ),
    "layer_counts": (
        *("march", "true", "*"),
        [("silver", 20, 14, 6, 4), ("gold", 14, 14, 0, 4), ("signals", 14, 14, 0, 4)],
    ),
    "ingest_report": (
        "march",
        "true",
        "*",
        [("2026-03-13", 5, 2, 1, 2), ("2026-03-08", 1, 0, 0, 3)],
    ),
    "skipped_symbols": (
        *("march", "true", "*"),
        [("2026-03-13", "B", 3, "no_data"), ("2026-03-13", "GONE", 0, "not_requested")],
    ),
    "backfill_report": (
        *("march", "symbol != 'GONE'", "*"),
        [
            ("A", True, 2, 1, 3, 2, 1, march(2), march(4)),
            ("B", True, 0, 0, 0, 0, 0, None, None),
            ("X", False, 1, 1, 0, 0, 1, None, None),
        ],
    ),
    "stale_symbols": ("march", "true", "*", [("B", march(9), 4), ("GONE", None, None)]),
    "missing_day_gaps": ("march", "true", "*", [("A", march(11), march(12), 2)]),
    "inconsistent_bars": (
        *("march", "true", "symbol, fault"),
        [
            ("C", fault)
            for fault in (
                "missing_value",
                "negative_volume",
                "high_below_low",
                "close_outside_range",
            )
        ],
    ),
    "weekly_indicators": (
        *("march", "symbol = 'A'", "*"),
        [
            ("A", march(2), 2, 10.0, 10.0, 8.0, 8.0, 200, 8.0, 8.0, None, 0.0),
            (
                "A",
                march(9),
                3,
                10.0,
                20.0,
                10.0,
                20.0,
                300,
                14.0,
                8 + 24 / 13,
                100.0,
                24 / 13 - 24 / 27,
            ),
        ],
    ),
    "rsi_screen": (
        *("march", "true", "symbol, rsi_14, signal_rsi, bars_in_state"),
        [
            ("A", HIGH_RSI, DOWN, 2),
            ("B", 0.0, UP, 1),
            ("a", 0.0, UP, 1),
            ("C", None, NONE, 1),
        ],
    ),
    "crossover_events": (
        "march",
        "true",
        "*",
        [("A", march(10), "macd", UP, 20.0, None, None)],
    ),
    "band_breach_episodes": (
        "march",
        "true",
        "*",
        [("B", march(9), march(9), UP, 1, (5 - 2 * 6**0.5) / 44 * 100)],
    ),
    "signal_streaks": (
        *(
            "march",
            "symbol = 'A'",
            "start_date, end_date, composite_signal, previous_signal, bar_count, end_close",
        ),
        [
            (march(5), march(5), NONE, None, 1, 10.0),
            (march(6), march(6), "buy", NONE, 1, 8.0),
            (march(9), march(10), NONE, "buy", 2, 20.0),
            (march(13), march(13), "sell", NONE, 1, 20.0),
        ],
    ),
    "market_breadth": (
        *(
            "march",
            "day(date) > 5",
            "date, symbols, advancers, decliners, advance_decline_line, buy, mean_strength",
        ),
        [
            (march(6), 3, 0, 2, -2, 2, 0.5 / 3),
            (march(9), 2, 1, 1, -2, 1, 0.25),
            (march(10), 1, 1, 0, -1, 0, 0.0),
            (march(13), 2, 0, 0, -1, 0, -0.125),
        ],
    ),
    "top_movers": (
        *("march", "true", "date, side, place, symbol, change_pct"),
        [
            *((march(6), "loser", 1, "A", -20.0), (march(6), "loser", 2, "a", -20.0)),
            *((march(9), "gainer", 1, "A", 25.0), (march(9), "loser", 1, "B", -12.0)),
            (march(10), "gainer", 1, "A", 100.0),
        ],
    ),
    "lookback_performance": (
        *("march", "preset = '1M' AND symbol != 'B'"),
        "symbol, bar_count, return_pct, volatility_pct, max_drawdown_pct",
        [
            ("A", 5, 100.0, statistics.stdev([-20, 25, 100, 0]), 20.0),
            ("a", 2, -20.0, None, 20.0),
            ("C", 1, 0, None, 0),
        ],
    ),
    "signal_forward_returns": (
        *(
            "march",
            "signal_name = 'composite_signal'",
            "signal_value, horizon, bar_count, mean_return_pct, up_share",
        ),
        [
            ("buy", 1, 1, 25.0, 1.0),
            (NONE, 1, 9, (-20 + 100 - 12 - 20) / 9, 1 / 9),
            (NONE, 5, 1, -12.0, 0.0),
        ],
    ),
    "signal_trades": (
        *("march", "true", "*"),
        [
            ("A", march(6), 8.0, march(13), 20.0, 3, 150.0),
            ("B", march(9), 44.0, *[None] * 4),
            ("a", march(6), 4.0, *[None] * 4),
        ],
    ),
    # The late-arriving close of 5 changes the RSI of the last two bars from 0 to 400/9 and 900/19.
    "signal_restatements": (
        *(
            "revised",
            "true",
            "day(date), old_close, new_close, old_signal, new_signal, cause",
        ),
        [
            (3, None, 5.0, None, "buy", "late_bar"),
            (4, 9.0, 9.0, "buy", NONE, "changed_history"),
            (5, 9.0, 9.5, "buy", NONE, "corrected_close"),
        ],
    ),
    # The first bar was loaded on day four, which is still within the lateness threshold.
    "load_lateness": ("revised", "true", "*", [(date(2026, 2, 1), 4, 1, 1, 1, 27)]),
    # For a rising series, the position opens on the first bar where the short SMA window excludes part of the history.
    "sma_period_sweep": (
        *(
            "long",
            "symbol = 'SIXTY' AND long_period = 50",
            "short_period, bars_held, entries, return_pct",
        ),
        [
            (short_period, 61 - short_period, 1, 100 * (62 / (short_period + 1) - 1))
            for short_period in (5, 10, 20)
        ],
    ),
    # Only one series has 60 daily returns before 2026, and its three long SMA periods tie.
    "sma_walk_forward": (
        "long",
        "true",
        "*",
        [("SIXTY", 2026, 5, 50, 100 * (61 / 6 - 1), 100 / 61, 100 / 61)],
    ),
    # SIXTY, SHORT and JUMPS trigger a signal on 56, 55 and 15 bars, respectively. No five-bar forward return is negative.
    "rsi_threshold_sweep": (
        *("long", "oversold = 30", "direction, bar_count, hit_rate"),
        [(UP, 0, None), (DOWN, 126, 0.0)],
    ),
    # The 100x jump masks the 10% jump, which is only detected once the larger outlier has been flagged.
    "price_jump_outliers": (
        *("long", "symbol = 'JUMPS'", "day(date), log_return, flagged_round"),
        [(11, math.log(100), 1), (21, math.log(1.1), 2)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    input_dirs = {
        name: write_inputs(tmp_path_factory.mktemp(name), **tables)
        for name, tables in MARKET_DATASETS.items()
    }

    def run_query(name):
        dataset, condition, columns, _ = CASES[name]
        return (
            discover_queries()[name](spark, input_dirs[dataset])
            .filter(condition)
            .selectExpr(*columns.split(", "))
            .toArrow()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    assert_same_rows(outcomes[name].result(), CASES[name][-1])
