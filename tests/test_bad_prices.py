"""Tests for stock split and anomaly detection, using synthetic series with injected faults."""

import random

from candlewick import schemas
from candlewick.operators.cleaning import to_silver
from candlewick.operators.indicators import to_gold
from candlewick.research import anomalies, splits
from candlewick.sources.responses import parse_range_bars
from tests.building import (
    INF,
    NAN,
    make_bar,
    bronze,
    day,
    to_epoch_millis,
    random_walk,
    make_range_response,
    table,
)
from tests.comparing import assert_same_rows


def test_split_adjustment_recovers_true_history(spark):
    true_closes = random_walk(60, 1, step=0.01)
    injected_splits = {
        "TWICE": {20: 2, 40: 3},
        "REVERSE": {30: 0.1},
        "RESTATED": {25: 1.5},
        "NONE": {},
    }
    rows = []
    for symbol, ratios in injected_splits.items():
        factor = 1
        for i in reversed(range(60)):
            rows.append(
                make_bar(
                    symbol, i, true_closes[i] * factor, volume=round(6000 / factor)
                )
            )
            factor *= ratios.get(i, 1)
    results = [
        {"t": to_epoch_millis(day(i)), "c": close}
        for i, close in enumerate(true_closes)
    ]
    restated_df = parse_range_bars(
        table(
            spark,
            schemas.RANGE_RESPONSES,
            [make_range_response(1, "RESTATED", results)],
        )
    )

    adjusted_df = splits.adjust_for_splits(
        splits.with_splits(to_silver(bronze(spark, rows)), restated_df)
    )
    detected_df = adjusted_df.filter("split_ratio IS NOT NULL").select(
        "date", "split_ratio", "split_evidence"
    )
    price_steps = [
        (day(i), ratio, "price_step") for i, ratio in ((20, 2.0), (40, 3.0), (30, 0.1))
    ]
    assert_same_rows(detected_df, [*price_steps, (day(25), 1.5, "restated")])
    history = [
        (symbol, day(i), close, close, 6000)
        for symbol in injected_splits
        for i, close in enumerate(true_closes)
    ]
    assert_same_rows(
        adjusted_df.select("symbol", "date", "high", "close", "volume"), history
    )


def test_bad_ticks_crashes_and_last_bars_are_not_detected_as_splits(spark):
    series = {
        "TICK": [50.0] * 9 + [5.0] + [50.0] * 9,
        "TWO_TICKS": [50.0] * 9 + [500.0] * 2 + [50.0] * 9,
        "CRASH": [60.0] * 9 + [40.0] * 9,
        "SLIDE": [64.0] * 9 + [32.0, 16.0, 8.0] + [8.0] * 9,
        "TODAY": [50.0] * 9 + [25.0],
        "BROKEN": [50.0] * 9 + [INF] * 3 + [NAN] * 3,
    }
    rows = [
        make_bar(symbol, i, close)
        for symbol, closes in series.items()
        for i, close in enumerate(closes)
    ]
    corrections = [
        make_range_response(
            1, "TICK", [{"t": to_epoch_millis(day(i)), "c": 50} for i in range(19)]
        )
    ]
    restated_df = parse_range_bars(table(spark, schemas.RANGE_RESPONSES, corrections))
    result_df = splits.with_splits(to_silver(bronze(spark, rows)), restated_df)
    assert result_df.filter("split_ratio IS NOT NULL").isEmpty()


def test_anomaly_scoring_flags_injected_faults_but_not_valid_bars(spark):
    rng = random.Random(5)
    history = []
    valid_bars = []
    for symbol_idx in range(80):
        step = rng.choice([0.005, 0.02, 0.04])
        closes = random_walk(82, symbol_idx, start=rng.choice([2.0, 900.0]), step=step)
        for i in range(1, 82):
            low, high = sorted(closes[i - 1 : i + 1])
            price_fields = {
                "open": closes[i - 1],
                "high": high * (1 + step * rng.random()),
                "low": low * (1 - step / 2),
            }
            volume = int(10 ** (3 + symbol_idx % 4) * rng.lognormvariate(0, 0.3))
            (history if i < 81 else valid_bars).append(
                make_bar(f"S{symbol_idx}", i, closes[i], volume=volume, **price_fields)
            )
    history[79] = {**history[79], "close": history[79]["close"] * 10}

    faults = {
        "rescaled": lambda row: {
            name: row[name] * 10 for name in ("open", "high", "low", "close")
        },
        "stray high": lambda row: {"high": row["high"] * 3},
        "stray close": lambda row: {"close": row["close"] / 10},
        "volume": lambda row: {"volume": row["volume"] * 1000},
        "not a number": lambda row: {"close": NAN},
        "no open": lambda row: {"open": None},
        "no date": lambda row: {"date": "soon"},
    }
    incoming = [
        {**row, **inject_fault(row), "source": name}
        for name, inject_fault in faults.items()
        for row in valid_bars
    ]
    incoming += [
        *valid_bars,
        valid_bars[0],
        make_bar("UNKNOWN", 81, 5.0),
        make_bar("S1", 0, 5.0),
    ]
    incoming.append(
        make_bar("UNKNOWN", 81, 5.0, low=0.05, high=50_000.0, source="stray high")
    )
    scored = anomalies.score_incoming(
        to_gold(to_silver(bronze(spark, history))), bronze(spark, incoming)
    ).collect()

    assert len(scored) == len(incoming)
    assert all(
        0 <= row.score <= anomalies.MAX_SCORE
        and row.suspicious == (row.reason is not None)
        for row in scored
    )
    assert all(row.suspicious for row in scored if row.source in faults)
    assert sum(row.suspicious for row in scored if row.source not in faults) <= 1
    assert {row.reason for row in scored if row.source == "volume"} == {"volume_shift"}
    assert {row.reason for row in scored if row.source == "stray high"} == {
        "wide_range"
    }
    assert {row.has_history for row in scored if row.symbol == "UNKNOWN"} == {False}
