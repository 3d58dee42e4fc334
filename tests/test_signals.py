from collections import Counter
from itertools import product

import pytest

from candlewick.functions.rules import LABELS
from candlewick.operators.indicators import to_gold
from candlewick.operators.signals import to_signals, with_composite_signal
from candlewick.schemas import RULE_COLUMNS, SIGNALS
from tests.building import NAN, make_closes, day, table
from tests.comparing import collect_rows

GOLD_SCHEMA = (
    "symbol string, date date, rsi_14 double, macd_line double, close double, sma_20 double, "
    "macd_signal double, sma_50 double, bb_lower double, bb_upper double"
)
VOTE_BY_LABEL = {"bullish": 1, "bearish": -1, "neutral": 0}

# (RSI, MACD minus signal line, close, SMA 20 minus SMA 50) -> (four rule votes, composite signal, strength)
CASES = [
    ((None, -1, 100, -1), (0, 0, 0, 0, "neutral", 0)),
    ((25, 1, 85, 1), (1, 1, 1, 1, "strong_buy", 1)),
    ((75, -1, 115, 1), (-1, -1, -1, 0, "strong_sell", -0.75)),
    ((30, 0, 90, 0), (0, 0, 0, 0, "neutral", 0)),
    ((70, 1, 110, -1), (0, 0, 0, 0, "neutral", 0)),
    ((29, -1, 100, -1), (1, -1, 0, 0, "neutral", 0)),
    ((50, None, 100, 1), (0, 0, 0, 1, "buy", 0.25)),
    ((71, 1, 100, -1), (-1, 0, 0, -1, "sell", -0.5)),
    ((30 - 1e-10, -1e-8, 90 - 1e-8, 1e-8), (0, 0, 0, 0, "neutral", 0)),
]


@pytest.mark.parametrize("missing", [None, NAN])
def test_rules_produce_expected_votes_and_composite_signal(spark, missing):
    rows = [
        (
            "A",
            day(i),
            *(missing if value is None else value for value in inputs),
            0,
            0,
            90,
            110,
        )
        for i, (inputs, _) in enumerate(CASES)
    ]
    signals_df = to_signals(table(spark, GOLD_SCHEMA, rows)).orderBy("date")
    actual = [
        (*(VOTE_BY_LABEL[row[rule]] for rule in RULE_COLUMNS), *row[-2:])
        for row in signals_df.collect()
    ]
    assert actual == [expected for _, expected in CASES]
    assert signals_df.columns == SIGNALS.names


def test_missing_bollinger_band_is_neutral_and_rsi_threshold_is_configurable(spark):
    gold_df = table(spark, GOLD_SCHEMA, [("A", day(0), 35, 0, 50, 0, 0, 0, 90, None)])
    assert collect_rows(
        to_signals(gold_df, oversold=40).select("signal_bb", "signal_rsi")
    ) == [("neutral", "bullish")]


def test_all_vote_combinations(spark):
    votes_df = table(
        spark,
        ", ".join(f"{rule} string" for rule in RULE_COLUMNS),
        list(product(LABELS, repeat=4)),
    )
    signal_counts = Counter(
        row.composite_signal for row in with_composite_signal(votes_df).collect()
    )
    assert signal_counts == {
        "strong_buy": 5,
        "buy": 26,
        "neutral": 19,
        "sell": 26,
        "strong_sell": 5,
    }


def test_signals_fire_on_earliest_possible_bar_and_never_on_flat_series(spark):
    bars_df = make_closes(
        spark,
        BAND=[10.0] * 5 + [20.0],
        CROSS=[100.0] * 20 + [90.0, 120.0],
        FLAT=[0.1] * 80,
    )
    signals = to_signals(to_gold(bars_df)).collect()

    def get_fired_signals(symbol, rule):
        return [
            (row.date, row[rule])
            for row in signals
            if row.symbol == symbol and row[rule] != "neutral"
        ]

    assert get_fired_signals("BAND", "signal_bb") == [(day(10), "bearish")]
    assert get_fired_signals("CROSS", "signal_sma_cross") == [(day(42), "bullish")]
    assert not any(get_fired_signals("FLAT", rule) for rule in RULE_COLUMNS)
