import random
from itertools import pairwise

import pyarrow as pa
import pytest

from candlewick.research import portfolio, splits, trades
from candlewick.research.scans import rebatch_by_symbol
from tests.building import make_closes, day, random_walk, table
from tests.comparing import assert_same_rows

SIGNALS_SCHEMA = "symbol string, date date, close double, composite_signal string, signal_strength double, rsi_14 double"
SIGNAL_BY_NET_VOTE = {
    -3: "strong_sell",
    -1: "sell",
    0: "neutral",
    1: "buy",
    2: "buy",
    3: "strong_buy",
}
SINGLE_SLOT_RULES = portfolio.PortfolioRules(
    capital=100.0, slots=1, fee=0, stale_days=7
)


def random_signals():
    """Generate signals for 30 symbols with gaps, long halts, early ends and far more buy signals than slots."""
    rng, rows = random.Random(3), []
    for symbol_idx in range(30):
        for i, close in enumerate(
            random_walk(rng.randrange(1, 120), symbol_idx, step=0.04)
        ):
            if (
                rng.random() < 0.9
                and not (symbol_idx % 4 == 0 and 30 < i < 45)
                and i % 7 != 6
            ):
                net_vote = rng.choice([-3, -1, *[0] * 12, 1, 1, 1, 1, 2, 2, 3])
                rsi = rng.choice([None, 20.0, 40.0])
                rows.append(
                    (
                        f"S{symbol_idx}",
                        day(300 + i),
                        close,
                        SIGNAL_BY_NET_VOTE[net_vote],
                        net_vote / 4,
                        rsi,
                    )
                )
    return rows


def reference_portfolio(rows, bad_ticks, rules):
    """Simulate the equity curve day by day over all bars, with ``bad_ticks`` known but no lookahead."""
    cash, positions, prices, curve = rules.capital, {}, {}, []
    for today in map(day, range(300, 420)):
        bars = [row for row in rows if row[1] == today]
        prices |= {row[0]: row[2] for row in bars if row not in bad_ticks}
        positions |= {
            symbol: (positions[symbol][0], today)
            for symbol, *_ in bars
            if symbol in positions
        }
        flagged = sum(row in bad_ticks and row[0] in positions for row in bars)
        to_sell = {row[0] for row in bars if row[4] < 0} & set(positions)
        to_sell |= {
            symbol
            for symbol, (_, last_seen) in positions.items()
            if (today - last_seen).days >= rules.stale_days
        }
        cash += sum(
            positions.pop(symbol)[0] * prices[symbol] * (1 - rules.fee)
            for symbol in to_sell
        )
        bought = 0
        for row in sorted(bars, key=lambda row: (-row[4], row[5] or 101, row[0])):
            if row[4] > 0 and row[0] not in positions and len(positions) < rules.slots:
                allocation = cash / (rules.slots - len(positions))
                cash = cash - allocation
                bought = bought + 1
                flagged = flagged + (row in bad_ticks)
                positions[row[0]] = (
                    allocation * (1 - rules.fee) / prices[row[0]],
                    today,
                )
        market_value = sum(
            shares * prices[symbol] for symbol, (shares, _) in positions.items()
        )
        if bars:
            return_pct = 100 * ((cash + market_value) / rules.capital - 1)
            curve.append(
                (
                    today,
                    bought,
                    len(to_sell),
                    len(positions),
                    cash,
                    market_value,
                    cash + market_value,
                    return_pct,
                    flagged,
                )
            )
    return curve


def signals_from_votes(spark, **series):
    """Build a signals DataFrame from each symbol's daily (close, net vote) pairs."""
    rows = [
        (symbol, day(i), close, SIGNAL_BY_NET_VOTE[net_vote], net_vote / 4, None)
        for symbol, bars in series.items()
        for i, (close, net_vote) in enumerate(bars)
    ]
    return table(spark, SIGNALS_SCHEMA, rows)


@pytest.fixture
def tiny_batches(spark):
    """Return a session with Arrow batches small enough that each series spans several of them."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return session


@pytest.mark.parametrize("slots", [3, 40])
def test_equity_curve_matches_reference_simulation(tiny_batches, slots):
    rows = random_signals()
    rules = portfolio.PortfolioRules(capital=1000.0, slots=slots, stale_days=5)
    # Inject bad ticks, both isolated and in consecutive pairs, by dividing these closes by 10.
    bad_ticks = {row for row in rows if (row[1] - day(300)).days % 30 in (10, 21, 22)}
    ticks = [
        (*row[:2], row[2] / 10, *row[3:]) if row in bad_ticks else row for row in rows
    ]
    curve_df = portfolio.compute_equity_curve(
        table(tiny_batches, SIGNALS_SCHEMA, ticks), rules
    )
    assert_same_rows(curve_df, reference_portfolio(rows, bad_ticks, rules))


def test_positions_respect_slot_limit_and_open_position_has_no_exit(spark):
    signals_df = signals_from_votes(
        spark,
        A=[(10, 2), (11, 0), (12, -1), (12, 0)],
        B=[(5, 1), (5, 1), (4, 1), (4, 0)],
    )
    closed_position = ("A", day(0), 10, day(2), 12, 100, 10, 120, False, False)
    open_position = ("B", day(2), 4, None, None, 120, 30, None, False, None)
    assert_same_rows(
        portfolio.positions(signals_df, SINGLE_SLOT_RULES),
        [closed_position, open_position],
    )


def test_exit_on_second_consecutive_bad_tick_is_flagged_with_no_gain(spark):
    signals_df = signals_from_votes(
        spark, A=[(100, 1), (100, 0), (100, 0), (1000, 0), (1000, -1), (100, 0)]
    )
    flagged_exit = ("A", day(0), 100, day(4), 100, 100, 1, 100, False, True)
    assert_same_rows(portfolio.positions(signals_df, SINGLE_SLOT_RULES), [flagged_exit])
    curve_df = portfolio.compute_equity_curve(signals_df, SINGLE_SLOT_RULES).select(
        "date", "equity", "suspect_prices"
    )
    assert_same_rows(curve_df, [(day(i), 100, int(i in (3, 4))) for i in range(6)])


def test_sustained_price_jump_counts_as_gain(spark):
    signals_df = signals_from_votes(
        spark, A=[(100, 1), *[(100, 0)] * 3, (250, -1), *[(250, 0)] * 3]
    )
    assert_same_rows(
        portfolio.positions(signals_df, SINGLE_SLOT_RULES).select(
            "proceeds", "suspect_exit"
        ),
        [(250, False)],
    )


def test_stock_split_leaves_equity_unchanged(spark):
    prices = [100 - i / 10 for i in range(10)] + [99.1 / 2] * 5
    curve = (
        portfolio.compute_equity_curve(
            splits.compute_adjusted_signals(make_closes(spark, A=prices)),
            SINGLE_SLOT_RULES,
        )
        .orderBy("date")
        .collect()
    )
    assert curve[9].positions == curve[10].positions == 1
    assert (
        curve[10].equity
        == pytest.approx(curve[9].equity)
        == pytest.approx(100 * 99.1 / 99.9)
    )


def test_trailing_stop_ignores_signals_while_holding_and_on_exit_bar(tiny_batches):
    bars = [(50, 0), (100, 1), (120, 1), (108, -1), (107, 1), (90, 0), (80, 3), (85, 0)]
    rows = [
        ("A", day(i), close, SIGNAL_BY_NET_VOTE[net_vote], net_vote / 4, None)
        for i, (close, net_vote) in enumerate(bars)
    ]
    rows.append(("B", day(0), 1, "neutral", 0, None))
    expected = [
        ("A", day(1), 100.0, day(4), 107.0, 3, 7.0, 120.0),
        ("A", day(6), 80.0, None, None, None, None, 85.0),
    ]
    assert_same_rows(
        trades.trades_with_trailing_stop(table(tiny_batches, SIGNALS_SCHEMA, rows)),
        expected,
    )


@pytest.mark.parametrize(
    "cuts", [[0, 12], [0, 1, 2, 2, 3, 4, 11, 12], [0, 5, 6, 12], list(range(13))]
)
def test_rebatch_keeps_each_symbol_in_one_batch(cuts):
    symbols = "AAAAABCCCCDD"
    batches = (
        pa.record_batch({"symbol": pa.array(list(symbols[start:end]), pa.string())})
        for start, end in pairwise(cuts)
    )
    groups = [
        "".join(group["symbol"].to_pylist()) for group in rebatch_by_symbol(batches)
    ]
    assert "".join(groups) == symbols
    assert all(left[-1] != right[0] for left, right in pairwise(groups))
