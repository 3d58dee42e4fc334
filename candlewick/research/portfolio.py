"""Portfolio-level backtest of the signals, with one cash balance shared by all symbols.

The portfolio has a fixed number of position slots. Each day it first sells, then fills its free slots
with the strongest buy signals, allocating an equal share of the remaining cash to each.

Only cash allocation is sequential. A position's exit does not depend on portfolio state, so window
functions precompute it for every buy signal. A day's purchases are always among its top ``slots``
signals, because any of those that is skipped is already held and occupies a slot itself. The
sequential step therefore processes at most ``slots`` rows per day, regardless of the number of symbols,
and the result is still exact. Daily mark-to-market valuation is then a join and an aggregation.

Signals should be computed from split-adjusted closes, or a split will look like a loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.ordering import with_running_totals
from candlewick.operators.series import DAILY, repartition_by_series
from candlewick.research.trades import is_buy_signal, is_sell_signal
from candlewick.schemas import KEY_COLUMNS
from candlewick.sources.folders import materialize
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Columns that the backtest reads from the Signals layer.
SIGNAL_COLUMNS = [
    *KEY_COLUMNS,
    "close",
    "rsi_14",
    "composite_signal",
    "signal_strength",
]
NEIGHBOURS = 3


@dataclass(frozen=True)
class PortfolioRules:
    """Backtest parameters. ``fee`` is the transaction cost as a fraction of each purchase and sale.

    A position whose symbol has had no bar for ``stale_days`` is sold at its last price. Trading decisions use no look-ahead.

    A close is *suspect* if most closes within ``NEIGHBOURS`` bars differ from it by more than a factor of ``max_jump``.
    This catches a short run of bad ticks but not a lasting level shift. The bar and its signal are still used, priced at
    the last valid close, and are flagged in the results. Like split adjustment, this price cleaning uses future data.
    """

    capital: float = 1_000_000.0
    slots: int = 20
    fee: float = 0.001
    max_jump: float = 1.6
    stale_days: int = 30

    def __post_init__(self) -> None:
        if (
            self.capital <= 0
            or self.slots < 1
            or not 0 <= self.fee < 1
            or self.max_jump <= 1
            or self.stale_days < 1
        ):
            raise ValueError(f"impossible portfolio rules: {self}")


def compute_equity_curve(
    signals: DataFrame, rules: PortfolioRules | None = None
) -> DataFrame:
    """Return the trade counts, open positions, cash and equity at the close of each trading day.

    ``suspect_prices`` counts the positions traded or valued that day at a price forward-filled over a suspect close.
    """
    rules = rules or PortfolioRules()
    bars = materialize(_with_validated_prices(signals, rules))
    positions_df = materialize(_simulate_positions(bars, rules))

    buys = positions_df.selectExpr(
        *("entry_date AS date", "1 AS bought", "-stake AS cash"),
        *("shares * entry_close AS holdings", "suspect_entry AS suspect"),
    )
    sales = positions_df.selectExpr(
        "exit_date AS date",
        "1 AS sold",
        "proceeds AS cash",
        "-shares * exit_close AS holdings",
    )
    price_changes = repartition_by_series(bars).select(
        *KEY_COLUMNS,
        "suspect",
        (F.col("close") - F.lag("close").over(DAILY.window)).alias("move"),
    )
    mark_to_market = price_changes.join(
        _explode_daily_holdings(positions_df), KEY_COLUMNS
    ).selectExpr("date", "shares * move AS holdings", "suspect")
    trading_days = bars.selectExpr("date", "true AS trading")

    ledger = (
        buys.unionByName(sales, True)
        .unionByName(mark_to_market, True)
        .unionByName(trading_days, True)
    )
    sum_aggs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("bought", "sold", "cash", "holdings")
    )
    flag_aggs = (
        F.max("trading").alias("trading"),
        F.count_if("suspect").alias("suspect_prices"),
    )
    daily = ledger.groupBy("date").agg(*flag_aggs, *sum_aggs)
    daily = daily.withColumn("positions", F.expr("bought - sold"))
    running_totals = with_running_totals(
        daily, {name: name for name in ("positions", "cash", "holdings")}
    ).filter("trading")
    # Offsetting amounts leave floating-point residue, which must not appear as negative cash or leftover holdings.
    cash = F.greatest(F.col("cash") + rules.capital, F.lit(0.0))
    holdings = F.expr("if(positions = 0, 0D, holdings)")
    return running_totals.select(
        "date",
        "bought",
        "sold",
        "positions",
        cash.alias("cash"),
        holdings.alias("holdings"),
        (cash + holdings).alias("equity"),
        (((cash + holdings) / rules.capital - 1) * 100).alias("return_pct"),
        "suspect_prices",
    )


def positions(signals: DataFrame, rules: PortfolioRules | None = None) -> DataFrame:
    """Return each position with its stake, shares and proceeds. Exit columns are null if it is open on the last day.

    ``suspect_entry`` and ``suspect_exit`` flag trades where the last valid close replaced a suspect one.
    """
    rules = rules or PortfolioRules()
    bars = materialize(_with_validated_prices(signals, rules))
    is_closed = F.col("exit_date") <= bars.agg(F.max("date")).scalar()
    exit_columns = {
        name: F.when(is_closed, F.col(name))
        for name in ("exit_date", "exit_close", "proceeds", "suspect_exit")
    }
    positions_df = _simulate_positions(bars, rules).withColumns(exit_columns)
    return positions_df.select(
        *positions_df.drop("suspect_entry", "suspect_exit").columns,
        "suspect_entry",
        "suspect_exit",
    )


def _explode_daily_holdings(positions_df: DataFrame) -> DataFrame:
    """Explode each position into one row per day after entry through exit, giving at most one row per slot and day."""
    day_offsets = F.sequence(F.lit(1), F.datediff("exit_date", "entry_date"))
    return positions_df.withColumn("day", F.explode(day_offsets)).selectExpr(
        "symbol", "entry_date + day AS date", "shares"
    )


def _with_validated_prices(signals: DataFrame, rules: PortfolioRules) -> DataFrame:
    """Add the ``suspect`` flag and forward-fill ``close`` from the last valid close, or null if there is none yet."""
    nearby_closes = F.collect_list("close").over(
        DAILY.window.rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    )
    similar_closes = F.filter(
        "around",
        lambda other: F.try_divide(other, "close").between(
            1 / rules.max_jump, rules.max_jump
        ),
    )
    # Near the end of a series the majority vote can tie. The earliest close in the window breaks the tie.
    vote_score = 2 * F.size(similar_closes) + F.array_contains(
        similar_closes, F.col("around")[0]
    ).cast("int")
    last_valid_close = F.last(
        F.expr("if(suspect, NULL, close)"), ignorenulls=True
    ).over(DAILY.so_far)
    return (
        signals.select(*SIGNAL_COLUMNS, nearby_closes.alias("around"))
        .select(*SIGNAL_COLUMNS, (vote_score <= F.size("around")).alias("suspect"))
        .withColumn("close", last_valid_close)
    )


def _simulate_positions(bars: DataFrame, rules: PortfolioRules) -> DataFrame:
    candidates = _select_buy_candidates(bars, rules)
    schema = (
        f"{candidates.schema.toDDL()}, stake double, shares double, proceeds double"
    )
    allocate = partial(
        _allocate_capital, capital=rules.capital, slots=rules.slots, fee=rules.fee
    )
    positions_df = (
        candidates.repartition(1)
        .sortWithinPartitions("entry_date", "place")
        .mapInArrow(allocate, schema)
    )
    return positions_df.withColumns(
        {name: F.date_from_unix_date(name) for name in ("entry_date", "exit_date")}
    ).drop("place")


def _select_buy_candidates(bars: DataFrame, rules: PortfolioRules) -> DataFrame:
    """Select each day's top-ranked buy signals with their precomputed exits. Dates are days since the Unix epoch."""
    epoch_day = F.unix_date("date")
    goes_stale = F.coalesce(
        F.lead(epoch_day).over(DAILY.window) - epoch_day > rules.stale_days, F.lit(True)
    )
    sale_day = F.when(is_sell_signal(), epoch_day).when(
        goes_stale, epoch_day + rules.stale_days
    )
    sale_struct = F.expr(
        "struct(sale_day AS exit_date, close AS exit_close, suspect AS suspect_exit)"
    )
    sale = F.when(F.isnotnull("sale_day"), sale_struct)
    lookahead_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_window = Window.partitionBy("date").orderBy(
        F.desc("signal_strength"), F.asc_nulls_last("rsi_14"), "symbol"
    )
    return (
        repartition_by_series(bars)
        .withColumn("sale_day", sale_day)
        .withColumn("sale", F.last(sale, ignorenulls=True).over(lookahead_window))
        .filter(is_buy_signal() & F.isnotnull("close"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= rules.slots)
        .withColumns(
            {
                "entry_date": epoch_day,
                "entry_close": F.col("close"),
                "suspect_entry": F.col("suspect"),
            }
        )
        .select(
            "symbol", "place", "entry_date", "entry_close", "suspect_entry", "sale.*"
        )
    )


def _allocate_capital(
    shortlist: Iterator[pa.RecordBatch], capital: float, slots: int, fee: float
) -> Iterator[pa.RecordBatch]:
    cash, open_positions = capital, {}
    for batch in shortlist:
        selected_indices = []
        amounts = {"stake": [], "shares": [], "proceeds": []}
        for index, candidate in enumerate(batch.to_pylist()):
            for symbol in [
                symbol
                for symbol, (exit_day, _) in open_positions.items()
                if exit_day <= candidate["entry_date"]
            ]:
                cash += open_positions.pop(symbol)[1]
            if len(open_positions) == slots or candidate["symbol"] in open_positions:
                continue
            stake = cash / (slots - len(open_positions))
            shares = stake * (1 - fee) / candidate["entry_close"]
            proceeds = shares * candidate["exit_close"] * (1 - fee)
            cash -= stake
            open_positions[candidate["symbol"]] = (candidate["exit_date"], proceeds)
            selected_indices.append(index)
            for values, value in zip(
                amounts.values(), (stake, shares, proceeds), strict=True
            ):
                values.append(value)
        purchases = batch.take(pa.array(selected_indices, pa.int64()))
        for name, values in amounts.items():
            purchases = purchases.append_column(name, pa.array(values, pa.float64()))
        yield purchases
