"""Parameter sweeps over moving-average period pairs and RSI thresholds.

All parameter sets are evaluated as separate columns, so the bars are shuffled once and never duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.rules import BEARISH, BULLISH, TOLERANCE, threshold_label
from candlewick.operators.formulas import with_formulas
from candlewick.operators.indicators import with_sma
from candlewick.operators.series import DAILY
from candlewick.schemas import KEY_COLUMNS

Pair = tuple[int, int]

SMA_PAIRS: tuple[Pair, ...] = tuple(product((5, 10, 20), (50, 100, 200)))
DEFAULT_SMA_PAIR: Pair = (20, 50)
# Returns within this many percentage points of the best count as tied; ties go to the shortest periods.
TIE_TOLERANCE_PCT = 1e-7

RSI_THRESHOLDS: tuple[Pair, ...] = ((20, 80), (25, 75), (30, 70), (35, 65), (40, 60))


def sweep_periods(closes: DataFrame, pairs: Sequence[Pair] = SMA_PAIRS) -> DataFrame:
    """Return the number of bars held, number of entries and compound return for each symbol and SMA pair.

    A symbol is held while its short average is above the long one.
    """
    steps = _compute_growth_and_holdings(closes, pairs)
    entry_formulas = {
        f"enters_{held_col}": f"{held_col} AND NOT lag({held_col}, 1, false) {DAILY.over()}"
        for held_col in map(_held_column_name, pairs)
    }
    agg_template = (
        "int(count_if({held})) AS bars_held, int(count_if(enters_{held})) AS entries"
    )
    results = _aggregate_by_pair(
        with_formulas(steps, entry_formulas), ["symbol"], pairs, agg_template
    )
    return results.withColumn("return_pct", F.expr("100 * (growth - 1)")).drop("growth")


def walk_forward(
    closes: DataFrame,
    pairs: Sequence[Pair] = SMA_PAIRS,
    default: Pair = DEFAULT_SMA_PAIR,
    min_training_steps: int = 60,
) -> DataFrame:
    """For each symbol and year, select the best pair over all prior years and compare its return with ``default``."""
    if default not in pairs:
        raise ValueError("the default pair must be one of the pairs")
    steps = _compute_growth_and_holdings(closes, pairs).filter("test_year IS NOT NULL")
    yearly_results = _aggregate_by_pair(
        steps, ["symbol", "test_year"], pairs, "count(*) AS steps"
    )

    pair = F.struct("short_period", "long_period")
    training_window = Window.partitionBy(
        "symbol", "short_period", "long_period"
    ).orderBy("test_year")
    training_window = training_window.rowsBetween(Window.unboundedPreceding, -1)
    folds = yearly_results.withColumns(
        {
            "training_steps": F.sum("steps").over(training_window),
            "train_return_pct": (F.product("growth").over(training_window) - 1) * 100,
            "test_return_pct": F.expr("100 * (growth - 1)"),
        }
    ).filter(F.col("training_steps") >= min_training_steps)

    best_train_return = F.max("train_return_pct").over(
        Window.partitionBy("symbol", "test_year")
    )
    pair_result = F.struct(
        "short_period", "long_period", "train_return_pct", "test_return_pct"
    )
    is_default = pair == F.struct(*map(F.lit, default))
    return (
        folds.withColumn(
            "leads", F.col("train_return_pct") >= best_train_return - TIE_TOLERANCE_PCT
        )
        .groupBy("symbol", "test_year")
        .agg(
            F.min(F.when(F.col("leads"), pair_result)).alias("chosen"),
            F.max(F.when(is_default, F.col("test_return_pct"))).alias(
                "default_return_pct"
            ),
        )
        .select("symbol", "test_year", "chosen.*", "default_return_pct")
    )


def sweep_rsi_thresholds(
    gold: DataFrame, thresholds: Sequence[Pair] = RSI_THRESHOLDS, horizon: int = 5
) -> DataFrame:
    """Return the RSI rule's signal count and hit rate for each oversold/overbought pair and direction.

    A signal is a hit if the close ``horizon`` bars later has moved in the predicted direction.
    """
    forward_change = F.lead("close", horizon).over(DAILY.window) - F.col("close")
    bars = gold.select("rsi_14", forward_change.alias("move")).filter(
        "move IS NOT NULL"
    )
    hit_conditions = {BULLISH: F.col("move") > 0, BEARISH: F.col("move") < 0}

    def build_metrics(oversold: int, overbought: int, direction: str) -> Column:
        is_triggered = (
            threshold_label(F.col("rsi_14"), oversold, overbought) == direction
        )
        return F.struct(
            F.lit(oversold).alias("oversold"),
            F.lit(overbought).alias("overbought"),
            F.lit(direction).alias("direction"),
            F.count_if(is_triggered).alias("bar_count"),
            F.try_divide(
                F.count_if(is_triggered & hit_conditions[direction]),
                F.count_if(is_triggered),
            ).alias("hit_rate"),
        )

    metrics = [
        build_metrics(*levels, direction)
        for levels in thresholds
        for direction in hit_conditions
    ]
    return bars.agg(F.array(*metrics).alias("outcomes")).select(F.inline("outcomes"))


def _held_column_name(pair: Pair) -> str:
    return "held_{}_{}".format(*pair)


def _compute_growth_and_holdings(closes: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return each bar's growth factor to the next bar, the next bar's year, and a held flag for each pair."""
    sma_df = with_sma(
        closes, {f"sma_{period}": period for pair in pairs for period in pair}
    )
    next_bar_formulas = {
        "next_close": f"lead(close) {DAILY.over()}",
        "test_year": f"year(lead(date) {DAILY.over()})",
    }
    held_exprs = (
        f"next_close IS NOT NULL AND sma_{short} - sma_{long} > {TOLERANCE}D * close AS {_held_column_name((short, long))}"
        for short, long in pairs
    )
    bars = with_formulas(sma_df, next_bar_formulas)
    return bars.selectExpr(
        *KEY_COLUMNS, "try_divide(next_close, close) AS step", "test_year", *held_exprs
    )


def _aggregate_by_pair(
    steps: DataFrame,
    group_cols: Sequence[str],
    pairs: Sequence[Pair],
    agg_template: str,
) -> DataFrame:
    """Aggregate ``growth`` and the SQL in ``agg_template`` per group and pair. ``{held}`` expands to the pair's flag column."""
    metrics = [
        F.struct(
            F.expr(
                f"struct({short} AS short_period, {long} AS long_period, {agg_template.format(held=held_col)}) AS pair"
            ),
            F.product(F.expr(f"if({held_col}, step, 1D)")).alias("growth"),
        )
        for (short, long), held_col in zip(
            pairs, map(_held_column_name, pairs), strict=True
        )
    ]
    aggregated = steps.groupBy(*group_cols).agg(F.array(*metrics).alias("outcomes"))
    return aggregated.select(*group_cols, F.inline("outcomes")).select(
        *group_cols, "pair.*", "growth"
    )
