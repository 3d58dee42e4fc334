"""Anomaly scoring for incoming bars before they are loaded.

Each bar is compared with its symbol's latest state before the bar's date. Features are normalised by
the symbol's recent returns and volumes, so one model covers both low- and high-volatility symbols. The model
stores each feature's historical median and upper quantile; quantiles are used because the history also contains
bad bars. A score of 0 is the median and 1 is the 99th percentile. A bar's score is the maximum over its features.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.dates import parse_iso_date
from candlewick.functions.numbers import clamp, finite_or_null, log_ratio
from candlewick.operators.cleaning import MAX_PRICE, MIN_PRICE, invalid_reason
from candlewick.operators.series import DAILY
from candlewick.operators.skew import input_chunk_id, salted_left_join
from candlewick.schemas import KEY_COLUMNS
from candlewick.sources.folders import materialize

MAX_SCORE = 100.0
HIGH_QUANTILE = 0.99
RECENT_BARS = 20
# Cap past absolute returns so that one bad tick does not mask anomalies in the following weeks.
MAX_STATE_MOVE = 0.2
# Minimum spread between a feature's median and upper quantile, for features that are nearly constant.
MIN_SPAN = 0.1

# Typical absolute return: defaults to 2% for a symbol with no returns yet, plus an offset to keep it above zero.
_TYPICAL_MOVE_SQL = "(coalesce(state.move, 0.02) + 0.005)"
# Expected price deviation from the state, which grows with the square root of the state's age in days.
_EXPECTED_MOVE_SQL = f"({_TYPICAL_MOVE_SQL} * sqrt(datediff(day, state.day)))"
# An opening gap is an overnight move, so it is only defined for consecutive trading sessions.
_IS_OVERNIGHT_SQL = "datediff(day, state.day) <= if(weekday(day) = 0, 3, 1)"


def _jump_from_recent_closes_sql(price_col: str) -> str:
    """Build SQL for the jump from the nearer of the last two closes, so the bar after a bad one is not flagged."""
    return f"least(abs(ln({price_col} / state.close)), abs(ln({price_col} / state.close_before))) / {_EXPECTED_MOVE_SQL}"


ANOMALY_FEATURES = {
    "close_jump": _jump_from_recent_closes_sql("close"),
    "opening_gap": f"if({_IS_OVERNIGHT_SQL}, {_jump_from_recent_closes_sql('open')}, NULL)",
    "off_trend": f"abs(ln(close / state.sma_20)) / (coalesce(state.band_width, 0D) + {_EXPECTED_MOVE_SQL})",
    "wide_range": f"ln(try_divide(greatest(open, high, low, close), least(open, high, low, close))) / {_TYPICAL_MOVE_SQL}",
    "volume_shift": "abs(log1p(volume) - state.log_volume)",
}

# Rule-based checks that need no model. Highs and lows are rounded to cents, so a close may be half a cent outside them.
HARD_VIOLATIONS = {
    "impossible_close": f"NOT close BETWEEN {MIN_PRICE} AND {MAX_PRICE}",
    "missing_value": "open + high + low + volume IS NULL",
    "impossible_value": f"least(open, high, low) <= 0 OR greatest(open, high, low) > {MAX_PRICE} OR volume < 0",
    "contradictory_range": "least(open, close, high) < low - 0.01 OR greatest(open, close) > high + 0.01",
}


@dataclass(frozen=True)
class AnomalyModel:
    """The median and upper quantile of each feature, and the score threshold for flagging a bar as suspicious."""

    spans: Mapping[str, tuple[float, float]]
    threshold: float = 1.0

    def worst_measure(self) -> Column:
        """Return a struct of the highest feature ``score`` and that feature's name as the ``reason``."""
        scores = {None: F.lit(0.0)}
        for name, (median, upper_quantile) in self.spans.items():
            scores[name] = (F.col(name) - median) / max(
                upper_quantile - median, MIN_SPAN
            )
        score_structs = (
            F.struct(score.alias("score"), F.lit(reason).cast("string").alias("reason"))
            for reason, score in scores.items()
        )
        return F.array_max(F.array(*score_structs))


def score_incoming(
    gold_df: DataFrame, incoming_df: DataFrame, alert_rate: float = 0.002
) -> DataFrame:
    """Add ``score``, ``suspicious``, ``reason`` and ``has_history`` columns to the incoming raw bars.

    If a symbol has no earlier valid bar, only the price range feature is scored and ``has_history`` is false.
    The threshold is the score exceeded by a fraction ``alert_rate`` of the valid bars in ``gold_df``, and at least 1.
    Stored bars that match any of the ``HARD_VIOLATIONS`` are excluded from both training and the per-symbol state.
    """
    history_df = materialize(
        _with_state(gold_df.filter(_first_hard_violation().isNull()))
    )
    model = _fit_anomaly_model(
        _with_anomaly_features(
            history_df.withColumns(
                {"day": F.col("date"), "state": F.col("state_before")}
            )
        ),
        alert_rate,
    )

    bars_df = incoming_df.withColumn(
        "fault", F.coalesce(invalid_reason(), _first_hard_violation())
    )
    bars_df = bars_df.withColumn("day", parse_iso_date(F.col("date")))
    bars_df = salted_left_join(
        bars_df,
        _asof_join_prior_state(bars_df, history_df),
        ["symbol", "day"],
        input_chunk_id(),
    )

    score = F.when(
        F.isnull("fault"), clamp(F.col("worst.score"), 0.0, MAX_SCORE)
    ).otherwise(MAX_SCORE)
    is_suspicious = F.isnotnull("fault") | (F.col("worst.score") > model.threshold)
    reason = F.when(is_suspicious, F.coalesce("fault", "worst.reason"))
    result_cols = (
        score.alias("score"),
        is_suspicious.alias("suspicious"),
        reason.alias("reason"),
    )
    scored_df = _with_anomaly_features(bars_df).withColumn(
        "worst", model.worst_measure()
    )
    return scored_df.select(
        *incoming_df.columns, *result_cols, F.isnotnull("state").alias("has_history")
    )


def _first_hard_violation() -> Column:
    return F.coalesce(
        *(
            F.when(F.expr(condition), name)
            for name, condition in HARD_VIOLATIONS.items()
        )
    )


def _with_state(gold_df: DataFrame) -> DataFrame:
    """Add the symbol's rolling ``state`` as of each bar, and the previous bar's state as ``state_before``."""
    rolling_window = DAILY.window.rowsBetween(1 - RECENT_BARS, Window.currentRow)
    abs_return = clamp(F.abs(log_ratio("close_before", "close")), 0.0, MAX_STATE_MOVE)
    state = F.struct(
        F.col("date").alias("day"),
        "close",
        "close_before",
        "sma_20",
        (F.try_divide("bb_upper", "bb_middle") - 1).alias("band_width"),
        F.avg(abs_return).over(rolling_window).alias("move"),
        F.avg(F.log1p("volume")).over(rolling_window).alias("log_volume"),
    )
    return (
        gold_df.withColumn("close_before", F.lag("close").over(DAILY.window))
        .select(
            *KEY_COLUMNS, "open", "high", "low", "close", "volume", state.alias("state")
        )
        .withColumn("state_before", F.lag("state").over(DAILY.window))
    )


def _asof_join_prior_state(bars_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """As-of join each distinct symbol and day to the latest state before that day, using a union and forward fill."""
    keys_df = (
        bars_df.select("symbol", "day")
        .distinct()
        .dropna()
        .withColumn("stored", F.lit(False))
    )
    states_df = history_df.selectExpr(
        "symbol", "date AS day", "true AS stored", "state"
    )
    fill_window = (
        Window.partitionBy("symbol")
        .orderBy("day", "stored")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keys_df.unionByName(states_df, allowMissingColumns=True)
        .withColumn("state", F.last("state", ignorenulls=True).over(fill_window))
        .filter("NOT stored")
        .drop("stored")
    )


def _with_anomaly_features(bars_df: DataFrame) -> DataFrame:
    """Add ``ANOMALY_FEATURES``. Non-finite values become null; without a state, all but ``wide_range`` are null."""
    features_df = bars_df.withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in ANOMALY_FEATURES.items()}
    )
    return features_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in ANOMALY_FEATURES}
    )


def _fit_anomaly_model(train_df: DataFrame, alert_rate: float) -> AnomalyModel:
    quantiles = train_df.agg(
        *(
            F.percentile_approx(name, [0.5, HIGH_QUANTILE], 1_000)
            for name in ANOMALY_FEATURES
        )
    ).first()
    spans = {
        name: tuple(span)
        for name, span in zip(ANOMALY_FEATURES, quantiles, strict=True)
        if span
    }
    threshold = train_df.agg(
        F.percentile_approx(
            AnomalyModel(spans).worst_measure()["score"], 1 - alert_rate
        )
    ).first()[0]
    return AnomalyModel(spans, max(threshold or 0.0, 1.0))
