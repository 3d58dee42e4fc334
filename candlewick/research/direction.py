"""Logistic regression that predicts whether the next close is higher, with a chronological train/test split."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.events import Event, Reporter, log_event
from candlewick.functions.numbers import clamp
from candlewick.operators.series import DAILY
from candlewick.schemas import KEY_COLUMNS
from candlewick.sources.folders import materialize

# Features are independent of the price level and bounded to [-1, 1] to limit the influence of bad ticks.
FEATURES = {
    "rsi": "(rsi_14 - 50) / 50",
    "last_move": "tanh(20 * ln(close / previous))",
    "unchanged": "double(close = previous)",
    "momentum": "tanh(100 * macd_histogram / close)",
    "trend": "tanh(10 * (sma_20 - sma_50) / close)",
    "band_position": "tanh(try_divide(close - bb_middle, bb_upper - bb_middle))",
}
BASELINE_FEATURES = ("rsi",)

# Light regularization keeps weights finite when a feature perfectly separates the classes, as with trading halts.
L2_PENALTY = 1e-3
# Probabilities are clamped to [MARGIN, 1 - MARGIN].
MARGIN = 1e-6


@dataclass(frozen=True)
class DirectionModel:
    """Logistic regression coefficients, with weights keyed by feature name."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the probability of a higher next close as an expression over the feature columns."""
        logit = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return clamp(1 / (1 + F.exp(-logit)), MARGIN, 1 - MARGIN)


def build_examples(gold: DataFrame, test_from: date) -> DataFrame:
    """Build features and a label for each bar that has a next bar, split into train/test by the next bar's date."""
    window = DAILY.window
    bars = gold.withColumns(
        {
            "previous": F.lag("close").over(window),
            "went_up": F.lead("close").over(window) > F.col("close"),
            "data_split": F.when(
                F.lead("date").over(window) < test_from, "train"
            ).otherwise("test"),
        }
    )
    feature_exprs = (
        f"coalesce(nanvl({formula}, 0D), 0D) AS {name}"
        for name, formula in FEATURES.items()
    )
    return bars.filter("went_up IS NOT NULL").selectExpr(
        *KEY_COLUMNS, "data_split", "went_up", *feature_exprs
    )


def fit(
    train_df: DataFrame, features: Sequence[str], reg_param: float = 0.0
) -> DirectionModel:
    """Fit a logistic regression, falling back to the smoothed base rate if either class is missing."""
    positive_count, negative_count = train_df.selectExpr(
        "count_if(went_up)", "count_if(NOT went_up)"
    ).first()
    if not positive_count or not negative_count:
        return DirectionModel(math.log((positive_count + 1) / (negative_count + 1)), {})
    labeled_df = train_df.select(
        F.expr("double(went_up) AS label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    model = LogisticRegression(regParam=reg_param).fit(labeled_df)
    return DirectionModel(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )


def forecast_direction(
    gold: DataFrame, test_from: date, report: Reporter = log_event
) -> DataFrame:
    """Predict ``p_up`` for each bar that has a next bar, training only on outcomes before ``test_from``.

    Reports the log loss of the model and of an RSI-only baseline on both splits. The baseline is used
    instead of the model if its training loss is lower.
    """
    examples = materialize(build_examples(gold, test_from))
    train_df = examples.filter("data_split = 'train'")
    candidates = {
        "model": fit(train_df, list(FEATURES), L2_PENALTY),
        "baseline": fit(train_df, BASELINE_FEATURES),
    }

    losses = examples.groupBy("data_split").agg(
        *(_log_loss(model).alias(name) for name, model in candidates.items())
    )
    best_name = "model"
    for row in losses.collect():
        report(Event("evaluated", "direction_log_loss", row.asDict()))
        if row.data_split == "train":
            best_name = min(candidates, key=row.asDict().get)
    return examples.select(
        *KEY_COLUMNS,
        "data_split",
        "went_up",
        candidates[best_name].probability().alias("p_up"),
    )


def _log_loss(model: DirectionModel) -> Column:
    p_up = model.probability()
    return -F.avg(F.ln(F.when(F.col("went_up"), p_up).otherwise(1 - p_up)))
