"""Estimate a weight for each rule's vote by regressing next-bar returns on the votes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numbers import clamp, percent_change
from candlewick.functions.rules import label_to_vote
from candlewick.operators.series import DAILY
from candlewick.schemas import RULE_COLUMNS


def fit_vote_weights(signals: DataFrame, limit_pct: float = 10.0) -> DataFrame:
    """Fit least-squares weights for the four votes against the next bar's return, which is clipped to ``limit_pct``.

    There are only 81 vote combinations, so the count and mean return of each are sufficient statistics.
    Spark aggregates the history to those, and the 81-row problem is solved exactly on the driver. If
    several solutions fit equally well, the minimum-norm solution is returned.
    """
    examples = signals.withColumn(
        "next_close", F.lead("close").over(DAILY.window)
    ).filter("next_close IS NOT NULL")
    target = clamp(percent_change("close", "next_close"), -limit_pct, limit_pct)
    group_stats = (
        examples.groupBy(*(label_to_vote(F.col(rule)) for rule in RULE_COLUMNS))
        .agg(F.count("*"), F.avg(target))
        .collect()
    )

    stats = np.array(group_stats, dtype=float).reshape(-1, len(RULE_COLUMNS) + 2)
    sqrt_counts = np.sqrt(stats[:, -2])
    design_matrix = (
        np.column_stack([np.ones(len(stats)), stats[:, : len(RULE_COLUMNS)]])
        * sqrt_counts[:, None]
    )
    weights = np.linalg.lstsq(design_matrix, stats[:, -1] * sqrt_counts, rcond=1e-10)[0]

    terms = [
        F.struct(F.lit(term).alias("term"), F.lit(float(weight)).alias("weight"))
        for term, weight in zip(["intercept", *RULE_COLUMNS], weights, strict=True)
    ]
    example_count = (
        F.lit(sum(row[-2] for row in group_stats)).cast("bigint").alias("example_count")
    )
    return signals.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*terms)), example_count
    )
