"""Tests for the fitted models against brute-force solutions and synthetic data with known ground truth."""

import math
import random

import numpy as np
import pytest

from candlewick.functions.rules import LABELS
from candlewick.operators.indicators import to_gold
from candlewick.research import clusters, correlation, direction, volatility, votes
from candlewick.schemas import RULE_COLUMNS
from tests.building import INF, NAN, make_closes, day, random_walk, table
from tests.comparing import collect_rows

LABELLED_SCHEMA = "symbol string, date date, close double, " + ", ".join(
    f"{rule} string" for rule in RULE_COLUMNS
)
FEATURES_SCHEMA = (
    "symbol string, mean_move double, mean_rsi double, active_share double"
)


def prices_from_returns(returns):
    return (100 * np.exp(np.concatenate([[0], np.cumsum(returns)]))).tolist()


def mean_forecast_error(prices, alpha):
    squared_returns = (100 * np.diff(np.log(prices))) ** 2
    forecast, squared_errors = squared_returns[0], []
    for value in squared_returns[1:]:
        squared_errors.append((value - forecast) ** 2)
        forecast += alpha * (value - forecast)
    return np.mean(squared_errors)


def test_smoothing_factor_matches_grid_search_optimum(spark):
    regime_shift_prices = prices_from_returns([0.001, -0.001] * 30 + [0.08, -0.08] * 30)
    series = {
        "A": random_walk(200, 1),
        "B": random_walk(30, 2),
        "FLAT": [3.0] * 40,
        "SHIFT": regime_shift_prices,
    }
    fits = {
        row.symbol: row
        for row in volatility.fit_smoothing(
            make_closes(spark, **series, SHORT=[1.0] * 29)
        ).collect()
    }
    assert set(fits) == set(series)
    for symbol, prices in series.items():
        min_error = min(
            mean_forecast_error(prices, step / 100) for step in range(1, 101)
        )
        assert fits[symbol].value_count == len(prices) - 1
        assert (
            fits[symbol].fitted_error
            == pytest.approx(min_error)
            == mean_forecast_error(prices, fits[symbol].alpha)
        )
        assert fits[symbol].default_error == pytest.approx(
            mean_forecast_error(prices, 2 / 27)
        )


@pytest.mark.parametrize(
    "tile_symbols", [2048, 16], ids=["whole buckets", "tiled buckets"]
)
def test_correlated_pairs_have_high_recall_and_no_false_positives(spark, tile_symbols):
    rng = np.random.default_rng(1)
    sector_returns = rng.normal(0, 0.02, (12, 40))
    returns = {
        f"S{i:03}": sector_returns[i % 12] + rng.normal(0, 0.01, 40) for i in range(150)
    }
    returns |= {f"TWIN{i:02}": sector_returns[0] for i in range(40)}
    excluded = {
        "FLAT": [5.0] * 41,
        "STEADY": [2.0**i for i in range(41)],
        "YOUNG": prices_from_returns(sector_returns[0][:29]),
    }
    excluded["BROKEN"] = [*prices_from_returns(sector_returns[0])[:-2], NAN, INF]
    bars_df = make_closes(
        spark,
        **{
            symbol: prices_from_returns(log_returns)
            for symbol, log_returns in returns.items()
        },
        **excluded,
    )
    actual = collect_rows(
        correlation.find_correlated_pairs(
            bars_df, day(1), day(80), tile_symbols=tile_symbols
        )
    )

    symbols = list(returns)
    corr_matrix = np.corrcoef(list(returns.values()))
    expected = {
        (symbols[a], symbols[b]): corr_matrix[a, b]
        for a, b in np.argwhere(np.triu(corr_matrix, 1) >= 0.8)
    }
    assert len({pair[:2] for pair in actual}) == len(actual) >= 0.98 * len(expected)
    assert all(
        math.isclose(expected[left, right], corr) for left, right, corr in actual
    )


def test_lsh_candidate_pair_fraction_decreases_with_symbol_count():
    lsh_params = [
        correlation.choose_lsh_params(symbol_count, 0.8, 0.995)
        for symbol_count in (10**5, 10**7, 10**9)
    ]
    candidate_fractions = [bands / 2**bits for bits, bands in lsh_params]
    assert (
        candidate_fractions[0]
        > 10 * candidate_fractions[1]
        > 100 * candidate_fractions[2]
    )


@pytest.mark.parametrize("independent_rules", [4, 2], ids=["unique fit", "tied fits"])
def test_vote_weights_match_least_squares_solution(spark, independent_rules):
    rng = random.Random(2)
    closes = random_walk(400, 3, step=0.07)
    labels = [
        [rng.choice(LABELS) for _ in range(independent_rules)]
        * (4 // independent_rules)
        for _ in closes
    ]
    signals_df = table(
        spark,
        LABELLED_SCHEMA,
        [("A", day(i), closes[i], *labels[i]) for i in range(len(closes))],
    )
    design_matrix = [
        [1, *({"bullish": 1, "bearish": -1, "neutral": 0}[label] for label in row)]
        for row in labels[:-1]
    ]
    expected = np.linalg.pinv(design_matrix, 1e-10) @ np.clip(
        100 * (np.divide(closes[1:], closes[:-1]) - 1), -10, 10
    )
    actual = votes.fit_vote_weights(signals_df).collect()
    assert [row.weight for row in actual] == pytest.approx(expected, abs=1e-9)
    assert [(row.term, row.example_count) for row in actual] == [
        (term, 399) for term in ["intercept", *RULE_COLUMNS]
    ]


def test_direction_model_learns_momentum_without_lookahead_bias(spark):
    def make_momentum_prices(seed):
        rng, returns = random.Random(seed), [0.0]
        for _ in range(198):
            returns.append(0.6 * returns[-1] + rng.gauss(0, 0.01))
        return prices_from_returns(returns)

    series = {f"S{seed}": make_momentum_prices(seed) for seed in range(12)} | {
        "FLAT": [2.0] * 200,
        "LONE": [1.0],
    }
    events = []
    scored = direction.forecast_direction(
        to_gold(make_closes(spark, **series)), day(300), events.append
    ).collect()
    held_out = [row for row in scored if row.data_split == "test"]
    losses = {event.facts["data_split"]: event.facts for event in events}
    log_loss = -np.mean(
        [math.log(row.p_up if row.went_up else 1 - row.p_up) for row in held_out]
    )
    assert (len(scored), len(held_out)) == (13 * 199, 13 * 50)
    assert losses["test"]["model"] == pytest.approx(log_loss)
    assert log_loss < losses["test"]["baseline"] - 0.05

    perturbed_series = {
        symbol: prices[:150] + prices[150:][::-1] for symbol, prices in series.items()
    }
    rescored = direction.forecast_direction(
        to_gold(make_closes(spark, **perturbed_series)), day(300)
    ).collect()
    before, after = (
        {row[:2]: row.p_up for row in rows if row.data_split == "train"}
        for rows in (scored, rescored)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_direction_model_returns_valid_probability_for_single_class(spark):
    scored_df = direction.forecast_direction(
        to_gold(make_closes(spark, A=[1.0, 2.0, 3.0, 4.0])), day(99)
    )
    assert [row.p_up for row in scored_df.collect()] == pytest.approx([0.8] * 3)


def test_symbols_are_assigned_to_nearest_centroid(spark):
    points = np.random.default_rng(4).lognormal(size=(600, 3)) * [0.01, 40, 0.2]
    points[:200] = points[0]
    features_df = table(
        spark,
        FEATURES_SCHEMA,
        [(f"S{i:03}", *point) for i, point in enumerate(points.tolist())],
    )
    cluster_ids = np.array(
        [
            row.cluster_id
            for row in clusters.cluster_symbols(features_df).orderBy("symbol").collect()
        ]
    )
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [scaled[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert set(cluster_ids) == set(range(5))
    assert (
        np.mean(
            ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == cluster_ids
        )
        >= 0.99
    )


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    features_df = table(
        spark, FEATURES_SCHEMA, [(f"S{i}", 0.1, 40.0 + i % 3, 0.5) for i in range(12)]
    )
    clustered_df = clusters.cluster_symbols(features_df).select(
        "mean_rsi", "cluster_id"
    )
    assert set(collect_rows(clustered_df)) == {(40, 0), (41, 1), (42, 2)}
