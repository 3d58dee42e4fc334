"""Test the built-in queries against their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from pathlib import Path

import pyarrow.compute as pc
import pytest

from candlewick.queries.catalog import discover_queries, build_sql, list_sql_queries
from tests.building import (
    make_edge_case_inputs,
    make_extreme_price_inputs,
    write_inputs,
)
from tests.comparing import SqlOracle, assert_same_rows, assert_same_table

QUERIES = discover_queries()
SQL_QUERIES = list_sql_queries()

# Queries that use close prices, grouped by whether a symbol's output depends only on that symbol's input.
PER_SYMBOL_QUERIES = [
    *(
        "signal_facts",
        "simple_moving_averages",
        "exponential_moving_averages",
        "macd_lines",
        "bollinger_bands",
    ),
    *(
        "weekly_indicators",
        "band_breach_episodes",
        "formatted_metrics",
        "lookback_performance",
        "signal_trades",
    ),
    *(
        "trailing_stop_trades",
        "sma_period_sweep",
        "sma_walk_forward",
        "price_jump_outliers",
        "ema_volatility_fit",
    ),
    *(
        "split_adjusted_history",
        "signal_restatements",
        "gold_incremental_refresh",
        "point_in_time_signals",
    ),
]
CROSS_SYMBOL_QUERIES = [
    *(
        "audit_gold",
        "market_breadth",
        "top_movers",
        "signal_forward_returns",
        "approx_indicator_quantiles",
    ),
    *(
        "portfolio_backtest",
        "correlated_symbols",
        "learned_vote_weights",
        "next_bar_direction",
        "symbol_clusters",
    ),
    "bad_bar_scores",
]


@pytest.fixture(scope="module")
def answers(sample_dir, tmp_path_factory):
    data_dirs = {
        "sample": sample_dir,
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_inputs()
        ),
        "poisoned": write_inputs(
            tmp_path_factory.mktemp("poisoned"), **make_extreme_price_inputs()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }
    return {dataset: SqlOracle(data_dir) for dataset, data_dir in data_dirs.items()}


@pytest.fixture(scope="module")
def results(spark, answers, request):
    """Yield a function that returns a query's result for a dataset.

    All selected cases are submitted up front and run concurrently, since small Spark jobs spend most of
    their time waiting.
    """

    def run_query(dataset, name):
        return QUERIES[name](spark, answers[dataset].data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        submit_query = cache(partial(pool.submit, run_query))
        for item in request.session.items:
            if "results" in item.fixturenames:
                submit_query(
                    item.callspec.params["tables"], item.callspec.params["name"]
                )
        yield lambda dataset, name: submit_query(dataset, name).result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(SQL_QUERIES)))
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_without_sql_has_no_nan_in_derived_columns(results, tables, name):
    result = results(tables, name)
    source_columns = {"open", "high", "low", "close"}
    for column in set(result.column_names) - source_columns:
        assert all(value == value for value in result[column].to_pylist()), column


@pytest.mark.parametrize("name", PER_SYMBOL_QUERIES)
@pytest.mark.parametrize("tables", ["poisoned"])
def test_invalid_closes_do_not_affect_other_symbols(results, tables, name):
    result = results(tables, name)
    assert_same_table(
        result.filter(pc.invert(pc.starts_with(result["symbol"], "BAD_"))),
        results("awkward", name),
    )


@pytest.mark.parametrize("name", CROSS_SYMBOL_QUERIES)
@pytest.mark.parametrize("tables", ["poisoned"])
def test_invalid_closes_do_not_fail_cross_symbol_queries(results, tables, name):
    assert len(results(tables, name)) >= len(results("awkward", name)) > 0


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


@pytest.mark.parametrize(
    "other",
    [[], [("A", 1.00001)], [("A", None)], [("B", 1.0)], [("A", 1.0), ("A", 1.0)]],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("A", 1.0)], other)
