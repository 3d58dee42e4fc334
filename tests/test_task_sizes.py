"""Test that the partition count of shuffles by symbol scales with input size, keeping task size bounded."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlewick import schemas
from candlewick.queries.catalog import discover_queries
from candlewick.sources import folders
from tests.building import make_arrow_table, make_bar, random_walk
from tests.comparing import assert_same_rows, formatted_plan

BARS = [
    make_bar(symbol, i, close)
    for symbol in "ABCDEFGHIJ"
    for i, close in enumerate(random_walk(60, symbol), 375)
]
QUERIES = [
    "macd_lines",
    "simple_moving_averages",
    "weekly_indicators",
    "top_movers",
    "signal_streaks",
    "signal_history",
    "signal_breakdown",
    "latest_signal",
    "portfolio_backtest",
    "portfolio_positions",
    "trailing_stop_trades",
    "signal_facts",
    "signal_trades",
    "latest_day_signals",
    "next_bar_direction",
    "signal_forward_returns",
    "learned_vote_weights",
]


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Return a data directory whose bars are padded to 54 MB with a column of random bytes that no query reads."""
    data_dir = tmp_path_factory.mktemp("large input")
    rng = random.Random(0)
    padding = pa.array([rng.randbytes(90_000) for _ in BARS])
    pq.write_table(
        make_arrow_table(schemas.BRONZE, BARS).append_column("padding", padding),
        data_dir / "bronze_bars.parquet",
    )
    return str(data_dir)


@pytest.fixture
def narrow_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def get_symbol_shuffle_partition_counts(plan):
    """Return the partition count of each shuffle by symbol in the plan."""
    return [
        int(count)
        for count in re.findall(r"hashpartitioning\(symbol#\d+, (\d+)\)", plan)
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_series_are_shuffled_once_with_partition_count_scaled_to_input(
    narrow_session, large_dir, monkeypatch, name
):
    dataframe_cls = type(narrow_session.range(0))
    plans = []
    write_and_read = folders._write_and_read
    collect = dataframe_cls.collect

    def record_plan(df):
        plans.append(formatted_plan(df).partition("===== Subqueries")[0])
        return df

    monkeypatch.setattr(
        folders,
        "_write_and_read",
        lambda df, path: write_and_read(record_plan(df), path),
    )
    monkeypatch.setattr(dataframe_cls, "collect", lambda df: collect(record_plan(df)))
    record_plan(discover_queries()[name](narrow_session, large_dir))
    assert [
        get_symbol_shuffle_partition_counts(plan)
        for plan in plans
        if "ingested_at" in plan
    ] == [[6]]


def test_results_are_independent_of_partition_count(
    narrow_session, large_dir, tmp_path
):
    pq.write_table(
        make_arrow_table(schemas.BRONZE, BARS), tmp_path / "bronze_bars.parquet"
    )
    padded_df, unpadded_df = (
        discover_queries()["macd_lines"](narrow_session, data_dir)
        for data_dir in (large_dir, str(tmp_path))
    )
    assert_same_rows(padded_df, unpadded_df, tolerance=0)
