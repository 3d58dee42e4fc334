"""Tests for layers clustered by symbol, which are shuffled only once, during cleaning. All bars are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import cleaning
from candlewick.operators.cleaning import to_silver
from candlewick.operators.indicators import to_gold
from candlewick.sources.datasets import Dataset
from candlewick.sources.lake import Lake
from tests.building import (
    NAN,
    make_bar,
    bronze,
    daily_response,
    day,
    hour,
    table,
    watchlist,
)
from tests.comparing import assert_same_rows, formatted_plan

HISTORY_BARS = [
    make_bar(symbol, i, 5.0 + i % 7 + ord(symbol))
    for symbol in "ABCD"
    for i in range(30)
]


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", formatted_plan(df), re.MULTILINE))


@pytest.fixture
def write_shuffles(monkeypatch):
    """Record the shuffle count of the last DataFrame written to each table, keyed by table directory."""
    shuffle_counts = {}
    original_write = Dataset._write

    def write_spy(dataset, df, *args):
        shuffle_counts[dataset.folder.path.rpartition("/")[0]] = count_shuffles(df)
        return original_write(dataset, df, *args)

    monkeypatch.setattr(Dataset, "_write", write_spy)
    return shuffle_counts


def test_cleaning_by_symbol_matches_default_for_skewed_and_regular_symbols(
    spark, monkeypatch
):
    monkeypatch.setattr(cleaning, "BUSY_SYMBOL_ROWS", 40)
    reloads = [
        make_bar("A", i % 3, close, loaded=i % 2)
        for i in range(9)
        for close in (1.0 + i, NAN, None, -1.0)
    ]
    bronze_df = bronze(
        spark,
        [
            *HISTORY_BARS,
            *reloads,
            make_bar("B", 1, 3.0, loaded=1),
            make_bar(None, 1, 1.0),
            make_bar("B", "soon", 1.0),
        ],
    )
    assert_same_rows(
        to_silver(bronze_df, hour(9), tasks=3),
        to_silver(bronze_df, hour(9)),
        tolerance=0,
    )


def test_append_preserves_clustering_and_leaves_catalog_unchanged(spark, tmp_path):
    tables_before = spark.sql("SHOW TABLES").collect()
    root = str(tmp_path / "it's 100% a lake")
    bars_df = to_silver(bronze(spark, HISTORY_BARS), hour(9))
    Lake(spark, root, whole_layers=True).silver.clustered(3).replace(bars_df)
    silver = Lake(spark, root).silver
    silver.append(bars_df)
    counts_df = silver.read_clustered().groupBy("symbol").agg(F.count("*"))
    assert count_shuffles(counts_df) == 0
    assert_same_rows(counts_df, [(symbol, 60) for symbol in "ABCD"])
    assert spark.sql("SHOW TABLES").collect() == tables_before


def make_daily_run_args(spark):
    responses_df = table(
        spark,
        schemas.DAILY_RESPONSES,
        [daily_response(1, "A", str(day(30)), {"close": 7.0})],
    )
    return responses_df, watchlist(spark, "A"), day(30), hour(9)
