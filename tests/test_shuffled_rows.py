"""Test that jobs avoid unnecessary shuffles when writing tables. All bars are synthetic."""

import pytest
from candlewick.operators.cleaning import to_silver
from candlewick.operators.indicators import to_gold
from candlewick.plans import loading
from candlewick.sources import datasets
from tests.building import make_bar, bronze, day, hour, random_walk, table, watchlist
from tests.comparing import assert_same_rows

HISTORY_BARS = [
    make_bar(symbol, 10 * i, close)
    for symbol in "ABCD"
    for i, close in enumerate(random_walk(60, symbol))
]


@pytest.fixture
def history(spark, tmp_path):
    bronze(spark, HISTORY_BARS).repartition(2).write.parquet(str(tmp_path / "history"))
    return spark.read.parquet(str(tmp_path / "history"))


@pytest.fixture
def gathered(monkeypatch):
    """Treat all files as large and record how many rows each write still repartitions."""
    row_counts = []
    repartition = datasets.Dataset._gathered
    monkeypatch.setattr(datasets, "_GATHER_BYTES", 0, raising=False)
    monkeypatch.setattr(
        datasets.Dataset,
        "_gathered",
        lambda self, df: row_counts.append(df.count()) or repartition(self, df),
    )
    return row_counts


def test_finer_partition_grain_still_requires_repartitioning(
    monthly_lake, history, gathered
):
    loading.initialize_lake(monthly_lake, history)
    assert gathered == [len(HISTORY_BARS)]


def test_compacted_bars_are_not_reshuffled(lake, history, gathered):
    loading.initialize_lake(lake, history.union(history))
    assert loading.compact_bronze_table(lake) == len(HISTORY_BARS)
    assert gathered == []
    assert_same_rows(lake.bronze.read(), history)


def test_insert_into_large_history_repartitions_only_new_bars(
    spark, lake, history, gathered
):
    new_bars = [make_bar("A", 600, 80.0, loaded=9), make_bar("B", 600, 90.0, loaded=9)]
    loading.initialize_lake(lake, history)
    loading.insert_bars(lake, bronze(spark, new_bars), hour(9))
    assert gathered == [2]
    assert_same_rows(lake.bronze.read(), bronze(spark, HISTORY_BARS + new_bars))
