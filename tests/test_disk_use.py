"""Tests for the shuffle volume and disk usage of table writes."""

import os

import pyarrow.parquet as pq
import pytest

from candlewick.operators.cleaning import to_silver
from candlewick.sources import datasets
from tests.building import make_bar, bronze
from tests.comparing import assert_same_rows

HISTORY_BARS = [
    make_bar(f"S{symbol_idx}", i, 5.0) for symbol_idx in range(20) for i in range(100)
]


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        name
        for local_dir in local_dirs
        for _, _, names in os.walk(local_dir)
        for name in names
        if "shuffle_" in name
    }


def test_write_cleans_up_shuffle_files_and_restores_config(spark, monthly_lake):
    files_before = list_shuffle_files(spark)
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    monthly_lake.silver.replace(to_silver(bronze(spark, HISTORY_BARS)))
    assert list_shuffle_files(spark) <= files_before
    assert spark.conf.get(config_key) == "false"


def test_upsert_shuffles_only_rows_in_changed_key_ranges(spark, lake, monkeypatch):
    lake.bronze.replace(bronze(spark, HISTORY_BARS))
    row_counts = []
    original_gathered = datasets.Dataset._gathered
    monkeypatch.setattr(
        datasets.Dataset,
        "_gathered",
        lambda dataset, df: row_counts.append(df.count())
        or original_gathered(dataset, df),
    )
    updates = [
        make_bar("S0", 10, 6.0),
        make_bar("S0", 12, 6.0),
        make_bar("S1", 100, 6.0),
    ]
    assert lake.bronze.upsert(bronze(spark, updates)) == len(HISTORY_BARS) + 1
    assert row_counts == [4]
    assert_same_rows(
        lake.bronze.read(),
        bronze(
            spark, [*HISTORY_BARS[:10], HISTORY_BARS[11], *HISTORY_BARS[13:], *updates]
        ),
    )


@pytest.mark.parametrize("slots", [1, 1_000])
@pytest.mark.parametrize("key", [["symbol", "date"], ["symbol"], ["date"]])
def test_upsert_preserves_null_and_duplicate_keys_regardless_of_slot_collisions(
    spark, lake, monkeypatch, slots, key
):
    monkeypatch.setattr(datasets, "_SPAN_SLOTS", slots)
    existing_df = bronze(
        spark,
        [
            make_bar(symbol, bar_date, 1.0)
            for symbol in ("A", "B", None)
            for bar_date in (1, 2, 3, "soon")
        ]
        * 2,
    )
    existing_df = existing_df.union(existing_df.replace("soon", None, "date"))
    updates_df = bronze(
        spark,
        [make_bar("A", 1, 2.0), make_bar("A", "soon", 2.0), make_bar(None, 2, 2.0)],
    )
    lake.bronze.replace(existing_df)
    lake.bronze.upsert(updates_df, key)
    assert_same_rows(
        lake.bronze.read(),
        updates_df.unionByName(existing_df.join(updates_df, key, "left_anti")),
    )


def test_new_and_rewritten_partitions_are_compressed_with_zstd(spark, monthly_lake):
    monthly_lake.bronze.replace(bronze(spark, HISTORY_BARS))
    monthly_lake.bronze.upsert(bronze(spark, [make_bar("S0", 10, 6.0)]))
    footers = [
        pq.read_metadata(file.removeprefix("file://"))
        for file in monthly_lake.bronze.read().inputFiles()
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
