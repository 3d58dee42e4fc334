import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from candlewick.operators import audits
from candlewick.operators.cleaning import to_silver
from candlewick.plans.loading import initialize_lake
from candlewick.sources import folders
from candlewick.sources.datasets import InterruptedSwapError, PartitionLayout
from candlewick.sources.lake import Lake
from candlewick.sources.tables import OWN_VERSIONS_RETAINED, TableAbsent
from tests.building import make_bar, bronze
from tests.comparing import formatted_plan


def run_bar_checks(df):
    return audits.run_checks(
        df,
        [audits.in_range("close", 0, 10), audits.min_rows(2), audits.no_nulls("date")],
    )


def read_sorted_closes(table):
    return sorted(row.close for row in table.read().collect())


def bars(spark, *closes):
    return bronze(spark, [make_bar("A", i, close) for i, close in enumerate(closes)])


def test_missing_table_reads_as_empty_or_raises(lake):
    assert lake.bronze.read_or_empty().isEmpty()
    with pytest.raises(TableAbsent):
        lake.bronze.read()


def test_staged_rows_are_hidden_until_commit_and_existing_readers_keep_their_snapshot(
    spark, lake
):
    lake.bronze.replace(bars(spark, 1.0))
    snapshot_df = lake.bronze.read()
    with lake.bronze.staging(bars(spark, 2.0, 3.0)) as staged:
        assert staged.row_count == 2
        assert read_sorted_closes(lake.bronze) == [1.0]
    assert read_sorted_closes(lake.bronze) == [2.0, 3.0]
    assert snapshot_df.first().close == 1.0
    assert not lake.bronze.has_staging()


def test_run_expires_only_its_own_versions(spark, lake):
    lake.bronze.replace(bars(spark, 0.5))
    reopened_lake = Lake(spark, lake.root.path)
    for close in range(OWN_VERSIONS_RETAINED + 1):
        reopened_lake.bronze.replace(bars(spark, float(close)))
    assert [Path(path).name for path in reopened_lake.bronze.superseded()] == [
        "v00000001",
        "v00000003",
        "v00000004",
    ]


def test_upsert_rewrites_only_affected_partitions(spark, monthly_lake):
    table = monthly_lake.bronze
    table.replace(
        bronze(
            spark,
            [
                make_bar("A", 1, 1.0),
                make_bar("A", 40, 2.0),
                make_bar("A", 41, 3.0),
                make_bar("A", "soon", 4.0),
            ],
        )
    )
    files_before = set(table.read().inputFiles())
    table.upsert(bronze(spark, [make_bar("A", 41, 5.0), make_bar("A", 70, 6.0)]))
    assert read_sorted_closes(table) == [1.0, 2.0, 4.0, 5.0, 6.0]
    unchanged_files = files_before & set(table.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {
        "period=2025-01",
        "period=undated",
    }


def test_upsert_raises_after_interrupted_partition_swap(spark, monthly_lake):
    table = monthly_lake.bronze
    table.replace(bars(spark, 1.0, 2.0))
    partition_dir = Path(table.folder.path, "v00000001", "period=2025-01")
    staging_dir = partition_dir.with_name(".spark-staging-0")
    staging_dir.mkdir()
    orphaned_dir = partition_dir.rename(staging_dir / partition_dir.name)
    with pytest.raises(InterruptedSwapError, match="period=2025-01"):
        table.upsert(bars(spark, 3.0))
    orphaned_dir.rename(partition_dir)
    table.upsert(bars(spark, 3.0))
    assert read_sorted_closes(table) == [2.0, 3.0]


def test_reopened_lake_keeps_partition_grain_when_unspecified(spark, monthly_lake):
    monthly_lake.bronze.replace(bars(spark, 1.0))
    reopened_lake = Lake(spark, monthly_lake.root.path)
    reopened_lake.bronze.append(bronze(spark, [make_bar("A", 40, 2.0)]))
    reopened_lake.bronze.replace(reopened_lake.bronze.read())
    reopened_lake.silver.replace(to_silver(reopened_lake.bronze.read()))
    for table in (reopened_lake.bronze, reopened_lake.silver):
        assert read_sorted_closes(table) == [1.0, 2.0]
        assert {Path(file).parent.name for file in table.read().inputFiles()} == {
            "period=2025-01",
            "period=2025-02",
        }


def test_batch_lookup_uses_partition_pruning(spark, monthly_lake):
    table = monthly_lake.bronze
    table.replace(
        bronze(
            spark,
            [
                make_bar("A", 1, 1.0),
                make_bar("A", 40, 2.0),
                make_bar("A", 70, 3.0),
                make_bar("A", "soon", 4.0),
            ],
        )
    )
    stored_df = table.read_dates_of(
        bronze(spark, [make_bar("B", 1, 9.0), make_bar("B", "soon", 9.0)])
    )
    assert sorted(row.close for row in stored_df.collect()) == [1.0, 4.0]
    assert "PartitionFilters" in formatted_plan(stored_df)


@pytest.mark.parametrize("grain", [None, "month"])
def test_catalog_table_tracks_current_version(spark, tmp_path, grain):
    lake = Lake(
        spark,
        str(tmp_path / "it's a lake"),
        grain=grain,
        catalog_prefix=f"named_{grain}".lower(),
    )
    initialize_lake(lake, bars(spark, 1.0))
    query = f"SELECT sum(close) FROM {lake.namespace('bronze')}.bars"
    assert spark.sql(query).first()[0] == 1
    lake.bronze.append(bars(spark, 2.0))
    assert spark.sql(query).first()[0] == 3
    lake.bronze.replace(bars(spark, 7.0))
    initialize_lake(lake, bars(spark, 1.0))
    assert spark.sql(query).first()[0] == 7


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with folders.materialized(bars(spark, 1.0)) as stored_df:
        file = stored_df.inputFiles()[0].removeprefix("file://")
        assert file.startswith(
            folders.get_shared_folder(spark).path.removeprefix("file:")
        )
    assert not os.path.exists(file)


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_new_lake_is_partitioned_by_year_and_persists_bucket_count(spark, tmp_path):
    root = str(tmp_path / "lake")
    assert {table.layout for table in Lake(spark, root).layers} == {
        PartitionLayout("year")
    }
    Lake(spark, root, buckets=4).silver.replace(to_silver(bars(spark, 1.0)))
    assert (
        Lake(spark, root).gold.layout
        == Lake(spark, root).silver.stored_layout()
        == PartitionLayout("year", 4)
    )


def test_deleting_last_row_empties_partition(spark, tmp_path):
    silver = Lake(spark, str(tmp_path), grain="month", buckets=2).silver
    silver.replace(
        to_silver(bronze(spark, [make_bar("A", 1, 1.0), make_bar("A", 40, 2.0)]))
    )
    keys_df = to_silver(bronze(spark, [make_bar("A", 40, 2.0)]))
    assert [
        row.close
        for row in silver.read_upserted(
            keys_df, lambda stored_df: stored_df.limit(0)
        ).collect()
    ] == [1.0]
    assert read_sorted_closes(silver) == [1.0, 2.0]
    assert silver.upsert(keys_df, resolve=lambda stored_df: stored_df.limit(0)) == 0
    assert read_sorted_closes(silver) == [1.0]
