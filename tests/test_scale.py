"""Tests for query plan properties that matter on a cluster: shuffles, predicate pushdown and data skew."""

import re
from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from candlewick.operators.cleaning import dropped_rows, rows_of_day, to_silver
from candlewick.operators.indicators import to_gold
from candlewick.operators.ordering import with_running_totals
from candlewick.operators.skew import salted_left_join, with_ordered_slices
from candlewick.queries.catalog import discover_queries
from candlewick.sources import folders
from tests.building import make_bar, bronze, day, table
from tests.comparing import assert_same_rows, formatted_plan

# One shuffle deduplicates bars and one partitions them by symbol; a third regroups by date or label.
EXPECTED_SHUFFLE_COUNTS = {
    "decode_daily_bars": 0,
    "decode_range_bars": 0,
    "clean_bars": 1,
    "signal_facts": 2,
    "macd_lines": 2,
    "weekly_indicators": 2,
    "signal_history": 2,
    "crossover_events": 2,
    "signal_streaks": 2,
    "signal_trades": 2,
    "lookback_performance": 2,
    "sma_walk_forward": 2,
    "top_movers": 3,
    "vote_patterns": 3,
}


def plan_of(result):
    return result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_plan_is_jvm_only_with_expected_shuffle_count(
    spark, sample_dir, name, shuffles
):
    plan = plan_of(discover_queries()[name](spark, sample_dir))
    assert plan.count("Exchange ") == shuffles
    assert plan.count("FileScan") == 1
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_deduplication_uses_partial_aggregation_before_first_shuffle(spark, sample_dir):
    pre_shuffle_plan = plan_of(
        discover_queries()["signal_facts"](spark, sample_dir)
    ).split("Exchange ")[-1]
    assert "partial_max" in pre_shuffle_plan
    assert "vwap" not in pre_shuffle_plan


def test_all_indicators_and_rules_share_four_window_operators(spark, sample_dir):
    assert (
        plan_of(discover_queries()["signal_facts"](spark, sample_dir)).count("Window ")
        == 4
    )


def test_unused_indicators_are_not_computed(spark, sample_dir):
    assert not re.search(
        "var_pop|_block", plan_of(discover_queries()["rsi_screen"](spark, sample_dir))
    )


def test_each_body_and_each_element_is_parsed_once(spark, sample_dir):
    assert (
        plan_of(discover_queries()["decode_daily_bars"](spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )
    assert (
        plan_of(discover_queries()["decode_range_bars"](spark, sample_dir)).count(
            "from_json"
        )
        == 2
    )


def test_symbol_page_pushes_symbol_and_date_filters_to_every_scan(spark, sample_dir):
    plan = formatted_plan(discover_queries()["symbol_page"](spark, sample_dir))
    assert (
        plan.count("EqualTo(SYMBOL,OMNIDX)")
        == plan.count("LessThanOrEqual(DATE,2026-03-14)")
        == 3
    )
    assert "bronze_bars" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("audit_silver", 3),
        ("audit_gold", 3),
        ("audit_signals", 3),
        ("chart_series", 11),
        ("signal_range", 10),
    ],
)
def test_bronze_is_scanned_and_cleaned_once(
    spark, sample_dir, monkeypatch, name, shuffles
):
    materialized_dfs = []
    write_and_read = folders._write_and_read
    monkeypatch.setattr(
        folders,
        "_write_and_read",
        lambda df, path: materialized_dfs.append(df) or write_and_read(df, path),
    )
    result_df = discover_queries()[name](spark, sample_dir)
    plans = "".join(map(plan_of, [*materialized_dfs, result_df]))
    assert len(re.findall("FileScan.*bronze_bars", plans)) == 1
    assert plans.count("Exchange hashpartitioning") <= shuffles


def test_symbols_are_filtered_before_window_operators(spark, sample_dir):
    assert (
        "LeftSemi"
        in plan_of(discover_queries()["signal_range"](spark, sample_dir)).split(
            "Window "
        )[-1]
    )


@pytest.mark.parametrize("hot", ["'HOT'", "NULL"])
def test_salted_join_distributes_hot_key_and_matches_left_join(spark, hot):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000).selectExpr(
        f"if(id % 2 = 0, {hot}, string(id % 101)) AS key", "id"
    )
    lookup_df = table(
        session,
        "key string, value int",
        [("HOT", 1), ("HOT", 2), ("7", 3), (None, 4), ("unused", 5)],
    )
    joined_df = salted_left_join(
        skewed_df, lookup_df, ["key"], F.col("id"), rows_per_slice=50
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_hot_key_is_split_into_balanced_ordered_slices(spark):
    loads_df = spark.range(6000).selectExpr(
        "if(id < 5000, 'HOT', string(id % 50)) AS key", "if(id = 0, -1e9, id) AS at"
    )
    sliced_rows = (
        with_ordered_slices(loads_df, ["key"], "at", rows_per_slice=100)
        .orderBy("at")
        .collect()
    )
    hot_key_slices = [row.slice for row in sliced_rows if row.key == "HOT"]
    assert hot_key_slices == sorted(hot_key_slices)
    assert max(Counter(hot_key_slices).values()) < 50
    assert {row.slice for row in sliced_rows if row.key != "HOT"} == {0}


@pytest.mark.parametrize(
    ("operator", "lost"), [(dropped_rows, 1), (partial(rows_of_day, day=day(1)), 0)]
)
def test_exact_duplicates_in_one_file_are_distributed_across_partitions(
    spark, tmp_path, operator, lost
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df = bronze(session, [make_bar("A", 1, 1.0)]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(300_000)))
    )
    duplicates_df.drop("copy").write.parquet(str(tmp_path / "copies"))
    result_df = operator(session.read.parquet(str(tmp_path / "copies")))
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000 - lost
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_running_totals_carry_across_years(spark):
    dates = [
        date(2020, 5, 1),
        date(2020, 12, 31),
        date(2023, 1, 1),
        date(2024, 2, 2),
        date(2024, 2, 3),
    ]
    changes_df = table(
        spark,
        "date date, change long",
        list(zip(dates, [5, -2, 10, 1, -20], strict=True)),
    )
    totals = (
        with_running_totals(changes_df, {"total": "change"}).orderBy("date").collect()
    )
    assert [row.total for row in totals] == [5, 3, 13, 14, -6]
