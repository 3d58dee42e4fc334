import random
import re

import pytest
from pyspark.sql import functions as F

from candlewick.operators import hindsight
from candlewick.operators.cleaning import to_silver
from candlewick.operators.hindsight import signals_as_first_known
from candlewick.operators.indicators import to_gold
from candlewick.operators.series import DAILY, get_last_rows
from candlewick.operators.signals import to_signals
from tests.building import make_bar, bronze, day, hour, random_walk
from tests.comparing import assert_same_rows, formatted_plan


def test_point_in_time_signals_ignore_later_corrections_and_late_arriving_bars(spark):
    rows = [
        *(
            make_bar("A", 1, 10.0, loaded=1),
            make_bar("A", 1, 99.0, loaded=2.5),
            make_bar("A", 1, 40.0, loaded=3),
        ),
        *(
            make_bar("A", 2, 0.0, loaded=1),
            make_bar("A", 2, 20.0, loaded=4),
            make_bar("A", 1, 77.0, loaded=9),
        ),
        *(
            make_bar("A", 3, 30.0, loaded=2),
            make_bar("A", 3, 29.0, loaded=2),
            make_bar("A", 4, 50.0, loaded=3),
        ),
    ]
    result_df = signals_as_first_known(bronze(spark, rows * 2)).select(
        "date", "known_at", "known_bars", "close", "sma_20"
    )
    expected = [
        (1, 1, 1, 10.0, 10.0),
        (2, 4, 2, 20.0, 30.0),
        (3, 2, 2, 30.0, 20.0),
        (4, 3, 3, 50.0, 40.0),
    ]
    assert_same_rows(
        result_df,
        [(day(i), hour(load_hour), *values) for i, load_hour, *values in expected],
    )


@pytest.mark.parametrize("eras_per_pack", [3, 1_000])
def test_point_in_time_signals_match_full_rebuild_at_ingestion_time(
    spark, eras_per_pack
):
    rng, rows = random.Random(5), []
    for symbol in "AB":
        for i, close in enumerate(random_walk(130, symbol)):
            load_hour = i // 2 + rng.choice([0] * 12 + [3, 40])
            rows.append(make_bar(symbol, i, close, load_hour))
            for _ in range(rng.choice([0] * 9 + [1, 6])):
                rows.append(
                    make_bar(
                        symbol,
                        i,
                        close * rng.choice([1, 1.1, 0]),
                        load_hour + rng.randrange(60) / 2,
                    )
                )

    # Give each bar its own synthetic symbol, holding a snapshot of the history as of the bar's first valid load.
    snapshot_rows = []
    for key in {(row["symbol"], row["date"]) for row in rows}:
        known_at = min(
            row["ingested_at"]
            for row in rows
            if (row["symbol"], row["date"]) == key and row["close"] > 0
        )
        history = (
            row for row in rows if row["symbol"] == key[0] and row["date"] <= key[1]
        )
        snapshot_rows += [
            {**row, "symbol": "".join(key)}
            for row in history
            if row["ingested_at"] <= known_at
        ]
    gold_df = to_gold(to_silver(bronze(spark, snapshot_rows))).withColumn(
        "known_bars", F.row_number().over(DAILY.window)
    )
    expected_df = get_last_rows(to_signals(gold_df, keep=["known_bars"])).withColumn(
        "symbol", F.expr("left(symbol, 1)")
    )
    assert_same_rows(
        signals_as_first_known(bronze(spark, rows), eras_per_pack).select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_partition_count_scales_with_replicated_closes_without_changing_results(
    spark, monkeypatch
):
    unrevised_bars = [
        make_bar("A", i, close, loaded=i)
        for i, close in enumerate(random_walk(100, "A"))
    ]
    revised_df = bronze(
        spark,
        unrevised_bars + [make_bar("A", 0, 1.0 + i, loaded=i) for i in range(1, 100)],
    )
    baseline_df = signals_as_first_known(revised_df)
    monkeypatch.setattr(hindsight, "CLOSES_PER_TASK", 300, raising=False)
    repartitioned_df = signals_as_first_known(revised_df)

    def get_era_partition_counts(signals_df):
        return re.findall(
            r"hashpartitioning\(symbol#\d+, era#\d+L, (\d+)\)",
            formatted_plan(signals_df),
        )

    # Each of the 100 eras holds one bar of its own plus up to 50 lookback bars.
    assert get_era_partition_counts(repartitioned_df) == ["17"]
    assert get_era_partition_counts(
        signals_as_first_known(bronze(spark, unrevised_bars))
    ) == ["8"]
    assert_same_rows(repartitioned_df, baseline_df, tolerance=0)


def test_invalid_duplicate_and_sparse_rows_do_not_increase_partition_count(spark):
    # Simulate malformed records from the feed.
    invalid_bars = [
        make_bar(None, 1, 5.0),
        make_bar("A", None, 5.0),
        make_bar("A", "soon", 5.0),
        make_bar("A", 1, None),
    ]
    assert signals_as_first_known(bronze(spark, invalid_bars)).isEmpty()
    sparse_bars = [
        make_bar(symbol, bar_date, 4.0)
        for symbol in "AB"
        for bar_date in ("1900-01-02", "9999-12-31")
    ]
    result_df = signals_as_first_known(bronze(spark, (invalid_bars + sparse_bars) * 2))
    assert_same_rows(
        result_df.select("symbol", "known_bars", "sma_20"),
        [(s, n, 4.0) for s in "AB" for n in (1, 2)],
    )
    assert set(
        re.findall(r"hashpartitioning\(.*?, (\d+)\)", formatted_plan(result_df))
    ) == {"8"}
