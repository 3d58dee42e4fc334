import pytest

from candlewick.operators import cleaning
from tests.building import NAN, make_bar, bronze, day, hour
from tests.comparing import assert_same_rows, collect_rows

BRONZE_ROWS = [
    make_bar("A", 1, 10.0, loaded=1),
    make_bar("A", 1, 11.0, loaded=2),
    make_bar("A", 2, 12.0, loaded=1),
    make_bar("A", 2, 0.0, loaded=2),
    make_bar("A", "2026-02-30", 13.0),
    make_bar("A", "2026-3-6", 14.0),
    make_bar("B", 1, None),
    make_bar("B", 2, -1.0),
    make_bar("B", 3, 0.005),
    make_bar(None, 1, 5.0),
]


def test_silver_validates_before_deduplicating(spark):
    silver_df = cleaning.to_silver(bronze(spark, BRONZE_ROWS), hour(9)).select(
        "symbol", "date", "close", "transformed_at"
    )
    expected = [("A", day(1), 11.0), ("A", day(2), 12.0), ("B", day(3), 0.005)]
    assert_same_rows(silver_df, [(*row, hour(9)) for row in expected])


def test_compaction_keeps_latest_record_without_validating(spark):
    compacted_df = cleaning.compacted(bronze(spark, BRONZE_ROWS * 2)).select("close")
    assert_same_rows(
        compacted_df,
        [(close,) for close in (11.0, 0.0, 13.0, 14.0, None, -1.0, 0.005, 5.0)],
    )


def test_tiebreak_keeps_greatest_values_with_null_lowest_and_nan_highest(spark):
    rows = [
        make_bar("A", 1, close, open=open_price)
        for close, open_price in ((9.0, None), (1.0, -5.0))
    ]
    rows += [
        make_bar("B", 1, close, open=open_price)
        for close, open_price in ((9.0, 1e9), (2.0, NAN))
    ]
    for clean in (cleaning.to_silver, cleaning.silver_closes):
        assert_same_rows(
            clean(bronze(spark, rows)).select("symbol", "close"),
            [("A", 1.0), ("B", 2.0)],
        )


def test_dropped_rows_excludes_exactly_one_copy_of_latest_record(spark):
    bronze_df = bronze(
        spark, [make_bar("A", 1, 2.0, loaded=1)] * 40 + [make_bar("A", 1, 1.0)] * 3
    ).repartition(6)
    dropped_df = cleaning.dropped_rows(bronze_df).groupBy("close", "reason").count()
    assert_same_rows(dropped_df, [(2.0, "superseded", 39), (1.0, "superseded", 3)])


@pytest.mark.parametrize(
    "key_bytes",
    [300, cleaning.BROADCAST_THRESHOLD_BYTES + 1],
    ids=["broadcast", "shuffled"],
)
def test_anti_join_finds_new_keys_with_broadcast_or_shuffle(spark, key_bytes):
    batch_df = bronze(
        spark,
        [
            make_bar("A", 2, 1.0),
            make_bar("a", 2, 2.0),
            make_bar("A", 9, 3.0),
            make_bar("A", 9, 3.0),
            make_bar("B", 1, 4.0),
        ],
    )
    new_df = cleaning.anti_join_stored(batch_df, bronze(spark, BRONZE_ROWS), key_bytes)
    assert new_df.columns == batch_df.columns
    assert sorted(collect_rows(new_df.select("close"))) == [(2.0,), (3.0,), (3.0,)]


def test_rejects_batch_missing_schema_column(spark):
    with pytest.raises(ValueError, match="vwap"):
        cleaning.validate_batch(bronze(spark, BRONZE_ROWS).drop("vwap"))
