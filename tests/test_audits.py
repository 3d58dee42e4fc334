import pytest

from candlewick.operators import audits
from candlewick.queries import quality
from tests.building import NAN, make_bar, make_closes, watchlist, write_inputs
from tests.comparing import assert_same_rows


def passed(df, *checks):
    return {
        row.check_name: row.passed for row in audits.run_checks(df, checks).collect()
    }


def test_empty_table_fails_only_count_and_completeness(spark):
    results = passed(make_closes(spark), *audits.silver_checks(watchlist(spark, "A")))
    assert len(results) == 6
    assert {name for name, ok in results.items() if not ok} == {
        "row_count",
        "symbols_complete",
    }


@pytest.mark.parametrize(
    ("values", "filled", "in_range"),
    [
        ([None, None], False, True),
        ([0.01, 1e6], True, True),
        ([5.0, NAN], True, False),
        ([0.00999], True, False),
        ([1_000_000.01, None], False, False),
    ],
)
def test_null_and_range_checks(spark, values, filled, in_range):
    results = passed(
        make_closes(spark, A=values),
        audits.no_nulls("close"),
        audits.in_range("close", 0.01, 1e6),
    )
    assert results == {"no_nulls_close": filled, "range_close": in_range}


def test_extra_row_fails_exact_count_but_passes_minimum_count(spark):
    upstream_count = audits.row_count_subquery(make_closes(spark, A=[1.0]))
    results = passed(
        make_closes(spark, A=[1.0, 2.0]),
        audits.row_count_equals(upstream_count),
        audits.min_rows(upstream_count),
    )
    assert results == {"row_count_matches": False, "row_count": True}


def test_counts_all_missing_symbols_and_limits_examples(spark):
    watchlist_df = watchlist(spark, "A", *(f"M{number:03}" for number in range(300)))
    result = audits.run_checks(
        make_closes(spark, A=[1.0], EXTRA=[1.0]),
        [audits.symbols_complete(watchlist_df)],
    ).first()
    assert (result.passed, result.observed) == (False, 300)
    assert "M000" in result.message
    assert result.message.count("M") == audits.MAX_MISSING_EXAMPLES


def test_layer_suites_report_every_check(spark, tmp_path):
    bars = [make_bar("A", 1, 0.001), make_bar("A", 2, 0.003), make_bar("A", 3, None)]
    data_dir = write_inputs(tmp_path, bronze_bars=bars, watchlist=[("A",), ("GONE",)])
    completeness_failure = ("symbols_complete", False, 1, None, None)
    null_check_rows = [
        (f"no_nulls_{column}", True, 0, None, None)
        for column in ("symbol", "date", "close")
    ]
    expected = {
        quality.audit_silver: [
            ("row_count", True, 2, None, None),
            *null_check_rows,
            ("range_close", False, 2, 0.001, 0.003),
        ],
        quality.audit_gold: [
            ("row_count_matches", True, 2, None, None),
            ("range_rsi_14", True, 1, 100.0, 100.0),
            ("range_sma_20", False, 2, 0.001, 0.002),
        ],
        quality.audit_signals: [
            ("row_count", True, 2, None, None),
            ("range_signal_strength", True, 2, -0.25, 0.0),
        ],
    }
    for query, expected_rows in expected.items():
        assert_same_rows(
            query(spark, data_dir).drop("message"),
            [*expected_rows, completeness_failure],
        )
