import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.operators import indicators
from candlewick.operators.series import SeriesSpec
from candlewick.schemas import INDICATOR_COLUMNS
from tests import by_hand
from tests.building import make_closes, day, hour, random_walk, table
from tests.comparing import assert_same_rows, collect_rows


def collect_columns_by_date(df, *columns):
    return [
        list(values)
        for values in zip(
            *collect_rows(df.orderBy("date").select(*columns)), strict=True
        )
    ]


def near(values, tolerance=1e-9):
    return [
        None if value is None else pytest.approx(value, rel=1e-11, abs=tolerance)
        for value in values
    ]


def test_gold_matches_known_values(spark):
    gold_df = indicators.to_gold(
        make_closes(spark, A=[10.0, 12.0, 11.0, 11.0, 15.0, 13.0], B=[500.0, 1.0])
    )
    first, *_, last = (
        gold_df.filter("symbol = 'A'")
        .orderBy("date")
        .select(*INDICATOR_COLUMNS)
        .collect()
    )
    assert list(first) == [10, 10, 10, 10, None, 0, 0, 0, None, 10, None]
    expected = [
        12,
        12,
        11.473510,
        10.796360,
        66.666667,
        0.677150,
        0.291461,
        0.385689,
        15.577709,
        12,
        8.422291,
    ]
    assert list(last) == near(expected, 1e-6)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.lists(st.floats(0.01, 1e6), min_size=1, max_size=70), min_size=4, max_size=8
    )
)
def test_gold_matches_reference_implementation(spark, series):
    series = {
        f"S{symbol_idx}": values * (symbol_idx + 1)
        for symbol_idx, values in enumerate(series)
    }
    rows_by_key = {
        (row.symbol, row.date): row
        for row in indicators.to_gold(make_closes(spark, **series)).collect()
    }
    for symbol, values in series.items():
        rows = [rows_by_key[symbol, day(2 * i)] for i in range(len(values))]
        line, signal, histogram = by_hand.macd(values, 12, 26, 9)
        means, stddevs = by_hand.sma(values, 20), by_hand.rolling_stddev(values, 20)
        expected = {
            "sma_20": means,
            "sma_50": by_hand.sma(values, 50),
            "ema_12": by_hand.ema(values, 12),
            "ema_26": by_hand.ema(values, 26),
            "rsi_14": by_hand.rsi(values, 14),
            "macd_line": line,
            "macd_signal": signal,
            "macd_histogram": histogram,
            "bb_upper": [
                None if s is None else m + 2 * s
                for m, s in zip(means, stddevs, strict=True)
            ],
        }
        for name, expected_values in expected.items():
            assert [row[name] for row in rows] == near(
                expected_values, 1e-12 * max(*values, 1)
            ), name
        assert all(row.bb_lower <= row.bb_middle <= row.bb_upper for row in rows[1:])
        assert all(0 <= row.rsi_14 <= 100 for row in rows if row.rsi_14 is not None)


def test_ema_carries_state_across_many_blocks(spark):
    values = random_walk(9000, 1)
    periods = {f"ema_{period}": period for period in (1, 2, 12, 26, 200, 5000)}
    actual = collect_columns_by_date(
        indicators.with_ema(make_closes(spark, A=values), periods), *periods
    )
    for averages, period in zip(actual, periods.values(), strict=True):
        assert averages == near(by_hand.ema(values, period))


@pytest.mark.parametrize(
    "periods", [(12, 26, 9), (3, 7, 3), (5, 9, 9), (4, 4, 4), (1, 30, 1), (2, 200, 199)]
)
def test_macd_matches_reference_on_long_series(spark, periods):
    values = random_walk(5000, 2)
    result_df = indicators.with_macd(make_closes(spark, A=values), *periods)
    actual = collect_columns_by_date(
        result_df, "macd_line", "macd_signal", "macd_histogram"
    )
    assert actual == [near(line) for line in by_hand.macd(values, *periods)]


def test_extreme_outlier_does_not_degrade_precision_of_later_averages(spark):
    values = [5.0, 1e300, *random_walk(300, 3)]
    result_df = indicators.with_ema(
        indicators.with_sma(make_closes(spark, A=values), {"sma": 20}), {"ema": 12}
    )
    assert collect_columns_by_date(result_df, "sma", "ema") == [
        near(by_hand.sma(values, 20)),
        near(by_hand.ema(values, 12)),
    ]


@pytest.mark.parametrize("level", [0.1, 33.3, 1e6])
def test_constant_series_has_no_floating_point_drift(spark, level):
    gold_df = indicators.to_gold(make_closes(spark, A=[level] * 80)).filter(
        F.col("date") > day(0)
    )
    assert set(collect_rows(gold_df.select(*INDICATOR_COLUMNS))) == {
        (*[level] * 4, None, 0.0, 0.0, 0.0, *[level] * 3)
    }


def test_monotonic_series_reach_rsi_bounds(spark):
    rising = [1 + i / 7 for i in range(40)]
    result_df = indicators.with_rsi(
        make_closes(spark, UP=rising, DOWN=rising[::-1]), {"rsi": 14}
    )
    assert set(collect_rows(result_df.select("symbol", "rsi"))) == {
        ("UP", None),
        ("UP", 100),
        ("DOWN", None),
        ("DOWN", 0),
    }


def test_supports_custom_columns_and_periods_with_nulls(spark):
    values = [None, None, 4, 4, None, 9, *[None] * 8, *range(230)]
    rows = [
        (venue, "X", hour(i), value)
        for venue in ("east", "west")
        for i, value in enumerate(values)
    ]
    ticks_df = table(
        spark,
        "venue string, `the ticker` string, date timestamp, `trade size` long",
        rows,
    )
    series_spec = SeriesSpec(keys=("venue", "the ticker"))
    result_df = indicators.with_sma(
        ticks_df, {"a": 1, "b": 7, "c": 23, "d": 201}, "trade size", series_spec
    )
    result_df = indicators.with_bollinger_bands(
        result_df, 13, 1.5, "trade size", series_spec
    ).filter("venue = 'east'")
    assert result_df.columns == [
        *ticks_df.columns,
        "a",
        "b",
        "c",
        "d",
        "bb_upper",
        "bb_middle",
        "bb_lower",
    ]
    assert collect_columns_by_date(result_df, "a", "b", "c", "d") == [
        near(by_hand.sma(values, n)) for n in (1, 7, 23, 201)
    ]
    assert collect_columns_by_date(result_df, F.expr("(bb_upper - bb_lower) / 3")) == [
        near(by_hand.rolling_stddev(values, 13))
    ]


def test_indicators_are_independent_of_later_bars_and_other_symbols(spark):
    values = random_walk(120, 4)
    prefix_df = indicators.to_gold(make_closes(spark, A=values[:70]))
    full_df = indicators.to_gold(
        make_closes(spark, A=values, B=values[::-1]).repartition(5)
    )
    assert_same_rows(
        full_df.filter((F.col("symbol") == "A") & (F.col("date") < day(140))),
        prefix_df,
        tolerance=0,
    )


@pytest.mark.parametrize(("spike", "at"), [(1e200, 2060), (1e70, 500)])
def test_extreme_outlier_decays_in_ema_without_truncation(spark, spike, at):
    values = [*[100.0] * at, spike, *[100.0] * 7000]
    gold_df = indicators.with_ema(
        indicators.to_gold(make_closes(spark, A=values)), {"alone": 26}
    )
    slow_ema, (line, signal, _) = by_hand.ema(values, 26), by_hand.macd(
        values, 12, 26, 9
    )
    assert collect_columns_by_date(
        gold_df, "alone", "ema_26", "macd_line", "macd_signal"
    ) == [*map(near, (slow_ema, slow_ema, line, signal))]


@pytest.mark.parametrize("periods", [{}, {"x": 0}, {"x": 2.5}])
@pytest.mark.parametrize(
    "operator", [indicators.with_sma, indicators.with_ema, indicators.with_rsi]
)
def test_rejects_invalid_periods(spark, operator, periods):
    with pytest.raises(ValueError, match="periods"):
        operator(make_closes(spark, A=[1.0]), periods)
