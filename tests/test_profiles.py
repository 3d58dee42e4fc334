import random
from bisect import bisect_left, bisect_right

import pytest

from candlewick.operators import profiles
from tests.building import CLOSES_SCHEMA, day, table


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(1)
    values_by_month = {
        day(0): [round(rng.lognormvariate(3, 2), 1) for _ in range(60_000)],
        day(31): [4.0],
    }
    rows = [
        ("A", month, value)
        for month, values in values_by_month.items()
        for value in [*values, None]
    ]
    rows.append(("A", day(70), None))
    actual = profiles.monthly_quantiles(
        table(spark, CLOSES_SCHEMA, rows).repartition(12), ["close"]
    ).collect()
    assert len(actual) == 2
    for row in actual:
        values = sorted(values_by_month[row.month_start])
        assert row.value_count == len(values)
        for name, quantile in profiles.QUANTILES.items():
            rank_tolerance = 0.002 * len(values) + 1
            assert row[name] in values
            lowest_rank = bisect_left(values, row[name]) + 1
            highest_rank = bisect_right(values, row[name])
            assert (
                lowest_rank - rank_tolerance
                <= quantile * len(values)
                <= highest_rank + rank_tolerance
            )


def test_coverage_total_counts_reloaded_bar_once(spark):
    loads_df = spark.range(200_000).selectExpr(
        "string(id % 4000) AS symbol",
        "string(id DIV 4000 % 30) AS date",
        "timestamp_seconds(if(id < 100000, -1, 0)) AS ingested_at",
    )
    actual = {
        row.load_month: row[1:] for row in profiles.load_coverage(loads_df).collect()
    }
    monthly_counts = (100_000, 4000, 100_000)
    total_counts = (200_000, 4000, 120_000)
    expected = {
        "1969-12": monthly_counts,
        "1970-01": monthly_counts,
        "all": total_counts,
    }
    assert actual == {
        name: pytest.approx(counts, rel=0.03) for name, counts in expected.items()
    }
