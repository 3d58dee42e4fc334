"""Signals without hindsight: each bar's values as a rebuild would have given them when the bar first arrived.

While a symbol's loads only add later bars, all those rebuilds agree on the bars that they share. Such a run of loads
is an *era*, and a new one begins with every late bar or correction. Indicators are computed once per era, and only
for the era's own bars and one frame before them. The older closes are just folded into the exponential averages.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators.cleaning import (
    CLOSE_PRECEDENCE,
    get_latest_per_key,
    filter_valid_rows,
)
from candlewick.operators.indicators import GOLD_STATE_COLUMNS, MAX_WINDOW_ROWS, to_gold
from candlewick.operators.series import (
    DAILY,
    SeriesSpec,
    repartition_by_series,
    estimate_num_partitions,
)
from candlewick.operators.signals import to_signals
from candlewick.operators.skew import salted_left_join
from candlewick.operators.smoothing import MacdConfig
from candlewick.schemas import KEY_COLUMNS
from candlewick.sources.folders import materialize

# This many eras of a symbol share one array of closes, in which a bar has at most one version per era.
ERAS_PER_PACK = 32
# Steps of a binary search among as many loads as the calendar has days.
_SEARCH_STEPS = ", ".join(str(1 << bit) for bit in reversed(range(22)))
# The closes that one task sorts for its windows, at several hundred bytes each.
CLOSES_PER_TASK = 250_000
# A stored version takes under half the bytes of a raw bar.
_SYMBOL_SERIES = SeriesSpec(bytes_per_task=DAILY.bytes_per_task // 3)
_PACK_SERIES = SeriesSpec(
    keys=("symbol", "pack"), bytes_per_task=_SYMBOL_SERIES.bytes_per_task
)


def signals_as_first_known(
    bronze: DataFrame, eras_per_pack: int = ERAS_PER_PACK
) -> DataFrame:
    """One Signals row per Silver bar, from only the raw rows loaded up to its first valid load.

    ``known_at`` is the time of that load, and ``known_bars`` the length of the series then, through the bar itself.
    """
    versions = materialize(_with_eras(_versions(filter_valid_rows(bronze))))
    eras = materialize(_compute_era_bounds(versions))
    # Eras repeat the closes before their own bars, so the size of the files says little about the rows to be sorted.
    most_closes = eras.agg(F.sum("most_closes")).first()[0] or 0
    tasks = math.ceil(most_closes / CLOSES_PER_TASK)
    per_era = SeriesSpec(
        keys=("symbol", "era"),
        tasks=tasks if tasks > estimate_num_partitions(versions) else 0,
    )
    own = F.col("first_era") == F.col("era")
    closes = _closes_by_era(versions, eras, eras_per_pack)
    kept = ["known_at", "known_bars", "first_era"]
    signals = to_signals(
        to_gold(closes, per_era, resume=True), series=per_era, keep=kept
    ).filter(own)
    return signals.select(
        *KEY_COLUMNS,
        "known_at",
        "known_bars",
        *schemas.RULE_INPUT_COLUMNS,
        *schemas.RULE_COLUMNS,
        *schemas.COMPOSITE_SIGNAL_COLUMNS,
    )


def _versions(valid: DataFrame) -> DataFrame:
    """Each bar's ``known_at``, and the ``close`` that it had ``since`` each of its symbol's loads that changed it.

    Only loads that bring a symbol a new bar are ever looked back from. Of the reloads between two of those the last
    one is enough, so a bar that was reloaded millions of times has no more versions than its series has bars.
    """
    totals = (
        "min(ingested_at) AS known_at",
        "min(close) AS close",
        "min(close) != max(close) AS corrected",
    )
    bars = materialize(valid.groupBy(*KEY_COLUMNS).agg(*map(F.expr, totals)))
    corrected = materialize(bars.filter("corrected").select(*KEY_COLUMNS, "known_at"))
    reloads = get_latest_per_key(
        valid.join(corrected, KEY_COLUMNS),
        [*KEY_COLUMNS, "known_at", "ingested_at"],
        CLOSE_PRECEDENCE[1:],
    )
    loads = bars.join(corrected, "symbol", "left_semi").groupBy("symbol")
    loads = loads.agg(F.sort_array(F.collect_set("known_at")).alias("loads"))
    step = "(at, step) -> at + if(get(loads, at + step - 1) < ingested_at, step, 0)"
    seen = salted_left_join(
        materialize(reloads), loads, ["symbol"], F.struct("date", "ingested_at")
    ).withColumn(
        "since", F.expr(f"get(loads, aggregate(array({_SEARCH_STEPS}), 0, {step}))")
    )
    winners = get_latest_per_key(
        seen.filter("since IS NOT NULL"),
        [*KEY_COLUMNS, "known_at", "since"],
        CLOSE_PRECEDENCE,
    )
    changes = winners.withColumn(
        "previous",
        F.lag("close").over(Window.partitionBy(*KEY_COLUMNS).orderBy("since")),
    )
    steady = bars.filter("NOT corrected").selectExpr(
        *KEY_COLUMNS, "known_at", "known_at AS since", "close"
    )
    return (
        changes.filter("NOT close <=> previous").select(*steady.columns).union(steady)
    )


def _with_eras(versions: DataFrame) -> DataFrame:
    """Add the ``era`` in which a version appears, the ``last_era`` that it holds in, and its bar's ``first_era``.

    ``symbol_versions`` is the number of versions that its symbol has in all.
    """
    by_load = Window.partitionBy("symbol").orderBy("since", "date")
    revises = F.col("date") <= F.max("date").over(
        by_load.rowsBetween(Window.unboundedPreceding, -1)
    )
    opens_era = revises & (F.col("since") != F.lag("since").over(by_load))
    of_bar = Window.partitionBy(*KEY_COLUMNS).orderBy("since")
    of_symbol = Window.partitionBy("symbol")
    return (
        repartition_by_series(versions, _SYMBOL_SERIES)
        .withColumn("opens_era", opens_era)
        .withColumn("era", F.count_if("opens_era").over(by_load))
        .select(
            *(*KEY_COLUMNS, "known_at", "close", "era"),
            F.coalesce(
                F.lead("era").over(of_bar) - 1, F.max("era").over(of_symbol)
            ).alias("last_era"),
            F.min("era").over(of_bar).alias("first_era"),
            F.count("*").over(of_symbol).alias("symbol_versions"),
        )
    )


def _compute_era_bounds(versions: DataFrame) -> DataFrame:
    """The dates of each era's first and last own bar, and the ``most_closes`` that its indicators can need."""
    days = F.datediff(F.max("date"), F.min("date")) + 1
    own_bars = versions.filter("era = first_era").groupBy("symbol", "era")
    return own_bars.agg(
        F.min("date").alias("first_own"),
        F.max("date").alias("last_own"),
        F.least(days + MAX_WINDOW_ROWS, F.max("symbol_versions")).alias("most_closes"),
    )


def _closes_by_era(
    versions: DataFrame, eras: DataFrame, eras_per_pack: int
) -> DataFrame:
    """Per era the closes from one frame before its own bars on. The first has the averages of all before it."""
    spans = eras.selectExpr(
        "symbol",
        f"era DIV {eras_per_pack} AS pack",
        "struct(era, first_own, last_own) AS span",
    )
    alive_in = f"explode(sequence(era DIV {eras_per_pack}, last_era DIV {eras_per_pack})) AS pack"
    version = F.struct("date", "close", "known_at", "first_era", "era", "last_era")
    members = versions.select("symbol", F.expr(alive_in), version.alias("version"))
    # Collecting before the shuffle would drop no version, and each task would have to sort all that it has scanned.
    packs = repartition_by_series(
        members.unionByName(spans, allowMissingColumns=True), _PACK_SERIES
    ).groupBy("symbol", "pack")
    packs = packs.agg(
        F.sort_array(F.collect_list("version")).alias("versions"),
        F.collect_list("span").alias("eras"),
    )

    series = "filter(versions, bar -> bar.era <= era AND era <= bar.last_era AND bar.date <= last_own)"
    skipped = f"int(greatest(array_position(series.date, first_own) - 1 - {MAX_WINDOW_ROWS}, 0))"
    needed = "posexplode(slice(series, skipped + 1, size(series))) AS (place, bar)"
    # Generators keep each array from being computed again wherever it is used.
    return (
        packs.selectExpr("symbol", "versions", "inline(eras)")
        .selectExpr("symbol", "era", "first_own", f"explode(array({series})) AS series")
        .selectExpr("symbol", "era", "series", f"{skipped} AS skipped")
        .selectExpr(
            "*",
            f"explode(array({_ema_state_sql('slice(series.close, 1, skipped + 1)')})) AS state",
        )
        .selectExpr("symbol", "era", "skipped", "state", needed)
        .selectExpr(
            *(
                "symbol",
                "era",
                "bar.date",
                "bar.close",
                "bar.known_at",
                "bar.first_era",
            ),
            "skipped + place + 1 AS known_bars",
            *(
                f"if(place = 0, state[{at}], NULL) AS {name}"
                for at, name in enumerate(GOLD_STATE_COLUMNS)
            ),
        )
    )


def _ema_state_sql(closes: str) -> str:
    """SQL for an array of the ``GOLD_STATE`` after an array of closes that begins a series."""

    def moved(at: int, towards: str) -> str:
        return (
            f"(so_far[{at}] + ({towards} - so_far[{at}]) * 2 / {MacdConfig()[at] + 1})"
        )

    fast, slow = moved(0, "price"), moved(1, "price")
    step = f"if(so_far IS NULL, array(price, price, 0D), array({fast}, {slow}, {moved(2, f'{fast} - {slow}')}))"
    return (
        f"aggregate({closes}, CAST(NULL AS array<double>), (so_far, price) -> {step})"
    )
