"""Latest indicators and alerts from a stream of bars, independent of row order and micro-batch boundaries.

The state for each symbol is its last ``MAX_WINDOW_ROWS`` closes and their exponential moving averages. In-order bars
are processed incrementally from that state, regardless of series length. A late or corrected bar invalidates all later
indicators for its symbol, so only those symbols are recomputed from a narrow, otherwise append-only history of closes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick import schemas
from candlewick.events import Event, Reporter, log_event
from candlewick.functions.rules import STRONG_VOTE_THRESHOLD
from candlewick.operators.cleaning import CLOSE_PRECEDENCE, get_latest_per_key
from candlewick.operators.indicators import GOLD_STATE_COLUMNS, MAX_WINDOW_ROWS, to_gold
from candlewick.operators.series import (
    DAILY,
    SeriesSpec,
    repartition_by_series,
    get_last_rows,
)
from candlewick.operators.signals import to_signals
from candlewick.schemas import DATE, DOUBLE, KEY_COLUMNS, LONG, TEXT
from candlewick.sources.datasets import PartitionLayout
from candlewick.sources.folders import materialized
from candlewick.sources.lake import Lake

# Called with Gold rows (including ``bar_count``), the fully recomputed symbols, and the batch ID. New or possibly
# changed rows are flagged ``fresh``; the preceding row is also included so that crossovers can be detected.
#
# A subscriber that uses only some rows can declare a SQL predicate in ``needs`` and add the columns it references in
# a ``prepare`` method. That method runs in the same pass as the indicators, and unneeded rows are not materialized.
Subscriber = Callable[[DataFrame, DataFrame, int], None]

CLOSE_HISTORY_SCHEMA = StructType(
    [schemas.SILVER[name] for name in (*KEY_COLUMNS, *CLOSE_PRECEDENCE)]
)

_STATE_SCHEMA = schemas.build_schema(
    symbol=TEXT,
    date=DATE,
    bar_count=LONG,
    close=DOUBLE,
    **dict.fromkeys(GOLD_STATE_COLUMNS, DOUBLE),
)
_LATEST_INDICATORS_SCHEMA = schemas.build_schema(
    symbol=TEXT,
    date=DATE,
    bar_count=LONG,
    close=DOUBLE,
    **dict.fromkeys(schemas.INDICATOR_COLUMNS, DOUBLE),
)
_ALERT_SCHEMA = schemas.build_schema(
    close=DOUBLE,
    **dict.fromkeys(schemas.RULE_COLUMNS, TEXT),
    composite_signal=TEXT,
    signal_strength=DOUBLE,
)
_ALERT_EVENT_SCHEMA = schemas.build_schema(
    symbol=TEXT, date=DATE, action=TEXT, alert=_ALERT_SCHEMA
)

# A history row is just over half the size of a raw bar.
_CLOSES_SERIES = SeriesSpec(bytes_per_task=DAILY.bytes_per_task // 2)


class SeriesSink:
    """Appends each batch of valid bars to the history and passes the affected indicators to the subscribers in ``followers``.

    A replayed batch appends duplicates, which are deduplicated like any others. The state is saved last, so a replay
    either resumes from the same state or treats its bars as late, with the same result. The history is compacted every
    ``batches_per_compaction`` batches, which bounds both its file count and the number of duplicates per bar.
    """

    def __init__(
        self,
        lake: Lake,
        followers: Sequence[Subscriber],
        batches_per_compaction: int = 50,
    ):
        self.history = lake.table(
            "silver",
            "streamed_closes",
            CLOSE_HISTORY_SCHEMA,
            PartitionLayout(buckets=lake.layout.buckets),
        )
        self.state = lake.table("gold", "streamed_state", _STATE_SCHEMA)
        self.followers = followers
        self.batches_per_compaction = batches_per_compaction

    def __call__(self, valid_bars_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            bars_df = stack.enter_context(materialized(_winners(valid_bars_df)))
            symbols_df = stack.enter_context(materialized(self._symbols_of(bars_df)))
            gold = stack.enter_context(
                materialized(self._needed(self._indicators(bars_df, symbols_df)))
            )
            # Append only after computing the indicators, so the batch is not read a second time from the history.
            self.history.append(bars_df)
            if (batch_id + 1) % self.batches_per_compaction == 0:
                self.history.replace(_winners(self.history.read()))
            for subscriber in self.followers:
                subscriber(
                    gold.filter(_subscriber_filter(subscriber)),
                    symbols_df.filter("late").select("symbol"),
                    batch_id,
                )
            state_df = get_last_rows(gold.select(*_STATE_SCHEMA.names), MAX_WINDOW_ROWS)
            self.state.upsert(symbols_df, ["symbol"], resolve=lambda _: state_df)

    def _symbols_of(self, bars_df: DataFrame) -> DataFrame:
        """Return the batch's symbols, flagged ``late`` if any bar is dated on or before the symbol's last state row.

        If no state exists, as in the first batch, every symbol in the history or the batch is flagged for a full recompute.
        """
        if not self.state.exists():
            all_bars_df = self.history.read_or_empty().unionByName(bars_df)
            return (
                all_bars_df.select("symbol").distinct().withColumn("late", F.lit(True))
            )
        first_dates_df = bars_df.groupBy("symbol").agg(
            F.min("date").alias("first_date")
        )
        last_dates_df = (
            self.state.read().groupBy("symbol").agg(F.max("date").alias("last_date"))
        )
        return first_dates_df.join(last_dates_df, "symbol", "left").selectExpr(
            "symbol", "nvl(first_date <= last_date, false) AS late"
        )

    def _indicators(self, bars_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
        """Compute Gold rows for ``bars_df`` plus its lookback: the full history for late symbols, the saved state for the rest."""
        state_df = self.state.read_or_empty().join(
            symbols_df.filter("NOT late"), "symbol", "left_semi"
        )
        combined_df = bars_df.unionByName(state_df, allowMissingColumns=True)
        late_symbols_df = symbols_df.filter("late")
        if not late_symbols_df.isEmpty():
            history_df = self.history.read_partitions_of(late_symbols_df).join(
                late_symbols_df, "symbol", "left_semi"
            )
            combined_df = combined_df.unionByName(history_df, allowMissingColumns=True)
        # A bar has at most one duplicate per batch since the last compaction, so deduplication can reuse the shuffle by symbol.
        deduped_df = get_latest_per_key(
            repartition_by_series(combined_df, _CLOSES_SERIES),
            precedence=(*CLOSE_PRECEDENCE, "bar_count", *GOLD_STATE_COLUMNS),
        )
        bar_count_offset = F.coalesce(
            F.first("bar_count").over(DAILY.so_far) - 1, F.lit(0)
        )
        position_cols = {
            "fresh": F.isnull("bar_count"),
            "leads_in": F.isnull(F.lead("bar_count").over(DAILY.window)),
            "in_state": F.isnull(F.lead("date", MAX_WINDOW_ROWS).over(DAILY.window)),
            "bar_count": bar_count_offset + F.row_number().over(DAILY.window),
        }
        return to_gold(
            deduped_df.select(*_STATE_SCHEMA.names), _CLOSES_SERIES, resume=True
        ).withColumns(position_cols)

    def _needed(self, gold: DataFrame) -> DataFrame:
        """Apply each subscriber's ``prepare`` hook, then keep the rows required by the next state or by any subscriber."""
        for subscriber in self.followers:
            if hasattr(subscriber, "prepare"):
                gold = subscriber.prepare(gold)
        return gold.filter(
            reduce(or_, map(_subscriber_filter, self.followers), F.col("in_state"))
        )


class LatestIndicatorsSubscriber:
    """A ``SeriesSink`` subscriber that maintains a table of each symbol's latest indicators and bar count."""

    needs = "in_state"

    def __init__(self, lake: Lake):
        self.table = lake.table("gold", "current_indicators", _LATEST_INDICATORS_SCHEMA)

    def __call__(
        self, gold: DataFrame, recomputed_symbols_df: DataFrame, batch_id: int
    ) -> None:
        self.table.upsert(get_last_rows(gold), ["symbol"])


class AlertSubscriber:
    """A ``SeriesSink`` subscriber that logs an event whenever a strong signal is raised, changed or withdrawn.

    Each batch is compared only with events from earlier batches and written under its own batch ID,
    so replays are idempotent.
    """

    needs = "alert IS NOT NULL"

    def __init__(self, lake: Lake, report: Reporter = log_event):
        self.events = lake.log("gold", "alert_events", _ALERT_EVENT_SCHEMA)
        self.report = report

    @staticmethod
    def prepare(gold: DataFrame) -> DataFrame:
        """Add an ``alert`` column, populated for ``fresh`` rows with a strong signal. No-op if the column already exists."""
        if "alert" in gold.columns:
            return gold
        passthrough_cols = [name for name in gold.columns if name != "macd_signal"]
        # Filtering on the composite label would re-evaluate the vote counts for each CASE branch.
        is_strong = F.expr(
            f"fresh AND abs(bullish_count - bearish_count) >= {STRONG_VOTE_THRESHOLD}"
        )
        signals_df = to_signals(gold, keep=passthrough_cols).withColumnRenamed(
            "macd_signal_line", "macd_signal"
        )
        return signals_df.select(
            *gold.columns,
            F.when(is_strong, F.struct(*_ALERT_SCHEMA.names)).alias("alert"),
        )

    def __call__(
        self, gold: DataFrame, recomputed_symbols_df: DataFrame, batch_id: int
    ) -> None:
        current_alerts_df = (
            self.prepare(gold).filter(self.needs).select(*KEY_COLUMNS, "alert")
        )
        # Only recomputed symbols can already have alerts on these dates.
        prior_events_df = self.events.read().filter(
            F.col("entry") < (0 if recomputed_symbols_df.isEmpty() else batch_id)
        )
        prior_events_df = prior_events_df.join(
            recomputed_symbols_df, "symbol", "left_semi"
        )
        prior_alerts_df = self._standing(prior_events_df).withColumnRenamed(
            "alert", "stood"
        )
        action_sql = "CASE WHEN alert IS NULL THEN 'withdrawn' WHEN stood IS NULL THEN 'raised' ELSE 'changed' END"
        events_df = (
            prior_alerts_df.join(current_alerts_df, KEY_COLUMNS, "full")
            .filter("NOT alert <=> stood")
            .withColumn("action", F.expr(action_sql))
        )
        event_count = self.events.file(batch_id, events_df)
        self.report(
            Event(
                "streamed", self.events.name, {"batch": batch_id, "events": event_count}
            )
        )

    def standing(self) -> DataFrame:
        """Return the active alerts: those raised and not withdrawn."""
        return self._standing(self.events.read()).select(*KEY_COLUMNS, "alert.*")

    @staticmethod
    def _standing(events_df: DataFrame) -> DataFrame:
        return (
            events_df.groupBy(*KEY_COLUMNS)
            .agg(F.max_by("alert", "entry").alias("alert"))
            .filter("alert IS NOT NULL")
        )


def _subscriber_filter(follower: Subscriber) -> Column:
    return F.expr("fresh OR leads_in") & F.expr(getattr(follower, "needs", "true"))


def _winners(bars_df: DataFrame) -> DataFrame:
    return get_latest_per_key(bars_df, precedence=CLOSE_PRECEDENCE)
