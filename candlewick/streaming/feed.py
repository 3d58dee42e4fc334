"""Sinks for a stream of single-day responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.events import Event, Reporter, log_event
from candlewick.plans.loading import append_bars, next_load, get_bronze_with_load_no
from candlewick.schemas import KEY_COLUMNS, LONG, TEXT, TIME
from candlewick.sources.folders import materialized
from candlewick.sources.lake import Lake
from candlewick.sources.responses import BAR, parse_daily_responses

_FETCH_SCHEMA = schemas.build_schema(
    symbol=TEXT, date=TEXT, ingested_at=TIME, request_id=LONG
)
_REJECTED_SCHEMA = schemas.build_schema(
    request_id=LONG, symbol=TEXT, date=TEXT, fetched_at=TIME, outcome=TEXT
)
_HEALTH_SCHEMA = schemas.build_schema(
    hour_start=TIME,
    responses=LONG,
    bars=LONG,
    no_data=LONG,
    request_failed=LONG,
    bad_body=LONG,
)


class BronzeSink:
    """Writes each new (symbol, date) key to Bronze once, using the values from its earliest fetch.

    Each selected fetch is recorded in a separate table before the Bronze write, so this lineage survives Bronze
    compaction. Only streamed rows can be overwritten, and only by an earlier fetch that arrives late; rows from
    batch loads are never modified. Responses without a bar are logged as rejected.
    """

    def __init__(self, lake: Lake, report: Reporter = log_event):
        self.lake = lake
        self.fetches = lake.table(
            "bronze", "streamed_fetches", _FETCH_SCHEMA, lake.bronze.layout
        )
        self.rejected = lake.log("bronze", "rejected_responses", _REJECTED_SCHEMA)
        self.report = report

    def __call__(self, responses: DataFrame, batch_id: int) -> None:
        with materialized(parse_daily_responses(responses)) as parsed_df:
            rejected_count = self.rejected.file(
                batch_id, parsed_df.filter(F.col("outcome") != BAR)
            )
            with materialized(
                self._winners(parsed_df.filter(F.col("outcome") == BAR))
            ) as earliest_df:
                unrecorded_count, insert_count, update_count = earliest_df.agg(
                    *map(F.count_if, ("unnoted", "is_new", "displaces"))
                ).first()
                if unrecorded_count:
                    self.fetches.append(earliest_df.filter("unnoted"))
                if update_count:
                    with next_load(self.lake) as load_no:
                        get_bronze_with_load_no(self.lake).upsert(
                            earliest_df.filter("displaces").select("*", load_no)
                        )
                if insert_count:
                    append_bars(self.lake, earliest_df.filter("is_new"))
        metrics = {
            "batch": batch_id,
            "inserted": insert_count,
            "displaced": update_count,
            "without_bar": rejected_count,
        }
        self.report(Event("streamed", self.lake.bronze.name, metrics))

    def added(self) -> DataFrame:
        """Return the Bronze rows that were written by the stream."""
        fetches_df = self.fetches.read_or_empty()
        streamed_df = self.lake.bronze.read_dates_of(fetches_df).join(
            fetches_df, [*KEY_COLUMNS, "ingested_at"], "left_semi"
        )
        return streamed_df.select(*schemas.BRONZE.names)

    def _winners(self, bars_df: DataFrame) -> DataFrame:
        """Return the earliest bar for each key that is new, or whose only Bronze row was streamed from the same or a later fetch."""
        value_cols = ("ingested_at", *schemas.BAR_NUMERIC_COLUMNS, "source")
        fetch_struct = F.struct(
            F.col("fetched_at").alias("ingested_at"), "request_id", *value_cols[1:]
        )
        candidates_df = (
            bars_df.groupBy(*KEY_COLUMNS)
            .agg(F.min(fetch_struct).alias("first"))
            .select(*KEY_COLUMNS, "first.*")
        )
        value_struct = F.struct(*value_cols)
        fetch_order = F.struct("ingested_at", "request_id")
        bronze_by_key = self.lake.bronze.read_dates_of(bars_df).groupBy(*KEY_COLUMNS)
        fetches_by_key = self.fetches.read_dates_of(bars_df).groupBy(*KEY_COLUMNS)
        joined_df = candidates_df.join(
            bronze_by_key.agg(
                F.count("*").alias("rows"), F.max(value_struct).alias("held")
            ),
            KEY_COLUMNS,
            "left",
        ).join(
            fetches_by_key.agg(
                F.min(fetch_order).alias("best"),
                F.max("ingested_at").alias("last_noted"),
            ),
            KEY_COLUMNS,
            "left",
        )
        is_streamed = F.expr(
            "rows = 1 AND held.ingested_at BETWEEN best.ingested_at AND last_noted"
        )
        return joined_df.filter(
            F.isnull("rows") | (is_streamed & (fetch_order <= F.col("best")))
        ).select(
            *candidates_df.columns,
            (~fetch_order.eqNullSafe(F.col("best"))).alias("unnoted"),
            F.isnull("rows").alias("is_new"),
            (value_struct != F.col("held")).alias("displaces"),
        )


class HealthSink:
    """Upserts the updated rows of a streaming ``hourly_health`` aggregation. The state store holds one row per hour."""

    def __init__(self, lake: Lake):
        self.hours = lake.table("bronze", "feed_health", _HEALTH_SCHEMA)

    def __call__(self, updates_df: DataFrame, batch_id: int) -> None:
        with materialized(updates_df) as hourly_df:
            self.hours.upsert(hourly_df, ["hour_start"])
