"""Entry points for the streaming queries. Each stores its checkpoint in the lake and resumes from it on restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewick import schemas
from candlewick.events import Reporter, log_event
from candlewick.operators.cleaning import filter_valid_rows
from candlewick.operators.feed_reports import hourly_health
from candlewick.session import temporary_setting
from candlewick.sources.lake import Lake
from candlewick.sources.responses import parse_daily_responses
from candlewick.streaming.bars import GoldSink, SilverSink
from candlewick.streaming.feed import BronzeSink, HealthSink
from candlewick.streaming.landing import Landing
from candlewick.streaming.signals import (
    CLOSE_HISTORY_SCHEMA,
    AlertSubscriber,
    LatestIndicatorsSubscriber,
    Subscriber,
    SeriesSink,
)

# Counts are partially aggregated before the shuffle and the state is one row per hour, so this is enough at any scale.
HEALTH_STATE_PARTITIONS = 4


def ingest_responses(
    lake: Lake, landing: Landing, report: Reporter = log_event
) -> StreamingQuery:
    """Load single-day responses into Bronze as they arrive."""
    responses_df = landing.read(lake.spark, schemas.DAILY_RESPONSES)
    return _start_stream(
        lake, landing, "bronze", responses_df, BronzeSink(lake, report)
    )


def watch_feed(lake: Lake, landing: Landing) -> StreamingQuery:
    """Count single-day responses per hour and outcome as they arrive."""
    hourly_df = hourly_health(
        parse_daily_responses(landing.read(lake.spark, schemas.DAILY_RESPONSES))
    )
    # The number of state partitions is fixed by the session's setting when the query first starts.
    with temporary_setting(
        lake.spark, "spark.sql.shuffle.partitions", str(HEALTH_STATE_PARTITIONS)
    ):
        return _start_stream(lake, landing, "feed_health", hourly_df, HealthSink(lake))


def upsert_silver(lake: Lake, landing: Landing) -> StreamingQuery:
    """Incrementally update Silver as raw bars arrive."""
    return _start_stream(
        lake,
        landing,
        "silver",
        landing.read(lake.spark, schemas.BRONZE),
        SilverSink(lake),
    )


def refresh_gold(
    lake: Lake, landing: Landing, report: Reporter = log_event
) -> StreamingQuery:
    """Incrementally update Gold as raw bars arrive."""
    return _start_stream(
        lake,
        landing,
        "gold",
        landing.read(lake.spark, schemas.BRONZE),
        GoldSink(lake, report),
    )


def watch_signals(
    lake: Lake, landing: Landing, followers: Sequence[Subscriber] | None = None
) -> StreamingQuery:
    """Update the latest indicators and alerts, or the subscribers given in ``followers``, as raw bars arrive."""
    valid_bars_df = filter_valid_rows(landing.read(lake.spark, schemas.BRONZE)).select(
        *CLOSE_HISTORY_SCHEMA.names
    )
    sink = SeriesSink(
        lake, followers or [LatestIndicatorsSubscriber(lake), AlertSubscriber(lake)]
    )
    return _start_stream(lake, landing, "signals", valid_bars_df, sink)


def _start_stream(
    lake: Lake,
    landing: Landing,
    name: str,
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{lake.root.path}/streams/{name}"
    )
    return writer.foreachBatch(sink).trigger(**landing.trigger()).start()
