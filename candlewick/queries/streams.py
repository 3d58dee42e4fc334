"""Queries that run the streaming jobs by replaying a stored table.

The table is written to the landing zone in batches. The stream stops after each and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.queries import inputs
from candlewick.sources.inputs import read_input
from candlewick.sources.lake import Lake
from candlewick.streaming import jobs
from candlewick.streaming.bars import SilverSink
from candlewick.streaming.feed import BronzeSink, HealthSink
from candlewick.streaming.landing import Landing, replay
from candlewick.streaming.signals import AlertSubscriber, LatestIndicatorsSubscriber


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily responses into Bronze and return the inserted rows.

    Unlike a batch load, the stream deduplicates on symbol and date, keeping the earliest fetch of each new key.
    """
    lake = inputs.create_lake_with_bronze(spark, data_dir)
    _replay_through_job(
        lake,
        jobs.ingest_responses,
        read_input(spark, data_dir, "daily_responses"),
        "fetched_at",
    )
    return BronzeSink(lake).added()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily responses and return hourly counts by outcome.

    The counts reveal a source outage or response format change as it happens.
    """
    lake = inputs.create_empty_lake(spark)
    _replay_through_job(
        lake,
        jobs.watch_feed,
        read_input(spark, data_dir, "daily_responses"),
        "fetched_at",
    )
    return HealthSink(lake).hours.read_or_empty()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed Bronze rows into Silver and return each bar with its count of valid source rows.

    The result matches a full rebuild regardless of row order or batch boundaries.
    """
    lake = inputs.create_empty_lake(spark, inputs.NUM_BUCKETS)
    _replay_through_job(
        lake, jobs.upsert_silver, inputs.bronze(spark, data_dir), "ingested_at"
    )
    return SilverSink(lake).silver.read_or_empty().drop("transformed_at", "last_batch")


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Bronze rows and return the latest indicators for each symbol.

    Late-arriving bars and corrections are always applied, regardless of their age.
    """
    lake = inputs.create_empty_lake(spark, inputs.NUM_BUCKETS)
    subscriber = LatestIndicatorsSubscriber(lake)
    _replay_through_job(
        lake,
        partial(jobs.watch_signals, followers=[subscriber]),
        inputs.bronze(spark, data_dir),
        "ingested_at",
    )
    return subscriber.table.read_or_empty()


def stream_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Bronze rows and return the strong-signal alerts that remain active.

    An alert is retracted if a later correction invalidates its signal.
    """
    lake = inputs.create_empty_lake(spark, inputs.NUM_BUCKETS)
    subscriber = AlertSubscriber(lake)
    _replay_through_job(
        lake,
        partial(jobs.watch_signals, followers=[subscriber]),
        inputs.bronze(spark, data_dir),
        "ingested_at",
    )
    return subscriber.standing()


def _replay_through_job(
    lake: Lake,
    job: Callable[[Lake, Landing], StreamingQuery],
    history: DataFrame,
    arrival_time_col: str,
) -> None:
    landing_zone = Landing((lake.root / "landing").path)
    for _ in replay(history, arrival_time_col, landing_zone.folder):
        job(lake, landing_zone).awaitTermination()
