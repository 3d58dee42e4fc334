"""Sinks that update the lake's layers from a stream of raw bars, regardless of row order or batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.events import Reporter, log_event
from candlewick.operators import audits
from candlewick.operators.cleaning import (
    PRECEDENCE,
    get_latest_per_key,
    to_silver,
    filter_valid_rows,
)
from candlewick.plans.incremental import GoldAudits, upsert_gold
from candlewick.schemas import LONG
from candlewick.sources.folders import materialized
from candlewick.sources.lake import Lake


class SilverSink:
    """Upserts the latest valid row for each key into Silver and counts the valid rows seen per key.

    Each row records the ID of the last batch included in its count, so a replayed batch is not
    double-counted even if only some of its partitions had been written.
    """

    def __init__(self, lake: Lake):
        self.silver = lake.silver.extended(load_count=LONG, last_batch=LONG)

    def __call__(self, bars: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_per_key(filter_valid_rows(bars), new_loads=F.count("*"))
        with materialized(
            latest_df.withColumn("transformed_at", F.current_timestamp())
        ) as updates_df:
            self.silver.upsert(
                updates_df,
                resolve=lambda existing_df: self._merged(
                    existing_df, updates_df, batch_id
                ),
            )

    @staticmethod
    def _merged(
        existing_df: DataFrame, updates_df: DataFrame, batch_id: int
    ) -> DataFrame:
        combined_df = existing_df.unionByName(
            updates_df, allowMissingColumns=True
        ).withColumn("_stored", F.isnull("new_loads"))
        previous_count = F.coalesce(F.max("load_count"), F.lit(0))
        is_replay = F.max("last_batch") == batch_id
        return get_latest_per_key(
            combined_df,
            precedence=(*PRECEDENCE, "_stored", "transformed_at"),
            load_count=F.when(is_replay, previous_count).otherwise(
                previous_count + F.max("new_loads")
            ),
            last_batch=F.lit(batch_id),
        )


class GoldSink:
    """Upserts the Gold rows affected by each batch, along with any published Signals and fact tables.

    Rows must first pass the bar and indicator data quality checks; otherwise the stream fails at that batch.
    A late-arriving bar rewrites its bucket's partitions from its date onward, so this suits hourly or daily batches.
    """

    def __init__(self, lake: Lake, report: Reporter = log_event):
        self.lake = lake
        self.report = report

    def __call__(self, bars: DataFrame, batch_id: int) -> None:
        audit = audits.build_audit(audits.bar_checks() + audits.indicator_checks())
        upsert_gold(self.lake, to_silver(bars), GoldAudits(changes=audit), self.report)
