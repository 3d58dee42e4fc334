"""Jobs that write to Bronze. Loads are insert-only: the first write for a symbol and date wins."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.events import Event, Reporter, log_event
from candlewick.functions.dates import to_utc, lineage_timestamp
from candlewick.operators import cleaning, feed_reports
from candlewick.schemas import KEY_COLUMNS, LONG
from candlewick.sources.folders import materialize, materialized
from candlewick.sources.lake import Lake
from candlewick.sources.responses import (
    BAR,
    parse_daily_bars,
    parse_daily_responses,
    parse_range_bars,
)
from candlewick.sources.tables import Table


class EmptyBackfill(RuntimeError):
    """Raised when the backfill responses contain no bars. Nothing is written."""


@dataclass(frozen=True)
class LoadResult:
    """Counts of the bars received (``offered``), rejected for a missing field (``refused``) and ``inserted``.

    For a daily load, ``skipped`` lists the expected symbols that returned no bar.
    """

    offered: int
    refused: int
    inserted: int
    skipped: DataFrame | None = field(default=None, compare=False)


def get_bronze_with_load_no(lake: Lake) -> Table:
    """Return the Bronze table with ``load_no``, the load sequence number (null for a table version's initial rows).

    ``load_no`` increases monotonically, unlike ``ingested_at``, which late-arriving data or clock skew can
    set to any value.
    """
    return lake.bronze.extended(load_no=LONG)


@contextmanager
def next_load(lake: Lake) -> Iterator[Column]:
    """Yield the ``load_no`` for rows written in the block, and advance the load counter once all are stored.

    This keeps concurrent readers of Bronze from treating a partially written load as complete.
    """
    load_no = F.lit(lake.load_counter.version() + 1).alias("load_no")
    yield load_no
    lake.load_counter.replace(lake.spark.range(1, numPartitions=1).select(load_no))


def append_bars(lake: Lake, bars_df: DataFrame) -> int:
    """Append timestamped raw bars to Bronze as one load, without deduplicating, and return the row count."""
    with next_load(lake) as load_no:
        return get_bronze_with_load_no(lake).append(
            bars_df.withColumn("load_no", load_no)
        )


def initialize_lake(
    lake: Lake, history_df: DataFrame | None = None, report: Reporter = log_event
) -> None:
    """Create the lake's namespaces and seed Bronze with ``history_df`` unless Bronze already exists."""
    if lake.catalog_prefix:
        lake.create_namespaces()
    if history_df is not None and not lake.bronze.exists():
        report(
            Event(
                "created", lake.bronze.name, {"rows": lake.bronze.replace(history_df)}
            )
        )


def insert_bars(
    lake: Lake,
    batch_df: DataFrame,
    clock: datetime | None = None,
    report: Reporter = log_event,
) -> LoadResult:
    """Insert the raw bars that have all required fields and whose symbol and date string are not yet in Bronze."""
    validated_df = cleaning.validate_batch(batch_df, clock)
    received_count, rejected_count, key_bytes = validated_df.agg(
        F.count("*"), F.count("missing_field"), cleaning.key_bytes()
    ).first()
    inserted_count = 0
    if received_count > rejected_count:
        valid_df = validated_df.filter("missing_field IS NULL")
        inserted_count = append_bars(
            lake,
            cleaning.anti_join_stored(
                valid_df, lake.bronze.read_dates_of(valid_df), key_bytes
            ),
        )
    report(
        Event(
            "loaded",
            lake.bronze.name,
            {
                "offered": received_count,
                "refused": rejected_count,
                "inserted": inserted_count,
            },
        )
    )
    return LoadResult(received_count, rejected_count, inserted_count)


def default_run_date(clock: datetime | None = None) -> date:
    """Return the day before the UTC date of ``clock``, the latest day for which the market has closed."""
    return to_utc(clock or datetime.now(UTC)).date() - timedelta(days=1)


def load_day(
    lake: Lake,
    responses_df: DataFrame,
    watchlist_df: DataFrame,
    run_date: date | None = None,
    clock: datetime | None = None,
    report: Reporter = log_event,
) -> LoadResult:
    """Insert the new bars for one run date and record symbols with no bar in ``lake.skipped_symbols``.

    On a day with no bars, such as a market holiday, the whole watchlist is skipped and nothing is written.
    """
    run_date_str = (run_date or default_run_date(clock)).isoformat()
    with materialized(
        parse_daily_bars(responses_df.filter(F.col("run_date") == run_date_str))
    ) as bars_df:
        if not (fetched_count := bars_df.count()):
            report(
                Event(
                    "fetched",
                    run_date_str,
                    {"fetched": 0, "skipped_symbols": watchlist_df.count()},
                )
            )
            return LoadResult(0, 0, 0, watchlist_df.select("symbol"))
        skipped_log = lake.skipped_symbols
        entry_id = int(run_date_str.replace("-", ""))
        skipped_count = skipped_log.file(
            entry_id,
            watchlist_df.join(
                bars_df.select("symbol").distinct(), "symbol", "left_anti"
            ),
        )
        details = {
            "fetched": fetched_count,
            "skipped_symbols": skipped_count,
            "listed_in": skipped_log.place_of(entry_id).path,
        }
        report(Event("fetched", run_date_str, details))
        result = insert_bars(lake, bars_df, clock, report)
    return replace(
        result,
        skipped=skipped_log.read().filter(F.col("entry") == entry_id).drop("entry"),
    )


def load_all_run_dates(
    lake: Lake,
    responses_df: DataFrame,
    clock: datetime | None = None,
    report: Reporter = log_event,
) -> DataFrame:
    """Load all landed run dates in one pass over Bronze and return a load summary per date."""
    with materialized(parse_daily_responses(responses_df)) as parsed_df:
        bars_df = parsed_df.filter(F.col("outcome") == BAR).withColumn(
            "ingested_at", lineage_timestamp(clock)
        )
        key_bytes = bars_df.agg(cleaning.key_bytes()).first()[0]
        with materialized(
            cleaning.anti_join_stored(
                bars_df, lake.bronze.read_dates_of(bars_df), key_bytes
            )
        ) as new_bars_df:
            inserted_count = (
                0 if new_bars_df.isEmpty() else append_bars(lake, new_bars_df)
            )
            report(Event("loaded", lake.bronze.name, {"inserted": inserted_count}))
            return materialize(_summarize_by_run_date(parsed_df, new_bars_df))


def load_ranges(
    lake: Lake,
    responses_df: DataFrame,
    clock: datetime | None = None,
    zone: str = "UTC",
    report: Reporter = log_event,
) -> LoadResult:
    """Compact Bronze and insert the new bars from date-range responses.

    Raises ``EmptyBackfill`` if the responses contain no bars.
    """
    with materialized(parse_range_bars(responses_df, zone=zone)) as bars_df:
        if bars_df.isEmpty():
            raise EmptyBackfill("the responses hold no readable bar")
        if lake.bronze.exists():
            compact_bronze_table(lake, report)
        return insert_bars(lake, bars_df, clock, report)


def load_corrections(
    lake: Lake,
    responses_df: DataFrame,
    clock: datetime | None = None,
    zone: str = "UTC",
    report: Reporter = log_event,
) -> DataFrame:
    """Append the bars from date-range responses that restate a stored close, and return their keys.

    This is the only load that appends rows for existing keys. Superseded rows are retained, so no data is lost.
    """
    with materialized(
        feed_reports.latest_offered_bars(parse_range_bars(responses_df, zone=zone))
    ) as incoming_df:
        bronze_df = lake.bronze.read_near(incoming_df)
        corrections_df = materialize(
            feed_reports.corrections_to_append(
                bronze_df, incoming_df, lineage_timestamp(clock)
            )
        )
    bar_count, symbol_count = corrections_df.agg(
        F.count("*"), F.count_distinct("symbol")
    ).first()
    if bar_count:
        append_bars(lake, corrections_df)
    report(
        Event(
            "corrected", lake.bronze.name, {"bars": bar_count, "symbols": symbol_count}
        )
    )
    return corrections_df.select(*KEY_COLUMNS)


def compact_bronze_table(lake: Lake, report: Reporter = log_event) -> int:
    """Deduplicate Bronze to the latest row per symbol and date. The old version stays live until the write completes."""
    with lake.bronze.staging(cleaning.compacted(lake.bronze.read())) as staged:
        report(Event("staged", lake.bronze.name, {"rows": staged.row_count}))
    report(Event("compacted", lake.bronze.name, {"rows": staged.row_count}))
    return staged.row_count


def quarantine(lake: Lake, report: Reporter = log_event) -> int:
    """Move Bronze rows with an out-of-range close to the quarantine table and return the number moved.

    The rows are written under the current Bronze version before that version is replaced, so a failure
    between the two steps loses no rows and a retry does not duplicate them.
    """
    bronze_df = lake.bronze.read()
    is_out_of_range = cleaning.has_out_of_range_close()
    quarantined_count = 0
    if not bronze_df.filter(is_out_of_range).isEmpty():
        quarantined_count = lake.quarantine.file(
            lake.bronze.version(), bronze_df.filter(is_out_of_range)
        )
        report(Event("filed", lake.quarantine.name, {"rows": quarantined_count}))
        lake.bronze.replace(bronze_df.filter(~is_out_of_range))
    report(Event("quarantined", lake.bronze.name, {"rows": quarantined_count}))
    return quarantined_count


def _summarize_by_run_date(parsed_df: DataFrame, new_bars_df: DataFrame) -> DataFrame:
    combined_df = parsed_df.select("date", "outcome").unionByName(
        new_bars_df.selectExpr("date", "true AS inserted"), True
    )
    totals_df = combined_df.groupBy(F.col("date").alias("run_date")).agg(
        F.count("outcome").alias("responses"),
        F.count_if(F.col("outcome") == BAR).alias("fetched"),
        F.count("inserted").alias("inserted"),
    )
    outcome_sql = "CASE WHEN fetched = 0 THEN 'no_data' WHEN inserted = 0 THEN 'unchanged' ELSE 'loaded' END"
    return totals_df.withColumn("outcome", F.expr(outcome_sql))
