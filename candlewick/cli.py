"""Command-line interface with one subcommand per job, for use from a scheduler or ``spark-submit``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.events import logger
from candlewick.functions.dates import DEFAULT_PRESET, PRESETS
from candlewick.operators import audits, coverage
from candlewick.plans import (
    incremental,
    loading,
    rebuilding,
    reports,
    serving,
    workflows,
)
from candlewick.plans.publishing import AuditFailed
from candlewick.queries.catalog import discover_queries
from candlewick.session import build_session
from candlewick.sources.datasets import GRAIN_PREFIX_LENGTHS
from candlewick.sources.exports import REVIEW_COLUMNS, write_ordered
from candlewick.sources.inputs import read_external_parquet
from candlewick.sources.lake import Lake
from candlewick.sources.tables import TableAbsent
from candlewick.streaming import jobs
from candlewick.streaming.landing import Landing

Command = Callable[[SparkSession, Namespace], None]

STREAMING_JOBS = {
    "bronze": jobs.ingest_responses,
    "feed-health": jobs.watch_feed,
    "silver": jobs.upsert_silver,
    "gold": jobs.refresh_gold,
    "signals": jobs.watch_signals,
}

OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--grain": {
        "choices": GRAIN_PREFIX_LENGTHS,
        "help": "partition new and rebuilt tables by date; by default as stored, or year",
    },
    "--buckets": {
        "type": int,
        "help": "also partition new and rebuilt derived tables by symbol; by default as stored",
    },
    "--catalog-prefix": {
        "help": "also name the layers <prefix>_bronze.bars and so on in the catalog"
    },
    "--history": {"help": "Parquet files of Bronze rows to start from"},
    "--responses": {"required": True, "help": "Parquet files of landed responses"},
    "--bars": {"required": True, "help": "Parquet files of raw bars"},
    "--watchlist": {
        "required": True,
        "help": "Parquet files of the symbols that audits expect",
    },
    "--holidays": {
        "required": True,
        "help": "Parquet files of the weekdays on which the market was closed",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "trading day to load; by default the day before the clock",
    },
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day for symbols without history",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "time of the run, in UTC unless it says otherwise",
    },
    "--zone": {
        "default": "UTC",
        "help": "time zone in which the times of bars become dates",
    },
    "--incremental": {
        "action": "store_true",
        "help": "recompute only what newly loaded bars affect",
    },
    "--url": {"required": True, "help": "JDBC address of the warehouse"},
    "--jdbc-options": {
        "type": Path,
        "help": "JSON file of options for Spark's JDBC source, such as the login",
    },
    "target": {"choices": STREAMING_JOBS},
    "--landing": {"required": True, "help": "folder in which Parquet files land"},
    "--interval": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "most files to take in one batch"},
    "symbol": {"help": "the ticker, written exactly as it is stored"},
    "--preset": {
        "choices": PRESETS,
        "default": DEFAULT_PRESET,
        "help": "date range to show",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "last day of the range; by default today",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "report": {
        "choices": sorted(reports.REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "folder": {"help": "new folder to write to"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--out": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
}
LAKE_OPTIONS = ("--lake", "--grain", "--buckets", "--catalog-prefix")
MAX_DISPLAY_ROWS = 40

_COMMANDS: dict[Command, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if an audit failed or input was missing, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (
        AuditFailed,
        loading.EmptyBackfill,
        schemas.MissingColumns,
        TableAbsent,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``OPTIONS`` keys. Its name and docstring appear in the help."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = options
        return function

    return register


@command(*LAKE_OPTIONS, "--history")
def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the namespaces and optionally seed Bronze from historical data."""
    loading.initialize_lake(
        _build_lake(spark, args),
        (
            read_external_parquet(spark, args.history, schemas.BRONZE)
            if args.history
            else None
        ),
    )


@command(
    *LAKE_OPTIONS,
    "--responses",
    "--watchlist",
    "--run-date",
    "--clock",
    "--incremental",
)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Load one day and bring every table up to date."""
    workflow = (
        workflows.run_daily_incremental if args.incremental else workflows.run_daily
    )
    responses = read_external_parquet(spark, args.responses, schemas.DAILY_RESPONSES)
    workflow(
        _build_lake(spark, args),
        responses,
        _read_watchlist(spark, args),
        args.run_date,
        args.clock,
    )


@command(*LAKE_OPTIONS, "--responses", "--watchlist", "--clock", "--zone")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load date ranges and rebuild every table."""
    responses = read_external_parquet(spark, args.responses, schemas.RANGE_RESPONSES)
    workflows.run_backfill(
        _build_lake(spark, args),
        responses,
        _read_watchlist(spark, args),
        args.clock,
        args.zone,
    )


@command(*LAKE_OPTIONS, "--responses", "--watchlist", "--clock", "--zone")
def correct(spark: SparkSession, args: Namespace) -> None:
    """Append corrected bars from date-range responses and bring every table up to date."""
    responses = read_external_parquet(spark, args.responses, schemas.RANGE_RESPONSES)
    workflows.run_corrections(
        _build_lake(spark, args),
        responses,
        _read_watchlist(spark, args),
        args.clock,
        args.zone,
    )


@command(*LAKE_OPTIONS, "--watchlist", "--holidays", "--since", "--clock", "--out")
def plan_backfill(spark: SparkSession, args: Namespace) -> None:
    """List the backfill requests needed to fill gaps in Silver through yesterday."""
    silver = _build_lake(spark, args).silver.read_or_empty()
    watchlist = _read_watchlist(spark, args)
    holidays = read_external_parquet(spark, args.holidays, schemas.MARKET_HOLIDAYS)
    yesterday = loading.default_run_date(args.clock)
    _write_or_show(
        coverage.build_backfill_requests(
            silver, watchlist, holidays, args.since, yesterday
        ),
        args.out,
    )


@command(*LAKE_OPTIONS, "--responses", "--watchlist", "--run-date", "--clock")
def load_day(spark: SparkSession, args: Namespace) -> None:
    """Load one day into Bronze."""
    responses = read_external_parquet(spark, args.responses, schemas.DAILY_RESPONSES)
    loading.load_day(
        _build_lake(spark, args),
        responses,
        _read_watchlist(spark, args),
        args.run_date,
        args.clock,
    )


@command(*LAKE_OPTIONS, "--bars", "--clock")
def load_bars(spark: SparkSession, args: Namespace) -> None:
    """Load decoded bars into Bronze."""
    loading.insert_bars(
        _build_lake(spark, args),
        read_external_parquet(spark, args.bars, schemas.RAW_BAR),
        args.clock,
    )


@command(*LAKE_OPTIONS, "--responses", "--clock", "--out")
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load every landed run date into Bronze."""
    responses = read_external_parquet(spark, args.responses, schemas.DAILY_RESPONSES)
    _write_or_show(
        loading.load_all_run_dates(
            _build_lake(spark, args), responses, args.clock
        ).orderBy("run_date"),
        args.out,
    )


@command(*LAKE_OPTIONS)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate Bronze, keeping the latest row per bar."""
    loading.compact_bronze_table(_build_lake(spark, args))


@command(*LAKE_OPTIONS)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine Bronze rows with invalid close prices."""
    loading.quarantine(_build_lake(spark, args))


@command(*LAKE_OPTIONS, "--watchlist", "--clock")
def silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild, audit and publish Silver."""
    rebuilding.rebuild_silver(
        _build_lake(spark, args), _read_watchlist(spark, args), args.clock
    )


@command(*LAKE_OPTIONS, "--watchlist")
def gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild, audit and publish Gold."""
    rebuilding.rebuild_gold(_build_lake(spark, args), _read_watchlist(spark, args))


@command(*LAKE_OPTIONS, "--watchlist")
def signals(spark: SparkSession, args: Namespace) -> None:
    """Rebuild, audit, publish and export Signals."""
    rebuilding.rebuild_signals(_build_lake(spark, args), _read_watchlist(spark, args))


@command(*LAKE_OPTIONS, "--watchlist", "--clock")
def update(spark: SparkSession, args: Namespace) -> None:
    """Audit and upsert the rows affected by newly loaded bars in Silver, Gold, Signals and the fact tables."""
    workflows.update_layers(
        _build_lake(spark, args), _read_watchlist(spark, args), args.clock
    )


@command(*LAKE_OPTIONS, "--clock")
def merge_silver(spark: SparkSession, args: Namespace) -> None:
    """Upsert newly loaded bars into Silver only, running the checks that do not require a watchlist."""
    incremental.merge_silver(
        _build_lake(spark, args), args.clock, audits.build_audit(audits.bar_checks())
    )


@command(*LAKE_OPTIONS, "--clock")
def refresh_gold(spark: SparkSession, args: Namespace) -> None:
    """Update Gold, Signals and the fact tables directly from Bronze, auditing only changed rows."""
    audit = audits.build_audit(audits.bar_checks() + audits.indicator_checks())
    incremental.refresh_gold(
        _build_lake(spark, args), args.clock, incremental.GoldAudits(changes=audit)
    )


@command(*LAKE_OPTIONS)
def export(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the price and indicator fact tables."""
    serving.export_gold(_build_lake(spark, args))


@command("folder", *LAKE_OPTIONS)
def export_ordered(spark: SparkSession, args: Namespace) -> None:
    """Export Gold's main columns to files globally sorted by symbol and date."""
    write_ordered(
        _build_lake(spark, args).gold.read().select(*REVIEW_COLUMNS), args.folder
    )


@command(*LAKE_OPTIONS, "--url", "--jdbc-options")
def warehouse(spark: SparkSession, args: Namespace) -> None:
    """Copy the serving fact tables to a SQL warehouse."""
    options = (
        json.loads(args.jdbc_options.read_text("utf-8")) if args.jdbc_options else {}
    )
    serving.copy_to_warehouse(_build_lake(spark, args), args.url, options)


@command("target", *LAKE_OPTIONS, "--landing", "--interval", "--files-per-batch")
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files land."""
    landing = Landing(args.landing, args.interval, args.files_per_batch)
    STREAMING_JOBS[args.target](_build_lake(spark, args), landing).awaitTermination()


@command("symbol", *LAKE_OPTIONS, "--preset", "--as-of", "--out")
def show(spark: SparkSession, args: Namespace) -> None:
    """Show one symbol's dashboard panels from the serving fact tables."""
    for name, panel in serving.symbol_page(
        _build_lake(spark, args), args.symbol, args.preset, args.as_of
    ).items():
        print(name)
        _write_or_show(panel, args.out and f"{args.out}/{name}")


@command("report", *LAKE_OPTIONS, "--as-of", "--out")
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or backtest on the stored tables."""
    _write_or_show(
        reports.run_report(_build_lake(spark, args), args.report, args.as_of), args.out
    )


@command(*LAKE_OPTIONS)
def status(spark: SparkSession, args: Namespace) -> None:
    """List each table's live and superseded versions, and report whether the fact tables are up to date."""
    lake = _build_lake(spark, args)
    for table in (*lake.layers, *lake.facts):
        state = (
            f"version {table.version()}, {table.read().count()} rows"
            if table.exists()
            else "absent"
        )
        print(
            f"{table.name}: {state}",
            *(f"  superseded: {path}" for path in table.superseded()),
            sep="\n",
        )
    serving.reconcile_facts(lake).show(truncate=False)


@command("name", "--data", "--out")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.out)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="candlewick", description="Daily price bars, indicators and signals."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(run=function)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    lake = Lake(
        spark,
        args.lake,
        grain=args.grain,
        buckets=args.buckets,
        catalog_prefix=args.catalog_prefix,
    )
    if lake.catalog_prefix:
        lake.create_namespaces()
    return lake


def _read_watchlist(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_external_parquet(spark, args.watchlist, schemas.WATCHLIST)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path, "errorifexists")
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
