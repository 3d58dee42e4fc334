"""Read and write a Parquet directory, optionally partitioned by date and by a hash of the symbol."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import ge, le
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candlewick import schemas
from candlewick.functions.dates import parse_iso_date
from candlewick.session import freeing_shuffle_files
from candlewick.sources.folders import Folder, get_input_bytes
from candlewick.sources.inputs import empty_dataframe

# Length of the ISO date prefix used as the partition value for each grain.
GRAIN_PREFIX_LENGTHS = {"year": 4, "month": 7, "day": 10}
# Spark's default limit on the number of buckets per table.
MAX_CLUSTERS = 100_000

_PERIOD, _BUCKET = "period", "bucket"
# Raw rows with unparseable dates share one partition, so malformed values cannot inflate the partition count.
_UNDATED_PARTITION = "undated"
# Prefix of the directory where Spark stages a dynamic partition overwrite before committing it.
_SPARK_STAGING_PREFIX = ".spark-staging-"
# Changed symbols are hashed into this many slots, which caps the broadcast of their date ranges at about 25 MB.
_SPAN_SLOTS = 1 << 19
# Tables with inputs up to this size are rebalanced on write: the shuffle is cheap and avoids small files.
_GATHER_BYTES = 12 << 20

RewriteFn = Callable[[DataFrame], DataFrame]


class InterruptedSwapError(RuntimeError):
    """Raised when an earlier application died after deleting a partition but before moving in its replacement."""


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme: ``grain`` by the year, month or day of ``date``, and ``buckets`` by a ``symbol`` hash."""

    grain: str | None = None
    buckets: int = 1

    def __post_init__(self) -> None:
        if self.grain not in (None, *GRAIN_PREFIX_LENGTHS) or self.buckets < 1:
            raise ValueError(
                f"grain must be one of {', '.join(GRAIN_PREFIX_LENGTHS)}, and buckets at least 1"
            )

    @property
    def columns(self) -> list[str]:
        """The partition column names; empty for an unpartitioned table."""
        return [
            name
            for name, enabled in ((_PERIOD, self.grain), (_BUCKET, self.buckets > 1))
            if enabled
        ]

    def bucket_of(self, symbol: Column) -> Column:
        """Return the bucket partition value for ``symbol``."""
        return F.pmod(F.xxhash64(symbol), F.lit(self.buckets)).cast("string")

    def allows_file_per_task(self, rows: DataFrame) -> bool:
        """Return whether a full table has few enough periods and enough data for each task to write to every period."""
        return self.grain == "year" and get_input_bytes(rows) > _GATHER_BYTES


UNPARTITIONED = PartitionLayout()


@dataclass(frozen=True)
class Dataset:
    """A Parquet dataset with a declared schema and partition layout.

    An unpartitioned dataset can set ``clusters``, the number of buckets of a Spark table bucketed by symbol.
    """

    folder: Folder
    schema: StructType
    layout: PartitionLayout = UNPARTITIONED
    clusters: int = 0

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan()

    def read_clustered(self) -> DataFrame:
        """Read all rows. If clustered, per-symbol operations run one task per cluster and need no shuffle."""
        if not self.clusters:
            return self.read()
        with self._bucketed_table() as table_name:
            return self.folder.spark.table(table_name)

    def read_between(
        self,
        start_date: Column | None = None,
        end_date: Column | None = None,
        symbol: str | None = None,
    ) -> DataFrame:
        """Read the rows in an inclusive date range, optionally for a single symbol, using partition pruning."""
        bounds = [
            (compare, day)
            for compare, day in ((ge, start_date), (le, end_date))
            if day is not None
        ]
        row_filters = [compare(F.col("date"), day) for compare, day in bounds]
        partition_filters = [
            compare(F.col(_PERIOD), self._period_of(day))
            for compare, day in bounds
            if self.layout.grain
        ]
        if symbol is not None:
            row_filters.append(F.col("symbol") == symbol)
            if _BUCKET in self.layout.columns:
                partition_filters.append(
                    F.col(_BUCKET) == self.layout.bucket_of(F.lit(symbol))
                )
        return reduce(DataFrame.where, row_filters, self._scan(partition_filters))

    def read_dates_of(self, batch: DataFrame) -> DataFrame:
        """Read the rows that fall within both the partitions and the date range of ``batch``.

        Both predicates use literals, so Spark can prune partitions and skip row groups within them.
        """
        date_bounds = (F.min("date").cast("string"), F.max("date").cast("string"))
        min_date, max_date, paths = (
            self._with_partitions(batch)
            .agg(*date_bounds, F.collect_set(self._path()))
            .first()
        )
        return self._scan([self._path().isin(paths)]).filter(
            F.col("date").between(min_date, max_date)
        )

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Like ``read_dates_of``, but filtered without a shuffle to roughly each symbol's date range in ``batch``."""
        return _split_by_changed_date_ranges(
            self.read_dates_of(batch), batch, schemas.KEY_COLUMNS
        )[0]

    def read_partitions_of(self, batch: DataFrame) -> DataFrame:
        """Read the partitions that ``batch`` would be written to."""
        return self._scan([self._path().isin(self._paths_of(batch))])

    def with_rewritten(self, changes: DataFrame, rewrite_fn: RewriteFn) -> DataFrame:
        """Return all rows as they would be after ``rewrite_partitions_of``, without writing anything."""
        is_affected = self._path().isin(self._paths_of(changes))
        candidate_df, unchanged_df = _split_by_changed_date_ranges(
            self._scan([is_affected]), changes, schemas.KEY_COLUMNS
        )
        return (
            self._scan([~is_affected])
            .union(unchanged_df)
            .union(rewrite_fn(candidate_df))
        )

    def write(self, rows: DataFrame, mode: str, arranged: bool = False) -> int:
        """Write the schema's columns of ``rows`` using the given Spark save mode, and return the row count.

        Set ``arranged`` to skip the shuffle when each task already holds rows for only a few partitions.
        It is also skipped for a full overwrite without buckets when the layout ``allows_file_per_task``.
        """
        if mode == "overwrite" and self.layout.buckets == 1:
            arranged = arranged or self.layout.allows_file_per_task(rows)
        return self._write(self._placed(rows, arranged), mode, "static")["row_count"]

    def rewrite_partitions_of(
        self,
        changes: DataFrame,
        rewrite_fn: RewriteFn,
        key: Sequence[str] = tuple(schemas.KEY_COLUMNS),
    ) -> int:
        """Rewrite the partitions affected by ``changes`` and return the number of rows written.

        ``rewrite_fn`` receives a superset of the existing rows that match ``changes`` on ``key`` and returns their
        replacements. The remaining rows are copied without a shuffle.

        Uses Spark's dynamic partition overwrite, which swaps partitions one at a time after all are written.
        Raises ``InterruptedSwapError`` if an earlier swap left a partition missing, to avoid using incomplete data.
        """
        self._require_finished_swaps()
        if not (paths := self._paths_of(changes)):
            return 0
        candidate_df, unchanged_df = _split_by_changed_date_ranges(
            self._scan([self._path().isin(paths)]), changes, key
        )
        rows = self._placed(unchanged_df, arranged=True).union(
            self._placed(rewrite_fn(candidate_df), arranged=False)
        )
        metrics = self._write(
            rows, "overwrite", "dynamic", F.collect_set(self._path()).alias("paths")
        )
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        for stale_path in set(paths) - set(metrics["paths"]):
            Dataset(self.folder / stale_path, self.schema).write(
                empty_dataframe(self.folder.spark, self.schema), "overwrite"
            )
        return metrics["row_count"]

    def _placed(self, rows: DataFrame, arranged: bool) -> DataFrame:
        """Conform ``rows`` to the schema, add the partition columns and rebalance for writing if needed."""
        rows = self._with_partitions(schemas.conform_to_schema(rows, self.schema))
        return self._gathered(rows) if self.layout.columns and not arranged else rows

    def _write(
        self, rows: DataFrame, mode: str, overwrite_mode: str, *metrics: Column
    ) -> dict:
        partition_cols = self.layout.columns
        observation = Observation()
        rows = rows.observe(observation, F.expr("count(*) AS row_count"), *metrics)
        if partition_cols:
            # Sorting by key improves compression and lets single-symbol reads skip most Parquet pages.
            rows = rows.sortWithinPartitions(*partition_cols, *schemas.KEY_COLUMNS)
        writer = rows.write.options(
            partitionOverwriteMode=overwrite_mode, compression="zstd"
        )
        with freeing_shuffle_files(rows.sparkSession):
            if self.clusters:
                with self._bucketed_table() as table_name:
                    writer.mode(mode).insertInto(table_name)
            else:
                writer.parquet(self.folder.path, mode, partition_cols or None)
        return observation.get

    @contextmanager
    def _bucketed_table(self) -> Iterator[str]:
        """Temporarily register the folder as a table, since Spark reads bucketing metadata only from the catalog.

        The table is external, so its files and any DataFrames that read them remain valid after it is dropped.
        """
        spark = self.folder.spark
        table_name = f"spark_catalog.default.candlewick_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY (symbol) SORTED BY (symbol, date) INTO {self.clusters} BUCKETS LOCATION :folder",
            {"folder": unquote(self.folder.uri())},
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` so that each small partition is written as one file and large ones are split across tasks.

        The data is skewed toward the last year or two, so yearly layouts without buckets are also split by quarter.
        """
        if self.layout != PartitionLayout("year"):
            return rows.hint("rebalance", *self.layout.columns)
        with_quarter_df = rows.withColumn("_quarter", F.quarter(self._day()))
        return with_quarter_df.hint("rebalance", _PERIOD, "_quarter").drop("_quarter")

    def _require_finished_swaps(self) -> None:
        for staging_dir in (
            self.folder / name
            for name in self.folder.names()
            if name.startswith(_SPARK_STAGING_PREFIX)
        ):
            missing_paths = [
                path
                for path in _list_partitions(staging_dir, self.layout.columns)
                if not (self.folder / path).exists()
            ]
            if missing_paths:
                raise InterruptedSwapError(
                    f"move {', '.join(missing_paths)} from {staging_dir.path} up one folder, then run again"
                )

    def _scan(self, partition_filters: Iterable[Column] = ()) -> DataFrame:
        reader = self.folder.spark.read
        partition_cols = self.layout.columns
        if not partition_cols:
            return reader.schema(self.schema).parquet(self.folder.path)
        read_schema = schemas.build_schema(
            self.schema, **dict.fromkeys(partition_cols, schemas.TEXT)
        )
        rows = reader.schema(read_schema).parquet(self.folder.path)
        return reduce(DataFrame.where, partition_filters, rows).drop(*partition_cols)

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        rows = (
            rows.withColumn(_PERIOD, self._period_of(self._day()))
            if self.layout.grain
            else rows
        )
        return (
            rows.withColumn(_BUCKET, self.layout.bucket_of(F.col("symbol")))
            if self.layout.buckets > 1
            else rows
        )

    def _path(self) -> Column:
        """Return each row's relative partition path, such as ``period=2026/bucket=3``."""
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in self.layout.columns)
        )

    def _paths_of(self, rows: DataFrame) -> list[str]:
        return self._with_partitions(rows).agg(F.collect_set(self._path())).first()[0]

    def _day(self) -> Column:
        return (
            parse_iso_date(F.col("date"))
            if StructField("date", schemas.TEXT) in self.schema
            else F.col("date")
        )

    def _period_of(self, day: Column) -> Column:
        return F.coalesce(
            F.substring(day.cast("string"), 1, GRAIN_PREFIX_LENGTHS[self.layout.grain]),
            F.lit(_UNDATED_PARTITION),
        )


def _split_by_changed_date_ranges(
    existing_df: DataFrame, changes: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing_df`` into rows that may match ``changes`` on ``key`` and rows that cannot.

    A row may match if its date is within the range of changed dates for the symbols in its hash slot.
    """
    hash_slot = F.pmod(
        F.xxhash64(F.lit(0), *(name for name in key if name != "date")),
        F.lit(_SPAN_SLOTS),
    ).alias("_slot")
    date_col = F.col("date") if "date" in key else F.lit(0)
    date_ranges_df = changes.groupBy(hash_slot).agg(
        F.min(date_col).alias("_first"), F.max(date_col).alias("_last")
    )
    joined_df = existing_df.select("*", hash_slot).join(
        F.broadcast(date_ranges_df), "_slot", "left"
    )
    in_range = date_col.between(F.col("_first"), F.col("_last")).eqNullSafe(True)
    return joined_df.filter(in_range).select(*existing_df.columns), joined_df.filter(
        ~in_range
    ).select(*existing_df.columns)


def _list_partitions(folder: Folder, columns: list[str]) -> Iterator[str]:
    for name in (name for name in folder.names() if name.startswith(f"{columns[0]}=")):
        yield from (
            (
                f"{name}/{subpath}"
                for subpath in _list_partitions(folder / name, columns[1:])
            )
            if columns[1:]
            else [name]
        )
