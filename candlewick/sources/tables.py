"""Versioned Parquet tables that are replaced atomically, so readers never see a partial write.

A table's folder holds numbered versions, and the latest one with a ``_PUBLISHED`` marker file is live.
New data is staged as the next version and goes live when its marker is created. Data files are
written once and never moved, so this is as safe on an object store as on HDFS, and readers of the
previous version are unaffected. Versions published by earlier runs are never deleted here.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType

from candlewick import schemas
from candlewick.sources.datasets import UNPARTITIONED, Dataset, PartitionLayout
from candlewick.sources.folders import Folder, ManagedFolder
from candlewick.sources.inputs import empty_dataframe

_PUBLISHED_MARKER = "_PUBLISHED"
# Empty marker files such as _BY_MONTH and _BUCKETS_16 record how a version is partitioned or clustered.
_GRAIN_MARKER = "_BY_"
_BUCKETS_MARKER = "_BUCKETS_"
_CLUSTERS_MARKER = "_CLUSTERS_"

# A run that publishes a table repeatedly, such as a streaming job, retains this many of its own versions.
OWN_VERSIONS_RETAINED = 3

ResolveFn = Callable[[DataFrame], DataFrame]


class TableAbsent(LookupError):
    """Raised when a required table has never been published."""


@dataclass(frozen=True)
class StagedVersion:
    """A staged table version that is not yet visible to readers."""

    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class Table:
    """A versioned table with a declared schema.

    New versions use ``layout``, or inherit the live version's layout if it is None. If ``catalog_name`` is set,
    the live version can also be queried with SQL.
    """

    name: str
    folder: Folder
    schema: StructType
    layout: PartitionLayout | None = None
    catalog_name: str | None = None
    clusters: int = 0
    _own_versions: list[ManagedFolder] = field(
        default_factory=list, repr=False, compare=False
    )

    def extended(self, **columns: DataType) -> Table:
        """Return this table with additional columns, which are null in rows written without them."""
        return replace(self, schema=schemas.build_schema(self.schema, **columns))

    def clustered(self, num_clusters: int) -> Table:
        """Return this table configured to bucket new unpartitioned versions by symbol into ``num_clusters`` clusters.

        The write does not shuffle, so its input should already have that many partitions or clusters by symbol.
        """
        return replace(self, clusters=num_clusters)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version() > 0

    def version(self) -> int:
        """Return the live version number, or 0 if no version has been published."""
        versions_desc = reversed(self._versions())
        return next(
            (
                version
                for version in versions_desc
                if (self._folder_of(version) / _PUBLISHED_MARKER).exists()
            ),
            0,
        )

    def stored_layout(self) -> PartitionLayout | None:
        """Return the live version's partition layout, or None if the table does not exist."""
        return self._live().layout if self.exists() else None

    def stored_clusters(self) -> int:
        """Return the live version's cluster count, or 0 if the table does not exist or is not clustered."""
        return self._live().clusters if self.exists() else 0

    def has_staging(self) -> bool:
        """Return whether the table's folder contains a staged, unpublished version."""
        return max(self._versions(), default=0) > self.version()

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the live one, for a retention policy to expire."""
        live_version = self.version()
        return [
            self._folder_of(version).path
            for version in self._versions()
            if version < live_version
        ]

    def read(self) -> DataFrame:
        """Read the live version. Raises ``TableAbsent`` if no version has been published."""
        return self._live().read()

    def read_clustered(self) -> DataFrame:
        """Like ``read``, but per-symbol operations need no shuffle if the live version is clustered."""
        return self._live().read_clustered()

    def read_or_empty(self) -> DataFrame:
        """Read the live version, or return an empty DataFrame if no version has been published."""
        return (
            self.read()
            if self.exists()
            else empty_dataframe(self.folder.spark, self.schema)
        )

    def read_between(
        self,
        start_date: Column | None = None,
        end_date: Column | None = None,
        symbol: str | None = None,
    ) -> DataFrame:
        """Read the live rows in an inclusive date range, optionally for a single symbol, using partition pruning."""
        return (
            self._live().read_between(start_date, end_date, symbol)
            if self.exists()
            else self.read_or_empty()
        )

    def read_partitions_of(self, batch: DataFrame) -> DataFrame:
        """Read the live partitions that ``batch`` would be written to."""
        return (
            self._live().read_partitions_of(batch)
            if self.exists()
            else self.read_or_empty()
        )

    def read_dates_of(self, batch: DataFrame) -> DataFrame:
        """Read the live rows that may match ``batch`` on symbol and date, skipping all other files."""
        return (
            self._live().read_dates_of(batch) if self.exists() else self.read_or_empty()
        )

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Like ``read_dates_of``, but leaves fewer rows for a join to shuffle when only some symbols have old dates."""
        return self._live().read_near(batch) if self.exists() else self.read_or_empty()

    @contextmanager
    def staging(
        self, rows: DataFrame, arranged: bool = False
    ) -> Iterator[StagedVersion]:
        """Stage ``rows`` and publish them when the block exits, or delete them if it raises.

        A process killed inside the block leaves a folder with no publish marker, which readers ignore
        and the next attempt overwrites.
        """
        has_previous_attempt = self.has_staging()
        folder = ManagedFolder(self.folder, _version_name(self.version() + 1))
        layout = self.layout or self.stored_layout() or UNPARTITIONED
        staged = Dataset(
            folder, self.schema, layout, 0 if layout.columns else self.clusters
        )
        try:
            row_count = staged.write(rows, "overwrite", arranged=arranged)
            has_previous_attempt = False
            yield StagedVersion(staged.read(), row_count)
        except Exception:
            if not has_previous_attempt:
                folder.remove()
            raise
        if staged.layout.grain:
            (folder / f"{_GRAIN_MARKER}{staged.layout.grain.upper()}").touch()
        if staged.layout.buckets > 1:
            (folder / f"{_BUCKETS_MARKER}{staged.layout.buckets}").touch()
        if staged.clusters:
            (folder / f"{_CLUSTERS_MARKER}{staged.clusters}").touch()
        (folder / _PUBLISHED_MARKER).touch()
        self.register()
        self._own_versions.append(folder)
        if len(self._own_versions) > OWN_VERSIONS_RETAINED:
            self._own_versions.pop(0).remove()

    def replace(self, rows: DataFrame, arranged: bool = False) -> int:
        """Replace the table's contents with ``rows`` and return the row count.

        Set ``arranged`` to skip the shuffle when ``rows`` come directly from a table with the same layout.
        """
        with self.staging(rows, arranged) as staged:
            return staged.row_count

    def append(self, rows: DataFrame) -> int:
        """Append ``rows``, creating the table if it does not exist, and return the number of rows appended."""
        if not self.exists():
            return self.replace(rows)
        row_count = self._live().write(rows, "append")
        self.register()
        return row_count

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str] = tuple(schemas.KEY_COLUMNS),
        resolve: ResolveFn | None = None,
    ) -> int:
        """Upsert ``changes`` on ``key`` and return the number of rows rewritten.

        If given, ``resolve`` receives the matching existing rows and returns the rows to store for the keys in
        ``changes``; any key it omits is deleted. Only the affected partitions are rewritten. An
        unpartitioned table is replaced in full.
        """
        merge_fn = partial(self._merged, changes, key, resolve)
        if not self.exists() or (live_dataset := self._live()).layout == UNPARTITIONED:
            return self.replace(merge_fn(self.read_or_empty()))
        row_count = live_dataset.rewrite_partitions_of(changes, merge_fn, key)
        self.register()
        return row_count

    def read_upserted(
        self, changes: DataFrame, resolve: ResolveFn | None = None
    ) -> DataFrame:
        """Return the table as it would be after an ``upsert`` on symbol and date, without writing anything."""
        merge_fn = partial(self._merged, changes, schemas.KEY_COLUMNS, resolve)
        if not self.exists() or (live_dataset := self._live()).layout == UNPARTITIONED:
            return merge_fn(self.read_or_empty())
        return live_dataset.with_rewritten(changes, merge_fn)

    def register(self) -> None:
        """Create or update the catalog table to point at the live version, if ``catalog_name`` is set."""
        if self.catalog_name is None or not self.exists():
            return
        spark = self.folder.spark
        path = self._live().folder.path
        if spark.catalog.tableExists(self.catalog_name):
            escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {self.catalog_name} SET LOCATION '{escaped_path}'")
        else:
            spark.catalog.createTable(
                self.catalog_name,
                path,
                "parquet",
                self.schema,
                recursiveFileLookup="true",
            )
        spark.catalog.refreshTable(self.catalog_name)

    def _merged(
        self,
        changes: DataFrame,
        key: Sequence[str],
        resolve: ResolveFn | None,
        existing_df: DataFrame,
    ) -> DataFrame:
        upserts_df = (
            resolve(existing_df.join(changes, list(key), "left_semi"))
            if resolve
            else changes
        )
        unchanged_df = existing_df.join(changes, list(key), "left_anti")
        return schemas.conform_to_schema(unchanged_df, self.schema).union(
            schemas.conform_to_schema(upserts_df, self.schema)
        )

    def _versions(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self.folder.names()
            if re.fullmatch(r"v\d{8}", name)
        )

    def _folder_of(self, version: int) -> Folder:
        return self.folder / _version_name(version)

    def _live(self) -> Dataset:
        version = self.version()
        if not version:
            raise TableAbsent(
                f"{self.name} has not been published in {self.folder.path}"
            )
        folder = self._folder_of(version)
        grain, buckets, clusters = map(
            folder.name_after, (_GRAIN_MARKER, _BUCKETS_MARKER, _CLUSTERS_MARKER)
        )
        return Dataset(
            folder,
            self.schema,
            PartitionLayout(grain and grain.lower(), int(buckets or 1)),
            int(clusters or 0),
        )


@dataclass(frozen=True)
class BatchLog:
    """A log partitioned by entry number. Writing an entry again overwrites it, so retries are idempotent."""

    name: str
    folder: Folder
    schema: StructType

    def file(self, entry_id: int, rows: DataFrame) -> int:
        """Overwrite the given entry with ``rows`` and return the row count."""
        return Dataset(self.place_of(entry_id), self.schema).write(rows, "overwrite")

    def place_of(self, entry_id: int) -> Folder:
        """Return the partition folder that holds an entry's Parquet files."""
        return self.folder / f"entry={entry_id}"

    def read(self) -> DataFrame:
        """Read all rows, including the ``entry`` partition column."""
        read_schema = schemas.build_schema(self.schema, entry=schemas.LONG)
        return (
            Dataset(self.folder, read_schema).read()
            if self.folder.exists()
            else empty_dataframe(self.folder.spark, read_schema)
        )


def _version_name(version: int) -> str:
    return f"v{version:08d}"
