"""Table definitions for one data lake deployment, stored under a root folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick import schemas
from candlewick.sources.datasets import UNPARTITIONED, PartitionLayout
from candlewick.sources.folders import Folder
from candlewick.sources.tables import BatchLog, Table

LAYERS = ("bronze", "silver", "gold")
DEFAULT_GRAIN = "year"


class Lake:
    """The Bronze, Silver, Gold, Signals and serving fact tables.

    Tables are partitioned by date at the given ``grain`` (year, month or day), so loads and dashboards read, and
    incremental and streaming jobs rewrite, only the relevant partitions. ``buckets`` also partitions the derived
    tables by symbol hash, so a historical correction to one symbol leaves most files untouched. Both default to
    the stored layout, or to yearly partitions and one bucket in a new lake. ``whole_layers`` leaves the derived
    tables unpartitioned, which suits a lake where they are always rebuilt and read in full.

    If ``catalog_prefix`` is set, the layers are also registered as catalog tables such as ``<prefix>_silver.bars``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        grain: str | None = None,
        buckets: int | None = None,
        whole_layers: bool = False,
        catalog_prefix: str | None = None,
    ):
        if catalog_prefix is not None and not re.fullmatch(
            r"[a-z][a-z0-9_]*", catalog_prefix
        ):
            raise ValueError("catalog_prefix must be a lower-case SQL identifier")
        self.spark = spark
        self.root = Folder(spark, root)
        self.catalog_prefix = catalog_prefix

        bronze_layout = (
            self.table("bronze", "bars", schemas.BRONZE).stored_layout()
            or UNPARTITIONED
        )
        self.bronze = self.table(
            "bronze",
            "bars",
            schemas.BRONZE,
            PartitionLayout(grain or bronze_layout.grain or DEFAULT_GRAIN),
        )
        derived_layouts = filter(
            None,
            (
                self.table(layer, "bars", schemas.SILVER).stored_layout()
                for layer in LAYERS[1:]
            ),
        )
        buckets = (
            next(derived_layouts, UNPARTITIONED).buckets if buckets is None else buckets
        )
        self.layout = (
            UNPARTITIONED
            if whole_layers
            else PartitionLayout(self.bronze.layout.grain, buckets)
        )
        self.silver = self.table("silver", "bars", schemas.SILVER, self.layout)
        self.gold = self.table("gold", "bars", schemas.GOLD, self.layout)
        self.signals = self.table("gold", "signals", schemas.SIGNALS, self.layout)
        self.load_counter = self.table(
            "bronze", "load_counter", schemas.build_schema(load_no=schemas.LONG)
        )
        self.quarantine = self.log("bronze", "quarantine", schemas.BRONZE)
        self.skipped_symbols = self.log("bronze", "skipped_symbols", schemas.WATCHLIST)
        self.price_facts = self._facts("price_facts", schemas.PRICE_FACTS)
        self.indicator_facts = self._facts("indicator_facts", schemas.INDICATOR_FACTS)
        self.signal_facts = self._facts("signal_facts", schemas.SIGNAL_FACTS)

    @property
    def layers(self) -> tuple[Table, ...]:
        """Bronze and its downstream tables, in dependency order."""
        return self.bronze, self.silver, self.gold, self.signals

    @property
    def facts(self) -> tuple[Table, ...]:
        """The serving fact tables."""
        return self.price_facts, self.indicator_facts, self.signal_facts

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType,
        layout: PartitionLayout | None = None,
    ) -> Table:
        """Return the table ``name`` in the given layer."""
        catalog_name = (
            f"{self.namespace(layer)}.{name}" if self.catalog_prefix else None
        )
        return Table(
            f"{layer}.{name}",
            self.root / f"{layer}/{name}",
            schema,
            layout,
            catalog_name,
        )

    def log(self, layer: str, name: str, schema: StructType) -> BatchLog:
        """Return the batch log ``name`` in the given layer."""
        return BatchLog(f"{layer}.{name}", self.root / f"{layer}/{name}", schema)

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace of a layer."""
        if self.catalog_prefix is None:
            raise ValueError("this lake has no catalog_prefix")
        return f"{self.catalog_prefix}_{layer}"

    def create_namespaces(self) -> None:
        """Create any missing namespaces and register the published layer tables in them."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)} LOCATION :folder",
                {"folder": (self.root / layer).path},
            )
        for table in self.layers:
            table.register()

    def inventory(self) -> DataFrame:
        """Return, per layer, whether its namespace and table exist in the catalog, and that table's row count."""
        catalog = self.spark.catalog
        namespaces = {
            row[0]
            for row in self.spark.sql(
                f"SHOW DATABASES LIKE '{self.namespace('*')}'"
            ).collect()
        }

        def describe_layer(layer: str) -> DataFrame:
            table_name = f"{self.namespace(layer)}.bars"
            table_exists = catalog.tableExists(table_name)
            count_df = (
                self.spark.table(table_name).groupBy().count()
                if table_exists
                else self.spark.sql("SELECT bigint(NULL) count")
            )
            return count_df.select(
                F.lit(layer).alias("layer"),
                F.lit(self.namespace(layer) in namespaces).alias("namespace_exists"),
                F.lit(table_exists).alias("table_exists"),
                F.col("count").alias("row_count"),
            )

        bronze_df, silver_df, gold_df = map(describe_layer, LAYERS)
        return bronze_df.union(silver_df).union(gold_df)

    def _facts(self, name: str, schema: StructType) -> Table:
        """Return a serving table with upper-case column names, as SQL warehouses expect."""
        uppercase_schema = schemas.build_schema(
            **{field.name.upper(): field.dataType for field in schema}
        )
        return Table(
            f"serving.{name}",
            self.root / f"serving/{name}",
            uppercase_schema,
            self.layout,
        )
