"""Read input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick import schemas

INPUT_SCHEMAS = {
    "bronze_bars": schemas.BRONZE,
    "incoming_bars": schemas.INCOMING_BARS,
    "daily_responses": schemas.DAILY_RESPONSES,
    "range_responses": schemas.RANGE_RESPONSES,
    "watchlist": schemas.WATCHLIST,
    "chart_requests": schemas.CHART_REQUESTS,
    "archived_prices": schemas.TEXT_PRICE_FACTS,
    "market_holidays": schemas.MARKET_HOLIDAYS,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``INPUT_SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_external_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read external Parquet files, raising an error if any column in ``schema`` is missing.

    Applying the schema without this check would silently fill missing columns with nulls.
    """
    schemas.require_columns(spark.read.parquet(path).columns, schema)
    return spark.read.schema(schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
