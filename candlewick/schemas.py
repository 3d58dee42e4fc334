"""Explicit schemas for every input and layer. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


class MissingColumns(ValueError):
    """Raised when an input is missing columns required by its schema."""


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_columns(actual_columns: list[str], schema: StructType) -> None:
    """Raise ``MissingColumns`` if any column in ``schema`` is missing from ``actual_columns``."""
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise MissingColumns(f"input lacks the declared columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    require_columns(df.columns, schema)
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


KEY_COLUMNS = ["symbol", "date"]
BAR_NUMERIC_COLUMNS = ["open", "high", "low", "close", "volume", "vwap"]
INDICATOR_COLUMNS = [
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "rsi_14",
    "macd_line",
    "macd_signal",
    "macd_histogram",
    "bb_upper",
    "bb_middle",
    "bb_lower",
]
RULE_INPUT_COLUMNS = [
    "close",
    "rsi_14",
    "macd_line",
    "macd_signal_line",
    "bb_upper",
    "bb_lower",
    "sma_20",
    "sma_50",
]
RULE_COLUMNS = ["signal_rsi", "signal_macd", "signal_bb", "signal_sma_cross"]
COMPOSITE_SIGNAL_COLUMNS = [
    "bullish_count",
    "bearish_count",
    "composite_signal",
    "signal_strength",
]

_TYPED_KEY = build_schema(symbol=TEXT, date=DATE)
_BAR_VALUES = build_schema(
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    vwap=DOUBLE,
    source=TEXT,
)
_INDICATOR_VALUES = build_schema(**dict.fromkeys(INDICATOR_COLUMNS, DOUBLE))
_RESPONSE_FIELDS = build_schema(status=INT, fetched_at=TIME, body=TEXT)

# Layer schemas. Bronze keeps the date as the raw source string.
RAW_BAR = build_schema(build_schema(symbol=TEXT, date=TEXT), _BAR_VALUES)
BRONZE = build_schema(RAW_BAR, ingested_at=TIME)
SILVER = build_schema(_TYPED_KEY, _BAR_VALUES, ingested_at=TIME, transformed_at=TIME)
GOLD = build_schema(SILVER, _INDICATOR_VALUES)
SIGNALS = build_schema(
    _TYPED_KEY,
    **dict.fromkeys(RULE_INPUT_COLUMNS, DOUBLE),
    **dict.fromkeys(RULE_COLUMNS, TEXT),
    bullish_count=INT,
    bearish_count=INT,
    composite_signal=TEXT,
    signal_strength=DOUBLE,
)
PRICE_FACTS = SILVER
INDICATOR_FACTS = build_schema(_TYPED_KEY, _INDICATOR_VALUES)
SIGNAL_FACTS = SIGNALS

# Input schemas.
INCOMING_BARS = build_schema(build_schema(batch_id=LONG), RAW_BAR)
DAILY_RESPONSES = build_schema(
    build_schema(request_id=LONG, symbol=TEXT, run_date=TEXT), _RESPONSE_FIELDS
)
RANGE_RESPONSES = build_schema(
    build_schema(request_id=LONG, symbol=TEXT, start_date=TEXT, end_date=TEXT),
    _RESPONSE_FIELDS,
)
WATCHLIST = build_schema(symbol=TEXT)
CHART_REQUESTS = build_schema(view_id=LONG, symbol=TEXT, preset=TEXT, requested_at=TIME)
TEXT_PRICE_FACTS = build_schema(**dict.fromkeys(PRICE_FACTS.names, TEXT))
MARKET_HOLIDAYS = build_schema(holiday_date=DATE, holiday_name=TEXT)
