"""Parse landed market data API responses into raw bars, with no shuffles or Python UDFs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import payloads
from candlewick.functions.dates import epoch_millis_to_date
from candlewick.functions.numbers import truncate_to_long
from candlewick.schemas import BAR_NUMERIC_COLUMNS

DEFAULT_SOURCE = "market_api"

# Mappings from bar column name to payload field name.
DAILY_FIELDS = {name: name for name in BAR_NUMERIC_COLUMNS}
RANGE_FIELDS = {
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volume": "v",
    "vwap": "vw",
}
RANGE_TIME_FIELD = "t"

# HTTP status codes that the API returns when it has no data for a symbol and date.
NO_DATA_STATUSES = (403, 404)

# Possible outcomes of a single-day request.
BAR = "bar"
NO_DATA = "no_data"
REQUEST_FAILED = "request_failed"
BAD_BODY = "bad_body"

_IS_SUCCESS_SQL = "status < 400"
_IS_PARSEABLE_SQL = " AND ".join(
    ["is_object", *(f"{name} IS NOT NULL" for name in BAR_NUMERIC_COLUMNS)]
)


def parse_daily_responses(
    responses_df: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Return each single-day response with its ``outcome`` and, when that is ``bar``, the parsed bar columns.

    Symbol and date come from the request, not the response body. Also supports streaming DataFrames.
    """
    payload = payloads.parse_json_object(
        F.col("body"), payloads.string_fields_ddl(DAILY_FIELDS.values())
    )
    parsed_df = _with_parsed_fields(
        _with_parseable_body(responses_df, DAILY_FIELDS), payload, DAILY_FIELDS
    )
    outcome = (
        F.when(F.expr(_IS_PARSEABLE_SQL), BAR)
        .when(F.col("status").isin(*NO_DATA_STATUSES), NO_DATA)
        .when(F.expr(_IS_SUCCESS_SQL), BAD_BODY)
        .otherwise(REQUEST_FAILED)
    )
    return parsed_df.select(
        "request_id",
        "symbol",
        F.col("run_date").alias("date"),
        *BAR_NUMERIC_COLUMNS,
        F.lit(source).alias("source"),
        "fetched_at",
        outcome.alias("outcome"),
    )


def parse_daily_bars(
    responses_df: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Return the raw bar from each parseable single-day response, with ``request_id`` and ``fetched_at``."""
    return (
        parse_daily_responses(responses_df, source)
        .filter(F.col("outcome") == BAR)
        .drop("outcome")
    )


def parse_range_elements(
    responses_df: DataFrame, source: str = DEFAULT_SOURCE, zone: str = "UTC"
) -> DataFrame:
    """Explode date-range responses into one row per element; ``is_bar`` flags those that parsed successfully.

    A response with no elements yields one row with a null ``element_no``. Dates use the time zone ``zone``.
    """
    results = payloads.parse_json_object(F.col("body"), "results: array<string>")[
        "results"
    ]
    elements_df = _with_parseable_body(responses_df, RANGE_FIELDS).select(
        "request_id",
        "symbol",
        "fetched_at",
        F.posexplode_outer(results).alias("position", "element"),
    )
    element_ddl = payloads.string_fields_ddl([RANGE_TIME_FIELD, *RANGE_FIELDS.values()])
    millis = payloads.parse_unquoted_number(F.col(f"payload.{RANGE_TIME_FIELD}"))
    elements_df = _with_parsed_fields(
        elements_df,
        payloads.parse_array_element(F.col("element"), element_ddl),
        RANGE_FIELDS,
        millis=millis,
    )
    return elements_df.withColumn(
        "date", epoch_millis_to_date(F.col("millis"), zone).cast("string")
    ).select(
        "request_id",
        (F.col("position") + 1).alias("element_no"),
        "symbol",
        "date",
        *BAR_NUMERIC_COLUMNS,
        F.lit(source).alias("source"),
        "fetched_at",
        F.expr(f"{_IS_PARSEABLE_SQL} AND date IS NOT NULL").alias("is_bar"),
    )


def parse_range_bars(
    responses_df: DataFrame, source: str = DEFAULT_SOURCE, zone: str = "UTC"
) -> DataFrame:
    """Return the raw bars from date-range responses, dropping malformed elements but keeping the rest."""
    return (
        parse_range_elements(responses_df, source, zone).filter("is_bar").drop("is_bar")
    )


def _with_parseable_body(
    responses_df: DataFrame, fields: Mapping[str, str]
) -> DataFrame:
    """Preprocess ``body`` for JSON parsing in successful responses, and set it to null in all others."""
    body = payloads.preprocess_json(F.col("body"), exact_field=fields["volume"])
    return responses_df.withColumn("body", F.when(F.expr(_IS_SUCCESS_SQL), body))


def _with_parsed_fields(
    df: DataFrame, payload: Column, fields: Mapping[str, str], **extra_cols: Column
) -> DataFrame:
    """Add the six numeric bar columns, ``is_object``, and any ``extra_cols`` derived from ``payload``."""
    numeric_strings = {
        name: payloads.extract_numeric_field(
            F.col(f"payload.{fields[name]}"), name == "volume"
        )
        for name in fields
    }
    parsed_cols = {
        **{name: F.col(name).try_cast("double") for name in fields},
        "volume": truncate_to_long(F.col("volume")),
        "is_object": F.isnotnull("payload"),
        **extra_cols,
    }
    # Unlike a projection, a generator blocks predicate pushdown, which would parse the JSON again in each filter.
    inlined_cols = F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in parsed_cols.items())))
    )
    return (
        df.withColumn("payload", payload)
        .withColumns(numeric_strings)
        .select(*df.columns, inlined_cols)
    )
