"""Expressions for strict parsing of market-data JSON payloads.

Fields are parsed as strings and cast afterwards, because the service encodes numbers in several
formats and a typed schema would turn the nonstandard ones into nulls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.numbers import extract_numeric_string

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON values that are treated as missing and stored as 0.
_EMPTY_VALUES = ("", "false", "{}", "[]")

# Matches through the opening quote of a non-empty string field value, or of any string that starts with a brace.
_STRING_START_PATTERN = r'"(?:\s*:\s*"(?!")|(?=\{|\\u007[bB]))'
_STRING_MARKER = " "
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def string_fields_ddl(field_names: Iterable[str]) -> str:
    """Build a DDL schema fragment that declares the given fields as strings."""
    return ", ".join(f"{name}: string" for name in field_names)


def preprocess_json(body: Column, exact_field: str) -> Column:
    """Rewrite a JSON body so that its fields can be parsed as strings without losing type or precision.

    Spark strips the quotes from strings, making "true" indistinguishable from true and "{}" from an object.
    Strings are therefore marked with a leading space, which is already allowed in quoted numbers. Spark also parses
    fractional numbers as doubles, so the number in ``exact_field`` is quoted, without a marker, to preserve its precision.
    """
    marked_body = F.regexp_replace(body, _STRING_START_PATTERN, f"$0{_STRING_MARKER}")
    return F.regexp_replace(
        marked_body, rf'("{exact_field}"\s*:\s*)({_JSON_NUMBER_PATTERN})', '$1"$2"'
    )


def parse_json_object(body: Column, fields_ddl: str) -> Column:
    """Parse a body with the schema ``fields_ddl``, returning null unless it is exactly one JSON object.

    ``from_json`` stops after the first value and would accept trailing content. The body is therefore
    parsed as the first element of an array whose second element, a sentinel, is only reached if nothing
    follows the object. The sentinel is the body's own hash, so the body cannot spoof it.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal: string>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        F.array(parsed), lambda items: F.get(items, 1)["_seal"] == sentinel
    )
    return F.get(F.get(validated, 0), 0)


def parse_array_element(element: Column, fields_ddl: str) -> Column:
    """Parse a raw JSON array element with the schema ``fields_ddl``, returning null unless it is an object."""
    return F.when(
        element.startswith("{"),
        F.from_json(element, f"struct<{fields_ddl}>", _STRICT_JSON_OPTIONS),
    )


def parse_unquoted_number(field: Column) -> Column:
    """Cast a field from ``preprocess_json`` output to double, returning null unless it is an unquoted JSON number."""
    return F.when(~field.startswith(_STRING_MARKER), field.try_cast("double"))


def extract_numeric_field(field: Column, integer_only: bool = False) -> Column:
    """Normalize a field from ``preprocess_json`` output to a string that casts to its number, or to null if non-numeric.

    Numbers may be quoted, ``true`` maps to 1, and missing or empty values map to 0. With
    ``integer_only``, a quoted number may contain only digits and a sign.
    """
    quoted_number = (
        F.when(field.rlike(r"^ *[+-]?\d++ *\z"), F.trim(field))
        if integer_only
        else extract_numeric_string(field)
    )
    return (
        F.when(F.isnull(field) | field.isin(*_EMPTY_VALUES), "0")
        .when(field == "true", "1")
        .when(field.startswith(_STRING_MARKER), quoted_number)
        .otherwise(field)
    )
