"""Helpers for comparing results with expected rows and with reference SQL run on the same files."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.queries.catalog import load_sql_parts
from candlewick.sources.inputs import INPUT_SCHEMAS, input_path


def collect_rows(result):
    """Convert a DataFrame, Arrow table or list to a list of tuples, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in result
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, including duplicates. Floats may differ by a relative or absolute ``tolerance``."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [
            (0, 0) if row[i] is None else (2, 0) if row[i] != row[i] else (1, row[i])
            for i in column_order
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def formatted_plan(df):
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class SqlOracle:
    """Runs each query's reference SQL in DuckDB against one data directory, materializing each shared table only once."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.connection = duckdb.connect()
        self.connection.sql("SET timezone = 'UTC'; SET threads = 2")
        self._stored = {}
        for name in INPUT_SCHEMAS:
            self.connection.sql(
                f"CREATE TABLE {name} AS FROM '{input_path(data_dir, name)}'"
            )

    def __call__(self, name):
        shared_tables, query_sql = load_sql_parts(name)
        lineage = ()
        for table_name, table_sql in shared_tables.items():
            lineage += (table_name, table_sql)
            if lineage not in self._stored:
                self.connection.sql(
                    f"CREATE TABLE stored_{len(self._stored)} AS {table_sql}"
                )
                self._stored[lineage] = f"stored_{len(self._stored)}"
            self.connection.sql(
                f"CREATE OR REPLACE VIEW {table_name} AS FROM {self._stored[lineage]}"
            )
        return self.connection.sql(query_sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring their display time zones."""

    def get_column_types(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} is not {get_column_types(expected)}"
    assert_same_rows(actual, expected)
