"""Look up queries and their SQL equivalents by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from candlewick.queries import (
    dashboard,
    indicators,
    ingest,
    layers,
    quality,
    recovery,
    research,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def discover_queries() -> dict[str, Query]:
    """Return all public functions in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            layers,
            recovery,
            quality,
            indicators,
            dashboard,
            streams,
            research,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL equivalent."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_sql_parts(name: str) -> tuple[dict[str, str], str]:
    """Return the shared CTEs that a query needs, in dependency order, and the query's own SQL.

    A file declares its dependencies in a ``-- uses:`` comment on its first line. A ``table=file`` entry
    overrides that table's definition with the one in another file.
    """
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        first_line = sql.partition("\n")[0]
        for dependency in (
            first_line.removeprefix(_USES_PREFIX).split()
            if first_line.startswith(_USES_PREFIX)
            else ()
        ):
            table, _, override_file = dependency.partition("=")
            if table not in ctes:
                ctes[table] = resolve_dependencies(
                    (_SQL_DIR / "shared" / f"{override_file or table}.sql").read_text(
                        "utf-8"
                    )
                )
        return sql

    return ctes, resolve_dependencies((_SQL_DIR / f"{name}.sql").read_text("utf-8"))


def build_sql(name: str) -> str:
    """Build a single DuckDB statement that computes a query's result from the input tables."""
    ctes, query_sql = load_sql_parts(name)
    cte_sql = ",\n".join(
        f"{table} AS MATERIALIZED (\n{body})" for table, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query_sql})" if ctes else query_sql
