"""Shared DataFrame helpers for corpus operators: id deduplication, input sizing and materialization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import quoted
from candlewick.sources.folders import materialize

# A row can be several megabytes. By default Parquet buffers 100 rows before its first size check, and Spark
# reads thousands of rows per batch unless the row group ends sooner.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_column: str = "text"
) -> DataFrame:
    """Return one row per ``key``.

    Rows with a null key are dropped. Among rows with the same key, the one with the greatest ``order_column``
    is kept, with ties broken by a row hash. Only the keys are shuffled unless duplicates exist.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    n_rows, n_keys = keyed_df.agg(F.count("*"), F.count_distinct(key)).first()
    if n_rows == n_keys:
        return keyed_df
    row_struct = F.struct(*map(quoted, df.columns))
    selected_row = F.max_by(
        row_struct, F.struct(order_column, F.md5(F.to_json(row_struct)))
    )
    return keyed_df.groupBy(key).agg(selected_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings and deduplicating by id."""
    return deduplicate_by_key(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def stored(df: DataFrame, **options: str) -> DataFrame:
    """Materialize an intermediate DataFrame to shared storage and read it back.

    Downstream stages recover from these files if an executor is lost, so upstream shuffle files are freed immediately.
    Writers and readers buffer one small row group at a time, regardless of row width.
    Extra ``options`` are passed to the Parquet writer.
    """
    return materialize(df, **_SMALL_ROW_GROUP_OPTIONS, **options)
