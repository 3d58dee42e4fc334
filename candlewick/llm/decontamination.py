"""Benchmark decontamination: detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.corpus import deduplicate_by_key, stored
from candlewick.llm.phrase_index import (
    get_indexed_documents,
    find_matching_passages,
    find_matching_documents,
)

# Counts the words covered by the sorted spans, without double-counting overlaps.
_SPAN_WORD_COUNT_SQL = """
    aggregate(spans, struct(0L AS words, 0L AS reached), (so_far, span) -> struct(
        so_far.words + greatest(span.stop - greatest(span.start, so_far.reached), 0) AS words,
        greatest(span.stop, so_far.reached) AS reached
    )).words
"""


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure the overlap between each document in ``index`` and ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any matching passage), ``n_items`` (number of distinct
    matching item ids), ``items_sha256`` (hash of those ids, sorted as strings and joined by commas),
    ``contaminated`` and ``item_ids``. Items with a null id produce matches but are not listed. Duplicate items and
    overlapping matches count once. An empty benchmark or a null text produces no matches.
    """
    matches = (
        find_matching_passages(index, benchmark, window, slop)
        .groupBy("doc_id")
        .agg(
            *(
                F.sort_array(F.flatten(F.collect_list(name))).alias(name)
                for name in ("spans", "item_ids")
            )
        )
        .selectExpr(
            "doc_id",
            f"{_SPAN_WORD_COUNT_SQL} AS n_hit",
            "array_compact(array_distinct(item_ids)) AS item_ids",
        )
    )
    joined = get_indexed_documents(index).join(matches, "doc_id", "left")
    filled = joined.withColumns(
        {
            "n_hit": F.expr("coalesce(n_hit, 0)"),
            "item_ids": F.expr("nvl(item_ids, array())"),
        }
    )
    return filled.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Apply ``deduplicate_by_key``, then drop documents that match any window of ``benchmark``. All columns are kept."""
    docs = deduplicate_by_key(docs)
    contaminated_ids = stored(
        find_matching_documents(docs, benchmark, window, slop).toDF("hit")
    )
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["hit"], "left_anti"
    )
