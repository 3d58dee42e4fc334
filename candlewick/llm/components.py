"""Link counts and connected components for the results of similarity joins.

The joins run in tiles of bounded size, and each pair of rows is compared in at most one tile. Instead of
emitting pairs, a tile emits each linked row's link count and the smallest id reachable from it within
the tile. This preserves both node degrees and connectivity.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.corpus import stored
from candlewick.llm.groups import with_group_aggregates
from candlewick.operators.skew import salted_left_join
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

LINK_STATS_SCHEMA = "id long, n_links long, root long"


class TileLinkStats:
    """Link counts and union-find roots for one tile. Row ``i`` has id ``ids[i]`` and represents ``copies[i]`` equal rows."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self.ids, first_indices, self._places = np.unique(
            ids, return_index=True, return_inverse=True
        )
        self._copies = copies[first_indices]
        self._links = np.zeros(len(self.ids), np.int64)
        self._roots = np.arange(len(self.ids))

    def add(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Count links between rows and merge their components. Pass each link only once, in either direction."""
        left = self._places[left_rows]
        right = self._places[right_rows]
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots[:] = grandparents

    def rows(self) -> pa.RecordBatch:
        """Return the rows with at least one link as a ``LINK_STATS_SCHEMA`` batch."""
        linked_indices = np.flatnonzero(self._links)
        columns = {
            "id": self.ids,
            "n_links": self._links,
            "root": self.ids[self._roots],
        }
        return pa.record_batch(
            {name: column[linked_indices] for name, column in columns.items()}
        )


def with_duplicate_classes(rows: DataFrame, digest_columns: Sequence[str]) -> DataFrame:
    """Replace ``digest_columns`` with ``class_id`` (minimum ``id``) and ``copies`` (row count) for each digest."""
    return with_group_aggregates(
        rows,
        digest_columns,
        "id",
        {"class_id": (F.min, "id"), "copies": (F.sum, F.lit(1))},
    ).drop(*digest_columns)


def summarize_links(members: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component_id`` for duplicate class ``members``, given class-level ``link_stats``.

    Members of a class are linked to each other and inherit all of the class's links.
    """
    class_stats = merge_link_stats(link_stats).toDF(
        "class_id", "n_links", "component_id"
    )
    return salted_left_join(members, class_stats, ["class_id"], F.col("id")).selectExpr(
        "id",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, class_id) AS component_id",
    )


def merge_link_stats(link_stats: DataFrame) -> DataFrame:
    """Merge per-tile link stats into one ``LINK_STATS_SCHEMA`` row per id, as if all links were in a single tile.

    An id has at most one row per tile, and if its roots differ across tiles it connects those roots. Only these
    cross-tile edges are passed to ``connected_components``, so a component contained in one tile skips its iterations.
    """
    id_window = Window.partitionBy("id")
    aggregates = {
        "n_links": F.sum("n_links").over(id_window),
        "least": F.min("root").over(id_window),
    }
    aggregated = stored(link_stats.withColumns(aggregates).distinct())
    root_components = connected_components(
        aggregated.selectExpr("root AS a", "least AS b")
    ).toDF("root", "component_id")
    merged = salted_left_join(
        aggregated.filter("root = least"), root_components, ["root"], F.col("id")
    )
    return merged.selectExpr("id", "n_links", "coalesce(component_id, root) AS root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` for the nodes of ``edges`` (``a``, ``b``), omitting each component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) until only stars remain. The edge count never grows, and long chains halve each iteration.
    """
    edges = stored(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    while not _is_star_forest(edges):
        larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).filter(
            "other > node"
        )
        large_star = stored(
            larger_neighbors.selectExpr("other AS node", "least(node, least) AS other")
        )
        small_star = _with_min_neighbor(large_star).selectExpr(
            "if(other = least, node, other) AS node", "least AS other"
        )
        edges = stored(small_star.distinct())
    return edges.selectExpr("node AS id", "other AS component_id")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], "other", {"least": (F.min, "other")})


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").count() == 0
