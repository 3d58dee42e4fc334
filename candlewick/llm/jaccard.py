"""Exact Jaccard similarity self-join of documents on word shingles, using the size-aware algorithm.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). With shingles in a
global order, rarest first, two similar sets have their first two common shingles within their *prefixes*. The
join is therefore an overlap join on the prefixes, followed by exact verification:

- A small prefix enumerates its two-element subsets and matches the small prefixes that share a subset.
- A large prefix scans the inverted lists of its elements and matches every prefix that occurs in two of them.
- The boundary between small and large is the prefix size that minimises the estimated total cost.

All comparisons are batched. Identical sets are deduplicated into one class before the join. Classes that share their
longest inverted list are partitioned into *cells* of bounded size. The subsets and lists produce candidate cell
pairs, or *tiles*, and each tile is verified with one matrix product.

Counting the links in a large group of near-duplicates requires verifying all of its tiles, but finding connected
components does not. Each cell is first compared with one cell of its group, and candidate generation then skips
pairs within the resulting clusters (the ``clan`` column).

Both sides of every join grow with the corpus, so all joins use a sort-merge hint. Otherwise Spark estimates sizes
from compressed files, before arrays are decoded or exploded, and would broadcast far more data through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from candlewick.llm.components import (
    LINK_STATS_SCHEMA,
    TileLinkStats,
    summarize_links,
    merge_link_stats,
    with_duplicate_classes,
)
from candlewick.llm.corpus import deduplicate_by_key, stored, select_texts
from candlewick.llm.groups import with_group_aggregates
from candlewick.llm.shingles import compute_shared_tokens
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Longer prefixes always scan the inverted lists, which bounds the number of subsets per set.
MAX_BOUNDARY = 256
# Token budget per set in a cell, so cells of long sets hold fewer sets.
_TOKENS_PER_SET = 256
_TOKENS_PER_PRODUCT = 2_048
_NO_CLUSTER = 0


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    length: int = 5,
    count_links: bool = True,
    boundary: int | None = None,
    cell_sets: int = 768,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct shingles of
    ``length`` words, or its whole word sequence if that is shorter. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. The comparison uses integer arithmetic, so exact ties are linked.
    ``component_id`` is the smallest id in the connected component. A null or blank text has an empty set and no links.
    Texts are never truncated, ids are handled as in ``deduplicate_by_key``, and empty input gives an empty result.

    ``boundary`` overrides the cost-based choice, and ``cell_sets`` limits the cell size. Neither affects the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts(docs)
    sets = stored(_with_prefixes(compute_shared_tokens(texts, length), ratio))
    members = stored(
        with_duplicate_classes(
            sets.filter("digest IS NOT NULL").select("id", "digest"), ["digest"]
        )
    )
    classes = members.filter("id = class_id").select("id", "copies")

    placed = _assign_cells(
        stored(_with_anchors(sets.join(classes.hint("merge"), "id"))), cell_sets
    )
    link_stats = []
    large_groups = placed.filter("n_cells > 1")
    if not count_links and large_groups.count():
        seed_tiles = large_groups.selectExpr(
            "least(cell, first_cell) AS low", "greatest(cell, first_cell) AS high"
        )
        link_stats.append(
            stored(
                merge_link_stats(
                    _checked(seed_tiles.distinct(), large_groups, sets, ratio)
                )
            )
        )
        placed = _assign_cells(stored(_with_clusters(placed, link_stats[0])), cell_sets)
    tiles = _find_candidate_tiles(
        placed,
        choose_boundary(_estimate_costs(placed)) if boundary is None else boundary,
    )
    link_stats.append(_checked(tiles, placed, sets, ratio))
    result = (
        texts.selectExpr("doc_id AS id")
        .join(sets.select("id", "size").hint("merge"), "id", "left")
        .join(
            summarize_links(members, reduce(DataFrame.union, link_stats)).hint("merge"),
            "id",
            "left",
        )
        .selectExpr(
            "id AS doc_id",
            "coalesce(size, 0) AS n_shingles",
            "coalesce(component_id, id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, length: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, with all its columns."""
    docs = deduplicate_by_key(docs)
    components = jaccard_join(docs, threshold, length, count_links=False)
    canonical_ids = components.filter("doc_id = component_id").selectExpr(
        "doc_id AS kept"
    )
    return docs.join(
        canonical_ids.hint("merge"),
        docs["doc_id"] == canonical_ids["kept"],
        "left_semi",
    )


def choose_boundary(costs: Iterable[tuple[int, int, int]]) -> int:
    """Return the prefix size up to which subsets should be enumerated to minimise the total cost.

    ``costs`` holds one ``(prefix size, subsets to enumerate, list entries to scan)`` tuple per size.
    """
    costs = sorted(costs)
    cost_deltas = accumulate(
        (subsets - entries for _, subsets, entries in costs), initial=0
    )
    return min(zip(cost_deltas, [0, *(size for size, _, _ in costs)], strict=True))[1]


def _with_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Add each set's ``prefix`` and content ``digest``. Sets with too few shared shingles to match get neither."""
    sets = sets.withColumn(
        "shared",
        F.expr("aggregate(tokens.weight, 0L, (total, weight) -> total + weight)"),
    )
    can_match = f"shared * {ratio.denominator} >= size * {ratio.numerator}"
    # A set with unshared shingles cannot equal any other, so its id is included in the digest.
    digest_input = "concat_ws(',', string(if(shared < size, id, NULL)), string(size), string(tokens.token))"
    flattened = sets.selectExpr(
        "id",
        "size",
        f"if({can_match}, unhex(md5({digest_input})), NULL) AS digest",
        f"if({can_match}, tokens.token, array()) AS tokens",
        f"if({can_match}, tokens.weight, array()) AS weights",
    )

    def append_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("prefix", _compute_prefixes(batch, ratio))
            for batch in batches
        )

    schema = "id long, size long, digest binary, tokens array<long>, weights array<int>, prefix array<long>"
    return flattened.mapInArrow(append_prefixes, schema)


def _compute_prefixes(sets: pa.RecordBatch, ratio: Fraction) -> pa.Array:
    """Return each set's shared shingles except the last ``min_overlap - 2``, where a link requires ``min_overlap``.

    At most two shingles of a token can be among the first two common ones. They are encoded as ``token`` and
    ``token + 1``. Sets for which one common shingle may be enough are padded with a sentinel that acts as the second.
    """
    counts = sets["tokens"].value_lengths().to_numpy()
    tokens = sets["tokens"].flatten().to_numpy()
    weights = sets["weights"].flatten().to_numpy()
    min_overlap = -(-sets["size"].to_numpy() * ratio.numerator // ratio.denominator)
    set_indices = counts_to_segment_ids(counts)
    weight_offsets = counts_to_offsets(weights)
    remaining = (
        weight_offsets[counts_to_offsets(counts)[1:]][set_indices] - weight_offsets[:-1]
    )
    n_selected = np.minimum(remaining - min_overlap[set_indices] + 2, weights).clip(
        0, 2
    )
    padded_sets = np.flatnonzero((min_overlap == 1) & (counts > 0))
    set_indices = np.concatenate([np.repeat(set_indices, n_selected), padded_sets])
    elements = np.concatenate(
        [
            np.repeat(tokens, n_selected) + concat_ranges(0, n_selected),
            np.zeros_like(padded_sets),
        ]
    )
    offsets = counts_to_offsets(np.bincount(set_indices, minlength=len(sets)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), elements[np.argsort(set_indices, kind="stable")]
    )


def _with_anchors(classes: DataFrame) -> DataFrame:
    """Filter each class's ``prefix`` to elements shared with other prefixes, and add ``entries`` and ``anchor``.

    ``entries`` is the total length of those elements' inverted lists. ``anchor`` is the element with the longest list.
    """
    load_expr = f"greatest(size(tokens), {_TOKENS_PER_SET}) AS load"
    postings = classes.selectExpr(
        "id", "copies", load_expr, "explode(prefix) AS element"
    )
    shared_postings = with_group_aggregates(
        postings, ["element"], "id", {"listed": (F.sum, F.lit(1))}
    ).filter("listed > 1")
    return shared_postings.groupBy("id", "copies", "load").agg(
        F.expr("sort_array(collect_list(element)) AS prefix"),
        F.expr("sum(listed) AS entries"),
        F.expr("max(struct(listed, element)).element AS anchor"),
        F.lit(_NO_CLUSTER).alias("clan"),
    )


def _assign_cells(classes: DataFrame, cell_sets: int) -> DataFrame:
    """Hash-partition each anchor's classes into ``n_cells`` cells, adding ``cell`` and the anchor's ``first_cell``."""
    with_load = with_group_aggregates(
        classes, ["anchor"], "id", {"total_load": (F.sum, "load")}
    )
    with_cell_count = with_load.withColumn(
        "n_cells", F.ceil(F.col("total_load") / (cell_sets * _TOKENS_PER_SET))
    )
    cell_exprs = (
        "xxhash64(anchor, pmod(xxhash64(id), n_cells)) AS cell",
        "xxhash64(anchor, 0L) AS first_cell",
    )
    return stored(with_cell_count.selectExpr(*classes.columns, "n_cells", *cell_exprs))


def _with_clusters(placed: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Cluster classes by their root in the merged ``link_stats``, setting ``clan`` and ``anchor`` to the cluster id."""
    return placed.join(
        link_stats.selectExpr("id", "xxhash64(root) AS name").hint("merge"),
        "id",
        "left",
    ).selectExpr(
        "id",
        "copies",
        "load",
        "prefix",
        "entries",
        "nvl(name, anchor) AS anchor",
        f"nvl(name, {_NO_CLUSTER}) AS clan",
    )


def _estimate_costs(placed: DataFrame) -> list[tuple[int, int, int]]:
    prefix_sizes = placed.selectExpr("size(prefix) AS size", "entries").filter(
        f"size <= {MAX_BOUNDARY}"
    )
    return (
        prefix_sizes.groupBy("size")
        .agg(F.expr("sum(size * (size - 1) DIV 2)"), F.sum("entries"))
        .collect()
    )


def _find_candidate_tiles(placed: DataFrame, boundary: int) -> DataFrame:
    """Return the candidate cell pairs (``low``, ``high``) whose prefixes have at least two elements in common."""

    def index_cells(keys_expr: str, classes: DataFrame) -> DataFrame:
        return classes.selectExpr(
            f"explode({keys_expr}) AS key", "clan", "cell"
        ).distinct()

    is_small = F.size("prefix") <= boundary
    subsets_expr = "flatten(transform(prefix, (a, at) -> transform(slice(prefix, at + 2, size(prefix)), b -> xxhash64(a, b))))"
    subsets = index_cells(subsets_expr, placed.filter(is_small))
    element_matches = _join_cell_pairs(
        index_cells("prefix", placed.filter(~is_small)), index_cells("prefix", placed)
    )
    scan_candidates = (
        element_matches.groupBy("cell", "other")
        .count()
        .filter("count >= 2")
        .drop("count")
    )
    candidates = _join_cell_pairs(subsets, subsets).union(scan_candidates)
    return candidates.selectExpr(
        "least(cell, other) AS low", "greatest(cell, other) AS high"
    ).distinct()


def _join_cell_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``key`` to pair a left ``cell`` with a right ``other``, without generating pairs within a cluster."""
    right = right.selectExpr("key", "clan AS other_clan", "cell AS other")
    cluster_pairs = left.join(
        right.select("key", "other_clan").distinct().hint("merge"), "key"
    )
    cross_cluster = cluster_pairs.filter(f"clan = {_NO_CLUSTER} OR clan != other_clan")
    return cross_cluster.join(right.hint("merge"), ["key", "other_clan"]).select(
        "cell", "other"
    )


def _checked(
    tiles: DataFrame, placed: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Verify ``tiles`` and return their link statistics.

    Each tile is joined to the sets of its ``left`` and ``right`` cells. ``right`` is null for a cell paired with itself.
    """
    sets_by_cell = (
        placed.select("id", "copies", "cell")
        .join(sets.hint("merge"), "id")
        .groupBy("cell")
    )
    cells = stored(
        sets_by_cell.agg(
            F.expr("collect_list(struct(id, copies, size, tokens, weights)) AS sets")
        )
    )
    with_left = stored(tiles).join(cells.toDF("low", "left").hint("merge"), "low")
    cross_cell = with_left.filter("low < high").join(
        cells.toDF("high", "right").hint("merge"), "high"
    )
    # Repartition explicitly: near-duplicates compress so well that Spark would underestimate the work per partition.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cross_cell = cross_cell.repartition(n_partitions, "low", "high").select(
        "left", "right"
    )
    same_cell = with_left.filter("low = high AND size(left) > 1").select("left")
    return cross_cell.unionByName(same_cell, allowMissingColumns=True).mapInArrow(
        partial(_verify_tiles, ratio=ratio), LINK_STATS_SCHEMA
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tiles = zip(batch["left"], batch["right"], strict=True)
        yield pa.concat_batches(
            [_verify_tile(left.values, right.values, ratio) for left, right in tiles]
        )


def _verify_tile(
    left: pa.StructArray, right: pa.StructArray | None, ratio: Fraction
) -> pa.RecordBatch:
    """Compute exact link statistics between two cells, or within ``left`` if ``right`` is None."""
    sides = (left, left if right is None else right)
    ids, copies, sizes = (
        [side.field(name).to_numpy() for side in sides]
        for name in ("id", "copies", "size")
    )
    intersections = _intersection_sizes(*sides)
    is_linked = (
        intersections * ratio.denominator
        >= (sizes[0][:, None] + sizes[1] - intersections) * ratio.numerator
    )
    rows, columns = np.nonzero(np.triu(is_linked, 1) if right is None else is_linked)
    link_stats = TileLinkStats(np.concatenate(ids), np.concatenate(copies))
    link_stats.add(rows, columns + len(left))
    return link_stats.rows()


def _intersection_sizes(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    """Return a matrix of the number of shingles that each left set shares with each right set."""
    tokens = [side.field("tokens").flatten().to_numpy() for side in (left, right)]
    set_indices = [
        counts_to_segment_ids(side.field("tokens").value_lengths().to_numpy())
        for side in (left, right)
    ]
    weights = [left.field("weights").flatten().to_numpy(), np.ones(len(tokens[1]))]
    shared_tokens = np.intersect1d(*tokens)
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_tokens), _TOKENS_PER_PRODUCT):
        chunk = shared_tokens[start : start + _TOKENS_PER_PRODUCT]
        matrices = [np.zeros((n_sets, len(chunk))) for n_sets in intersections.shape]
        for matrix, side_tokens, side_rows, side_weights in zip(
            matrices, tokens, set_indices, weights, strict=True
        ):
            in_range = np.flatnonzero(
                (side_tokens >= chunk[0]) & (side_tokens <= chunk[-1])
            )
            columns = np.searchsorted(chunk, side_tokens[in_range])
            is_match = chunk[columns] == side_tokens[in_range]
            matrix[side_rows[in_range[is_match]], columns[is_match]] = side_weights[
                in_range[is_match]
            ]
        intersections += matrices[0] @ matrices[1].T
    return intersections.astype(np.int64)
