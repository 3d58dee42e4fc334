import random
from collections import Counter

import numpy as np
import pyarrow as pa

from candlewick.llm import components
from candlewick.llm.components import LINK_STATS_SCHEMA, TileLinkStats, merge_link_stats
from tests.llm.building import index_by_id


def compute_tallies(spark, tiles):
    """Compute per-tile link statistics, where each tile is given as a list of edges."""
    batches = []
    for edges in tiles:
        ids = np.array(edges).ravel()
        stats = TileLinkStats(ids, np.ones_like(ids))
        stats.add(np.arange(0, len(ids), 2), np.arange(1, len(ids), 2))
        batches.append(stats.rows())
    return spark.createDataFrame(pa.Table.from_batches(batches))


def test_merge_link_stats_returns_global_degrees_and_components(spark):
    rng = random.Random(0)
    edges = sorted({tuple(sorted(rng.sample(range(-100, 200), 2))) for _ in range(200)})
    rng.shuffle(edges)
    degrees = Counter(node for edge in edges for node in edge)
    roots = {node: node for node in degrees}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    merged_df = merge_link_stats(
        compute_tallies(spark, [edges[tile::7] for tile in range(7)])
    )
    assert index_by_id(merged_df) == {
        node: (degree, roots[node]) for node, degree in degrees.items()
    }


def test_connected_components_receives_only_cross_tile_edges(spark, monkeypatch):
    captured_edges = []
    original_fn = components.connected_components
    monkeypatch.setattr(
        components,
        "connected_components",
        lambda edges: captured_edges.append(edges) or original_fn(edges),
    )
    tiles = [
        [(node, node + 1) for node in range(10, 60)],
        [(1, 5), (5, 6)],
        [(2, 6), (2, 7)],
    ]
    roots = index_by_id(merge_link_stats(compute_tallies(spark, tiles)).drop("n_links"))
    assert roots == dict.fromkeys(range(10, 61), (10,)) | dict.fromkeys(
        [1, 2, 5, 6, 7], (1,)
    )
    assert captured_edges[0].filter("a != b").collect() == [(2, 1)]


def test_merge_link_stats_handles_empty_input(spark):
    assert (
        merge_link_stats(spark.createDataFrame([], LINK_STATS_SCHEMA)).collect() == []
    )
