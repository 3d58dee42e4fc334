import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import range_join
from candlewick.llm.queries import near_duplicate_embeddings, read_table
from candlewick.llm.range_join import cosine_range_join, partition_by_pivots
from tests.llm import brute_force
from tests.llm.building import index_by_id, make_dataframe, assign_ids

RNG = np.random.default_rng(0)
VECTORS = assign_ids(
    [
        *RNG.normal(size=(300, 7)).tolist(),
        *(RNG.normal(size=7) + 0.25 * RNG.normal(size=(90, 7))).tolist(),
        *[[1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]] * 40,
        *([math.cos(step * 0.4), math.sin(step * 0.4)] for step in range(8)),
        *(
            [1e-300] * 3,
            [1e300] * 3,
            [1.0, 1.0, 1.0, 0.0],
            [-1.0] * 3,
            [1.0] * 1_500,
            [1.0] * 1_100 + [0.9] * 400,
        ),
        *(
            None,
            None,
            [],
            [],
            [0.0] * 7,
            [0.0] * 7,
            [1.0, None],
            [1.0, None],
            [1.0, math.nan],
            [math.inf, 1.0],
        ),
    ]
)
SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("threshold", "tile_rows"), [(0.9, 4_096), (0.9, 25), (0.97, 60)]
)
def test_join_is_independent_of_tile_size(spark, threshold, tile_rows):
    rows = list(VECTORS.items())
    embeddings_df = make_dataframe(
        spark, [*rows, rows[0], (None, rows[0][1])], SCHEMA
    ).checkpoint()
    assert index_by_id(
        cosine_range_join(embeddings_df, threshold, tile_rows)
    ) == brute_force.cosine_links(VECTORS, threshold)


def test_similarity_threshold_is_inclusive_and_exact(spark):
    rows = [
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 0.0, 1.0]),
        (3, [-3.0, 1.0, 0.0]),
        (4, [-3.0, 0.0, 1.0 + 1e-12]),
    ]
    actual = index_by_id(cosine_range_join(make_dataframe(spark, rows, SCHEMA)))
    assert actual == {
        1: (1, 1, True),
        2: (1, 1, False),
        3: (0, 3, True),
        4: (0, 4, True),
    }


def test_clustered_vectors_have_low_replication(spark):
    points = np.repeat(np.eye(16), 40, axis=0) + 0.02 * np.random.default_rng(1).normal(
        size=(640, 16)
    )
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "id long, vector array<double>"
    )
    _, replicas_df = partition_by_pivots(
        vectors_df.selectExpr("*", "1L AS copies"), 0.45, tile_rows=50, max_pivots=100
    )
    assert (replicas_df.agg(F.sum(F.length("ids") / 8)).first()[0] or 0) < len(
        points
    ) / 2


def test_high_dimensional_vectors_reduce_rows_per_tile(spark, monkeypatch):
    monkeypatch.setattr(range_join, "TILE_COMPONENTS", 20_000)
    points = np.random.default_rng(2).normal(size=(300, 500))
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "id long, vector array<double>"
    )
    tiles_df, _ = partition_by_pivots(
        vectors_df.selectExpr("*", "1L AS copies"), 0.45, tile_rows=1_000, max_pivots=2
    )
    component_counts = [
        size for (size,) in tiles_df.select(F.length("vectors") / 8).collect()
    ]
    assert sum(component_counts) == points.size
    assert max(component_counts) < 1.5 * range_join.TILE_COMPONENTS


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    vectors = dict(
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert index_by_id(
        near_duplicate_embeddings(spark, sample_dir)
    ) == brute_force.cosine_links(vectors)


def test_empty_input(spark):
    assert cosine_range_join(make_dataframe(spark, [], SCHEMA)).collect() == []
