import random

import pytest

from candlewick.llm import jaccard, occurrences
from candlewick.llm.components import connected_components
from candlewick.llm.jaccard import (
    MAX_BOUNDARY,
    choose_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from candlewick.llm.queries import near_duplicate_documents
from tests.llm import brute_force
from tests.llm.building import (
    index_by_id,
    documents,
    apply_random_edits,
    make_dataframe,
    assign_ids,
    random_text,
)

BASE = random_text(1, 150)
LONG = random_text(2, 30_000)
FOOTER = random_text(3, 60)
CHAIN_WORDS = random_text(4, 400).split()
TEXTS = assign_ids(
    [
        *[BASE] * 30,
        *(apply_random_edits(BASE, seed, 1 + seed % 5) for seed in range(60)),
        *(LONG, apply_random_edits(LONG, 0, 500), apply_random_edits(LONG, 1, 900)),
        *(f"{random_text(100 + seed, seed)} {FOOTER}" for seed in range(40)),
        *(" ".join(CHAIN_WORDS[start : start + 100]) for start in range(0, 300, 8)),
        *(
            apply_random_edits(
                random_text(200 + seed // 3, 12 + seed // 3 * 7), seed, seed % 3
            )
            for seed in range(60)
        ),
        # Threshold edge cases: pairs that share exactly 4 of 5 and 3 of 4 shingles.
        *("a b c d e f g h", "a b c d e f g h i", "p q r s t u v", "p q r s t u v w"),
        *(
            "Two\tWORDS",
            " two \r\n words\x0b",
            "two words more",
            "two\xa0words",
            "É",
            "é",
        ),
        *("x " * 5, "x " * 900, "x " * 4),
        *(None, None, "", "", " \n", "\x00", "\x00\x00", "y" * 100_000, "y" * 100_001),
    ]
)


@pytest.mark.parametrize(
    "options",
    [{}, {"boundary": 0, "cell_sets": 1}, {"boundary": MAX_BOUNDARY, "cell_sets": 2}],
)
def test_join_is_independent_of_boundary_and_cell_size(spark, options):
    assert index_by_id(
        jaccard_join(documents(spark, TEXTS), **options)
    ) == brute_force.jaccard_clusters(TEXTS)


def test_low_threshold_matches_sets_with_one_common_shingle(spark):
    rng = random.Random(0)
    texts = assign_ids(
        [
            " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 5)))
            for _ in range(70)
        ]
    )
    result_df = jaccard_join(
        documents(spark, texts), threshold=0.5, length=1, cell_sets=1
    )
    assert index_by_id(result_df) == brute_force.jaccard_clusters(
        texts, percent=50, length=1
    )


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    assert index_by_id(
        near_duplicate_documents(spark, sample_dir)
    ) == brute_force.jaccard_clusters(sample_texts)


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    docs_df = documents(
        spark, {5: BASE, 3: apply_random_edits(BASE, 0, 1), 9: FOOTER, 7: None, 8: None}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(index_by_id(deduplicated_df)) == {3, 7, 8, 9}


def test_empty_input(spark):
    assert jaccard_join(make_dataframe(spark, [])).collect() == []


def test_choose_boundary_minimises_total_cost():
    assert (
        choose_boundary([(2, 10, 500), (3, 60, 50), (9, 100, 400), (40, 9_000, 700)])
        == 9
    )
    assert choose_boundary([(30, 435, 60)]) == choose_boundary([]) == 0


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(10, 110), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(200, 260)),
        (7, 7),
    ]
    actual = index_by_id(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert actual == {
        **dict.fromkeys(range(11, 110), (10,)),
        **dict.fromkeys([*range(201, 260), 500], (200,)),
    }


def test_skipping_link_counts_gives_same_components_with_fewer_tiles(
    spark, monkeypatch
):
    texts = TEXTS | {
        doc_id: apply_random_edits(BASE, doc_id, 1) for doc_id in range(1, 200)
    }
    tile_counts = []
    original_checked = jaccard._checked
    monkeypatch.setattr(
        jaccard,
        "_checked",
        lambda tiles, *args: tile_counts.append(tiles.count())
        or original_checked(tiles, *args),
    )
    result_df = jaccard_join(documents(spark, texts), count_links=False, cell_sets=4)
    assert index_by_id(result_df) == {
        doc_id: row[:2] for doc_id, row in brute_force.jaccard_clusters(texts).items()
    }
    # The 260 near-duplicates fill 65 cells, so an exhaustive comparison would check over 2,000 tiles.
    assert sum(tile_counts) < 1_000


def test_multi_pass_partitioning_of_postings_matches_brute_force(spark, monkeypatch):
    for name, value in {
        "CHUNK_BYTES": 3_000,
        "PER_BUCKET": 4_000,
        "FAN_OUT": 4,
    }.items():
        monkeypatch.setattr(occurrences, name, value)
    assert index_by_id(
        jaccard_join(documents(spark, TEXTS))
    ) == brute_force.jaccard_clusters(TEXTS)
