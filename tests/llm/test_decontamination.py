import random

import pytest

from candlewick.llm import phrase_index
from candlewick.llm.decontamination import measure_contamination, drop_contaminated
from candlewick.llm.phrase_index import (
    build_index,
    find_matching_passages,
    find_matching_documents,
    search,
)
from candlewick.llm.queries import benchmark_contamination, read_table
from tests.llm import brute_force
from tests.llm.building import (
    index_by_id,
    documents,
    make_dataframe,
    assign_ids,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = random_text(1, 25).split()
ITEMS = [
    *(
        (10, " ".join(QUESTION)),
        (10, " ".join(QUESTION)),
        (9, " ".join(QUESTION[5:18])),
        (9, "Short, item!"),
    ),
    *(
        (None, "nameless item"),
        (2, "la " * 30),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "Ünique"),
        (7, random_text(2, 3_000)),
    ),
]
TEXTS = assign_ids(
    [
        f"{random_text(3, 20)} {' '.join(QUESTION)} {random_text(4, 20)}",
        "--".join(QUESTION[:10]).replace("k", "K"),
        " ".join(QUESTION[:9]),
        " ".join(QUESTION[9:15]),
        f"{random_text(5, 40_000)} {' '.join(QUESTION[6:17])} short_ITEM short item",
        *(
            "a nameless\nitem",
            "la " * 500,
            "la " * 9,
            "Ünique",
            "ünique",
            "short",
            "item",
            None,
            "",
            "...",
        ),
        " ".join(random_text(2, 3_000).split()[-12:]),
    ]
)


@pytest.mark.parametrize("segment_bytes", [1, 1 << 20])
def test_persisted_index_matches_brute_force(spark, tmp_path, segment_bytes):
    build_index(documents(spark, TEXTS), segment_bytes).write.parquet(
        str(tmp_path / "index")
    )
    result_df = measure_contamination(
        spark.read.parquet(str(tmp_path / "index")),
        make_dataframe(spark, ITEMS, ITEM_SCHEMA),
    )
    assert index_by_id(result_df.drop("item_ids")) == brute_force.contamination(
        TEXTS, ITEMS
    )


@pytest.mark.parametrize("slop", [0, 1, 4])
def test_proximity_search_returns_minimal_spans(spark, slop):
    rng = random.Random(slop)
    texts = assign_ids(
        [
            " ".join(rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(0, 40)))
            for _ in range(30)
        ]
    )
    items = [
        (item_id, " ".join(rng.choices("abcdef", k=rng.randint(1, 6))))
        for item_id in range(16)
    ]
    matches_df = search(
        build_index(documents(spark, texts), 300),
        make_dataframe(spark, items, ITEM_SCHEMA),
        4,
        slop,
        block_bytes=40,
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        (doc_id, str(item_id), *span)
        for doc_id, text in texts.items()
        for item_id, item in items
        for window in brute_force.windows(item, 4)
        for span in brute_force.minimal_spans(text.split(), window, slop)
    )


def test_instruction_shared_by_all_items_is_reported_once_per_document(spark):
    instruction = random_text(6, 30)
    items = [
        (item_id, f"{instruction} question{item_id} {random_text(100 + item_id, 12)}")
        for item_id in range(400)
    ]
    texts = assign_ids(
        [f"{instruction} gap " * 50, instruction, items[7][1], random_text(7, 30)]
    )
    index_df = build_index(documents(spark, texts))
    benchmark_df = make_dataframe(spark, items, ITEM_SCHEMA)
    rows = find_matching_passages(index_df, benchmark_df).collect()
    assert sorted((len(row.item_ids), row.spans) for row in rows) == [
        (1, [(21, 43)]),
        *[(400, [(0, 30)])] * 2,
        (400, [(start, start + 30) for start in range(0, 50 * 31, 31)]),
    ]
    hits = index_by_id(
        measure_contamination(index_df, benchmark_df).select(
            "doc_id", "n_hit", "n_items"
        )
    )
    assert [hits[doc_id] for doc_id in texts] == [
        (1_500, 400),
        (30, 400),
        (43, 400),
        (0, 0),
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_passages_cover_same_words_as_individual_matches(spark, slop):
    rng = random.Random(slop)
    texts = assign_ids(
        [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(20)]
    )
    items_df = make_dataframe(
        spark,
        [(i, " ".join(rng.choices("abc", k=rng.randint(2, 9)))) for i in range(20)],
        ITEM_SCHEMA,
    )
    search_args = (build_index(documents(spark, texts), 300), items_df, 4, slop, 100)
    assert {
        (row.doc_id, item_id, position)
        for row in find_matching_passages(*search_args).collect()
        for item_id in row.item_ids
        for span in row.spans
        for position in range(*span)
    } == {
        (doc_id, item_id, position)
        for doc_id, item_id, *span in search(*search_args).collect()
        for position in range(*span)
    }


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force.contamination(
        sample_texts, read_table(spark, sample_dir, "benchmark").collect()
    )
    assert index_by_id(benchmark_contamination(spark, sample_dir)) == expected


def test_drop_contaminated_keeps_clean_documents_and_preserves_columns(spark):
    docs_df = documents(spark, TEXTS)
    clean_df = drop_contaminated(docs_df, make_dataframe(spark, ITEMS, ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert set(index_by_id(clean_df)) == {
        doc_id
        for doc_id, row in brute_force.contamination(TEXTS, ITEMS).items()
        if not row[-1]
    }


def test_multiple_item_blocks_reuse_one_index_and_match_brute_force(spark, monkeypatch):
    build_calls = []
    monkeypatch.setattr(
        phrase_index,
        "build_index",
        lambda docs: build_calls.append(docs) or build_index(docs),
    )
    matches_df = find_matching_documents(
        documents(spark, TEXTS),
        make_dataframe(spark, ITEMS, ITEM_SCHEMA),
        block_bytes=6_000,
    )
    assert set(index_by_id(matches_df)) == {
        doc_id
        for doc_id, row in brute_force.contamination(TEXTS, ITEMS).items()
        if row[-1]
    }
    assert len(build_calls) == 1


def test_empty_tables(spark):
    no_hits_df = measure_contamination(
        build_index(documents(spark, TEXTS)), make_dataframe(spark, [], ITEM_SCHEMA)
    )
    assert index_by_id(no_hits_df.drop("item_ids")) == brute_force.contamination(
        TEXTS, []
    )
    assert (
        measure_contamination(
            build_index(make_dataframe(spark, [])),
            make_dataframe(spark, ITEMS, ITEM_SCHEMA),
        ).collect()
        == []
    )
