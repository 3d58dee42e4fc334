from collections import Counter

import pytest

import corpus_pipeline
from candlewick.llm.corpus import stored
from candlewick.llm.queries import quality_scores, read_table
from tests.llm import brute_force
from tests.llm.building import index_by_id, make_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_outputs(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            stored(stage(spark, results[-1] if results else docs_df, data_dir))
        )
    assert all(result.columns == docs_df.columns for result in results[:-1])
    return [result.collect() for result in results]


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    return collect_outputs(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir, stages):
    filtered, deduplicated, decontaminated, mixed = (
        {row.doc_id: row.text for row in rows} for rows in stages[:-1]
    )
    benchmark = read_table(spark, sample_dir, "benchmark").collect()
    assert set(filtered) == {
        doc_id
        for doc_id, row in index_by_id(quality_scores(spark, sample_dir)).items()
        if row[-1]
    }
    assert set(deduplicated) == {
        root for _, root, _ in brute_force.jaccard_clusters(filtered).values()
    }
    assert set(decontaminated) == {
        doc_id
        for doc_id, row in brute_force.contamination(deduplicated, benchmark).items()
        if not row[-1]
    }
    assert len(filtered) > len(deduplicated) > len(decontaminated) > len(mixed)
    assert mixed.items() <= decontaminated.items()
    assert max(Counter(row.doc_id for row in stages[3]).values()) == 3
    assert {doc_id for row in stages[4] for doc_id in row.doc_ids} == set(mixed)


def test_edge_case_rows(spark, sample_dir, stages):
    text = max((row.text for row in stages[2]), key=len)
    rows = [(1, text, None, None, None)] * 2 + [
        (2, text, "en", "a", 1),
        (3, None, "en", "a", 0),
        (4, "", None, "b", 0),
    ]
    _, deduplicated, _, mixed, index = collect_outputs(
        spark,
        make_dataframe(spark, [*rows, (None, text, "en", "a", 1)], SCHEMA),
        sample_dir,
    )
    assert (
        [row.doc_id for row in deduplicated if row.text]
        == [row.doc_id for row in mixed]
        == [1]
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {1}


def test_empty_input(spark, sample_dir):
    assert (
        collect_outputs(spark, make_dataframe(spark, [], SCHEMA), sample_dir)
        == [[]] * 5
    )
