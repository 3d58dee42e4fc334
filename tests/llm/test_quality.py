"""Tests for the quality classifier. Low-quality examples are generated by corrupting synthetic text."""

import zlib

import numpy as np
import pytest

from candlewick.llm.linear_svm import (
    dual_coordinate_descent,
    log_count_ratios,
    platt_scale,
)
from candlewick.llm.quality import filter_by_quality, quality_score, train_quality_model
from candlewick.llm.queries import quality_scores, read_table
from tests.llm.building import index_by_id, make_dataframe, random_text

LABEL_SCHEMA = "doc_id long, quality int"


def make_doc_text(doc_id):
    text = random_text(doc_id, 8 + doc_id % 70)
    return (
        text
        if doc_id % 4
        else (
            text.replace(" ", " | ") if doc_id % 8 else text.upper().replace(" ", "!! ")
        )
    )


def test_log_count_ratios_match_hand_computed_values():
    examples = [np.array(features) for features in ([0, 1], [0], [1, 2], [1])]
    ratios = log_count_ratios(
        examples, np.array([1, 1, 0, 0]), n_features=4, min_count=2
    )
    assert ratios == pytest.approx(
        [np.log((3 / 5) / (1 / 4)), np.log((2 / 5) / (3 / 4)), 0, 0]
    )


def test_coordinate_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((60, 6)) < 0.5
    scales = rng.normal(size=6)
    labels = rng.integers(0, 2, 60)
    design_matrix = np.column_stack(
        [
            feature_mask
            * scales
            / np.sqrt(feature_mask.sum(axis=1).clip(min=1))[:, None],
            np.ones(60),
        ]
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + (1 - (2 * labels - 1) * (design_matrix @ weights)).clip(min=0).sum()
        )

    fitted = np.append(
        *dual_coordinate_descent(
            [*map(np.flatnonzero, feature_mask)], labels, scales, 1.0, 1e-7, 20_000
        )
    )
    assert all(
        objective(fitted + step) > objective(fitted) - 1e-4
        for step in 0.01 * rng.normal(size=(500, 7))
    )


def test_platt_scaling_recovers_logistic_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * margins))).astype(int)
    assert platt_scale(margins, labels) == pytest.approx((3, -1), abs=0.15)


def test_filter_drops_unlabelled_low_quality_text_and_keeps_clean_text(spark):
    long_text = random_text(1, 50_000)
    edge_cases = [
        (1, make_doc_text(1)),
        (None, random_text(0, 50)),
        (1_001, long_text),
        (1_004, long_text.replace(" ", " | ")),
    ]
    rows = [*((doc_id, make_doc_text(doc_id)) for doc_id in range(400)), *edge_cases]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)),
        (1, 1),
        (301, None),
        (None, 0),
        (9_999, 0),
    ]
    docs_df = make_dataframe(spark, rows).checkpoint()
    model = train_quality_model(
        docs_df,
        make_dataframe(spark, labels, LABEL_SCHEMA),
        max_rows=250,
        max_bytes=50_000,
    )
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert [tuple(row[:2]) for row in filtered_df.collect()] == [
        row for row in rows if row[0] is None or row[0] % 4
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_dataframe(spark, [(1, "some words"), (2, None), (3, "")])
    model = train_quality_model(docs_df, make_dataframe(spark, labels, LABEL_SCHEMA))
    scores = docs_df.select(quality_score(spark, model, docs_df.text)).collect()
    assert [row[0] for row in scores] == pytest.approx([score] * 3)
    assert filter_by_quality(make_dataframe(spark, []), model, 0.3).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    results = index_by_id(quality_scores(spark, sample_dir))
    labels = read_table(spark, sample_dir, "labels").collect()
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, (is_held_out, _, _) in results.items()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in results.values()
    )
    assert (
        np.mean(
            [
                results[row.doc_id][2] == row.quality
                for row in labels
                if results[row.doc_id][0]
            ]
        )
        >= 0.9
    )

    flipped_labels = [
        (row.doc_id, row.quality ^ results[row.doc_id][0]) for row in labels
    ]
    spark.createDataFrame(flipped_labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert index_by_id(quality_scores(spark, str(tmp_path))) == results
