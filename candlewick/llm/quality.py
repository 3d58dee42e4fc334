"""A document quality classifier using a naive Bayes SVM (NBSVM) on word n-grams.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Binary hashed n-gram features are scaled by their class
log-count ratios and used to fit a linear hinge-loss model. Scores depend only on the text.

Tokenization preserves case and treats runs of punctuation as words. Features are word unigrams and bigrams plus
n-grams of *word shapes*: the classes of a word's first and last characters, and whether it repeats the previous word.
Shape features detect all-caps text, symbols and repeated words even when the words are absent from the training data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    chunks,
    counts_to_offsets,
    counts_to_segment_ids,
    run_start_mask,
    mix64,
    slice_by_bytes,
)
from candlewick.llm.corpus import deduplicate_by_key, stored
from candlewick.llm.linear_svm import (
    dual_coordinate_descent,
    log_count_ratios,
    platt_scale,
)
from candlewick.llm.words import build_byte_classes, ngram_hashes, split_words
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

FEATURE_BITS = 20
_TOKEN_BYTE_CLASSES = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")
_CHARACTER_CLASSES = np.frombuffer(
    build_byte_classes(rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]"), np.uint8
)
_CHUNK_BYTES = 1 << 20
_NUM_FOLDS = 3


class QualityModel(NamedTuple):
    """A linear model where the log-odds of label 1 are ``bias + sum(weights[features]) / sqrt(len(features))``."""

    weights: np.ndarray
    bias: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    min_count: int = 3,
    max_rows: int = 10_000,
    max_bytes: int = 64 << 20,
) -> QualityModel:
    """Train on the full texts of ``docs`` to predict the 0/1 column ``label_col`` of ``labels``, joined on ``doc_id``.

    The model is fitted on a sample, selected by id hash, of at most ``max_rows`` labelled documents and
    ``max_bytes`` of text. Probabilities are calibrated by Platt scaling on cross-validated margins. N-grams in fewer
    than ``min_count`` sampled documents are ignored, as are null labels and labels with no matching document. Ids are
    deduplicated with ``deduplicate_by_key``. If either class is missing, every text scores the smoothed rate of label 1.
    """
    examples, targets = _sample_training_data(
        docs, labels, label_col, max_rows, max_bytes
    )

    def fit(rows: np.ndarray) -> QualityModel:
        train_examples = [examples[row] for row in rows]
        if len(set(targets[rows])) < 2:
            return QualityModel(np.zeros(1 << FEATURE_BITS), 0.0)
        ratios = log_count_ratios(
            train_examples, targets[rows], 1 << FEATURE_BITS, min_count
        )
        weights, bias = dual_coordinate_descent(
            train_examples, targets[rows], ratios, cost
        )
        return QualityModel(weights * ratios, bias)

    rows_by_class = np.argsort(targets, kind="stable")
    margins = np.zeros(len(targets))
    for fold in range(_NUM_FOLDS):
        weights, bias = fit(
            np.setdiff1d(rows_by_class, rows_by_class[fold::_NUM_FOLDS])
        )
        for row in rows_by_class[fold::_NUM_FOLDS]:
            margins[row] = (
                bias + weights[examples[row]].sum() / max(len(examples[row]), 1) ** 0.5
            )
    slope, intercept = platt_scale(margins, targets)
    weights, bias = fit(rows_by_class)
    return QualityModel((slope * weights).astype(np.float32), slope * bias + intercept)


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Return the probability of label 1 for the full ``text``. Null is treated as empty and scored by the bias alone."""
    broadcast_weights = spark.sparkContext.broadcast(model.weights)
    bias = model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        log_odds = np.empty(len(texts))
        for batch_slice in slice_by_bytes(texts, _CHUNK_BYTES):
            (rows, features), n_rows = (
                _extract_features(texts[batch_slice]),
                batch_slice.stop - batch_slice.start,
            )
            weight_sums = np.bincount(rows, broadcast_weights.value[features], n_rows)
            log_odds[batch_slice] = bias + weight_sums / np.sqrt(
                np.bincount(rows, minlength=n_rows).clip(min=1)
            )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return score(text.cast("string"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``. Rows are scored independently, without deduplicating ids."""
    return docs.filter(
        quality_score(docs.sparkSession, model, docs["text"]) >= threshold
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of each text's distinct hashed n-grams, sorted by row and then feature."""
    words = split_words(texts, _TOKEN_BYTE_CLASSES)
    hashes = words.hashes()
    first_class = _CHARACTER_CLASSES[words.data[words.starts]]
    last_class = _CHARACTER_CLASSES[words.data[words.stops - 1]]
    shapes = mix64(
        np.where(
            run_start_mask(hashes, counts_to_segment_ids(words.counts)),
            1 + first_class + 4 * last_class,
            0,
        ).astype(np.uint64)
    )
    ngram_specs = ((hashes, 1), (hashes, 2), (shapes, 1), (shapes, 3), (shapes, 6))
    rows, ngrams = map(
        np.concatenate,
        zip(
            *(ngram_hashes(tokens, words.counts, n) for tokens, n in ngram_specs),
            strict=True,
        ),
    )
    pairs = np.sort(
        rows << FEATURE_BITS | (mix64(ngrams) >> 64 - FEATURE_BITS).view(np.int64)
    )
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> FEATURE_BITS, pairs & (1 << FEATURE_BITS) - 1


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> tuple[Sequence[np.ndarray], np.ndarray]:
    """Return the features and labels of the training sample. Ids are sampled first to avoid shuffling the texts."""
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text")
    sample = deduplicate_by_key(
        stored(texts.join(F.broadcast(sampled_labels), "doc_id"))
    ).filter(F.octet_length("text") <= max_bytes)
    sizes = (
        sample.selectExpr("draw", "octet_length(text) AS size")
        .toArrow()
        .sort_by("draw")
    )
    hashes_in_budget = sizes["draw"].to_numpy()[
        counts_to_offsets(sizes["size"].to_numpy())[1:] <= max_bytes
    ]
    if not len(hashes_in_budget):
        return [], np.zeros(0, np.int32)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            rows, features = _extract_features(chunk["text"])
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
            feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            yield chunk.select(["draw", "label"]).append_column(
                "features", feature_lists
            )

    train_docs = sample.filter(F.col("draw") <= int(hashes_in_budget[-1]))
    table = train_docs.mapInArrow(
        featurize, "draw long, label int, features array<int>"
    ).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    return [table["features"][row].values.to_numpy() for row in order], table[
        "label"
    ].to_numpy()[order]
