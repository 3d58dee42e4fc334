"""Represent documents as compressed sets of word shingles for similarity comparison.

A shingle that occurs in only one document affects only that document's set size, so it is counted and then dropped.
Shingles that occur in exactly the same documents are interchangeable, so they are merged into one *token* whose
weight is the number of merged shingles. The weights of the tokens shared by two documents then sum to the size of
their intersection, and two near-duplicates of any length need only a few tokens.

Shingles and tokens are identified by 64-bit hashes. A collision matters only within the two documents being
compared, so its probability does not grow with the corpus.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    argsort_hashes,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix64,
)
from candlewick.llm.corpus import stored, total_text_bytes
from candlewick.llm.occurrences import Occurrences, map_reduce_occurrences
from candlewick.llm.words import build_byte_classes, ngram_hashes, split_words
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_NON_SPACE_BYTE_CLASSES = build_byte_classes(rb"[^\x20\x09-\x0D]")
_BYTES_PER_WORD = 6
# Sentinel values of ``holders``: a row that only stores the set size, and a shingle too frequent to count.
_SIZE_ROW, _MANY = 0, np.iinfo(np.int64).max


def compute_shared_tokens(texts_df: DataFrame, length: int) -> DataFrame:
    """Return the ``id``, shingle set ``size`` and shared ``tokens`` of every document with at least one word.

    ``tokens`` is an array of ``holders`` (document frequency), ``token`` and ``weight`` structs. It is sorted in
    the same global order for all documents, rarest first.
    """
    partial_weights_df = map_reduce_occurrences(
        texts_df,
        partial(_emit_shingles, length=length),
        {"key": np.uint64, "doc_id": np.int64, "size": np.int32},
        total_text_bytes(texts_df) // _BYTES_PER_WORD,
        _shingles_to_tokens,
        "id long, holders long, token long, weight int",
    )
    # With more buckets, fewer shingles of a token land in the same one, so this approaches one row per shared
    # shingle. Materialize it to release the shingle shuffle files before the next shuffle starts.
    partial_weights_df = stored(partial_weights_df, compression="zstd")
    weights_df = (
        partial_weights_df.repartition("id")
        .groupBy("id", "holders", "token")
        .agg(F.expr("int(sum(weight)) AS weight"))
    )
    return weights_df.groupBy("id").agg(
        F.expr(f"sum(weight) FILTER (WHERE holders = {_SIZE_ROW}) AS size"),
        F.expr(
            f"sort_array(collect_list(if(holders = {_SIZE_ROW}, NULL, struct(holders, token, weight)))) AS tokens"
        ),
    )


def _emit_shingles(chunk: pa.RecordBatch, length: int) -> Occurrences:
    """Return each document's distinct shingles. ``size`` is the shingle count on one row per document, else 0."""
    words = split_words(pc.ascii_lower(chunk["text"]), _NON_SPACE_BYTE_CLASSES)
    # Pad short texts with a sentinel word so that they produce exactly one shingle.
    pad_counts = np.where(words.counts > 0, length - words.counts, 0).clip(min=0)
    hashes = np.insert(
        words.hashes(), np.repeat(counts_to_offsets(words.counts)[1:], pad_counts), 0
    )
    doc_indices, keys = ngram_hashes(hashes, words.counts + pad_counts, length)
    order = argsort_hashes(keys)
    doc_indices = doc_indices[order]
    keys = keys[order]
    is_distinct = run_start_mask(keys, doc_indices)
    doc_indices = doc_indices[is_distinct]
    keys = keys[is_distinct]

    set_sizes = np.bincount(doc_indices, minlength=len(chunk))
    last_indices = np.zeros(len(chunk), np.int64)
    np.maximum.at(last_indices, doc_indices, np.arange(len(doc_indices)))
    sizes = np.zeros(len(keys), np.int32)
    sizes[last_indices[set_sizes > 0]] = set_sizes[set_sizes > 0]
    return {
        "key": keys,
        "doc_id": chunk["doc_id"].to_numpy()[doc_indices],
        "size": sizes,
    }


def _shingles_to_tokens(
    found: Occurrences, starts: np.ndarray, counts: np.ndarray, crowded: np.ndarray
) -> pa.Table:
    """Merge shared shingles into weighted tokens, keyed by a hash of the documents that contain them.

    Each high-frequency (``crowded``) shingle becomes a separate token. The rows of a token are kept adjacent so
    that the token column compresses well.
    """
    is_shared = crowded | (counts > 1)
    starts = starts[is_shared]
    counts = counts[is_shared]
    crowded = crowded[is_shared]
    doc_ids = found["doc_id"][concat_ranges(starts, counts)]
    id_hashes = mix64(doc_ids.view(np.uint64))
    doc_set_hashes = mix64(np.add.reduceat(id_hashes, counts_to_offsets(counts)[:-1]))
    tokens = np.repeat(np.where(crowded, found["key"][starts], doc_set_hashes), counts)
    doc_freqs = np.repeat(np.where(crowded, _MANY, counts), counts)
    order = argsort_hashes(tokens ^ id_hashes)
    run_starts, run_lengths = find_runs(doc_ids[order], tokens[order])
    weights = np.zeros(len(doc_ids), np.int32)
    weights[order[run_starts]] = run_lengths
    token_indices = np.flatnonzero(weights)
    size_indices = np.flatnonzero(found["size"])
    return pa.table(
        {
            "id": np.concatenate(
                [doc_ids[token_indices], found["doc_id"][size_indices]]
            ),
            "holders": np.concatenate(
                [doc_freqs[token_indices], np.full(len(size_indices), _SIZE_ROW)]
            ),
            "token": np.concatenate(
                [
                    tokens[token_indices].view(np.int64),
                    np.zeros(len(size_indices), np.int64),
                ]
            ),
            "weight": np.concatenate(
                [weights[token_indices], found["size"][size_indices]]
            ),
        }
    )
