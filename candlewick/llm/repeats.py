"""Exact substring deduplication with suffix arrays.

Merging every pair of shards in a corpus would take quadratic time, so the text is sharded by content:

1. Drop windows whose anchor occurs only once in the corpus, as they cannot repeat. The rest form candidate *passages*.
2. Split the passages into pieces, sort them by anchor and cut them into equal-size shards, ignoring anchor boundaries.
3. Find the duplicate windows in each shard using its suffix array and longest common prefix (LCP) array.
4. Only a shard's first and last anchors can occur in other shards; a very frequent anchor spans many. Emit their
   deduplicated windows in suffix order, and merge these sorted runs by binary search.

Hashes are used only for partitioning. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.anchors import MIN_WINDOW_LENGTH, anchor_length, split_by_anchor
from candlewick.llm.arrays import (
    to_byte_buffer,
    chunks,
    merge_spans,
    counts_to_offsets,
    counts_to_segment_ids,
    pack_binary,
    concat_ranges,
    run_start_mask,
    find_runs,
    slice_by_weight,
)
from candlewick.llm.corpus import stored, total_text_bytes, select_texts
from candlewick.llm.occurrences import Occurrences, map_reduce_occurrences
from candlewick.llm.suffix_arrays import (
    MAX_BYTES,
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SPAN_SCHEMA = "doc_id long, start long, stop long"
_CHUNK_BYTES = 1 << 20
_BYTES_PER_MERGE = 16 << 20


def remove_repeats(
    docs: DataFrame, length: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove from each document every substring of ``length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. They may overlap, never cross documents, and are
    matched against the original input. Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed UTF-8 byte
    ranges, each with ``start`` and ``stop``), ``kept`` (the remaining bytes) and ``text``, which is ``kept``
    decoded with U+FFFD in place of any partially removed character.

    Null text is treated as empty, and text is never truncated. Ids are handled as in ``deduplicate_by_key``, and
    empty input gives an empty result. ``shard_bytes`` controls memory per task (about 100 times its value) and
    does not affect the result.
    """
    if length < MIN_WINDOW_LENGTH or shard_bytes + 2 * length > MAX_BYTES:
        raise ValueError(
            f"length must be at least {MIN_WINDOW_LENGTH}, and shard_bytes + 2 * length at most {MAX_BYTES}"
        )
    texts = select_texts(docs)
    pieces = stored(_find_candidate_passages(texts, length)).mapInArrow(
        partial(_split_passages, length=length),
        "anchor long, doc_id long, start long, text binary",
    )
    sort_keys = ("anchor", "doc_id", "start")
    sorted_pieces = pieces.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chunks(batches, shard_bytes):
            yield from _scan_shard(shard, length).to_batches()

    scan_results = stored(
        sorted_pieces.mapInArrow(
            scan_shards, f"{_SPAN_SCHEMA}, shard long, rank long, window binary"
        )
    )
    local_repeats = scan_results.filter("window IS NULL").select(
        "doc_id", "start", "stop"
    )
    repeats = stored(
        _group_spans_by_document(
            local_repeats.union(
                _find_cross_shard_repeats(
                    scan_results.filter("window IS NOT NULL"), length
                )
            )
        )
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    deduplicated = texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove_spans, schema
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` into an array, whose size is bounded by the document's byte length."""
    return (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )


def _merge_chunk_spans(
    chunk: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the ``spans`` of each text in a chunk, and return the row index, start and stop of the merged spans."""
    spans = chunk["spans"].flatten()
    # Leave a gap after each text so that its last span cannot merge with the first span of the next.
    base_offsets = offsets + np.arange(len(offsets))
    shift = np.repeat(
        base_offsets[:-1], chunk["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = merge_spans(
        spans.field("start").to_numpy() + shift, spans.field("stop").to_numpy() + shift
    )
    rows = np.searchsorted(base_offsets, starts, side="right") - 1
    return rows, starts - base_offsets[rows], stops - base_offsets[rows]


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return pack_binary(
        pa.LargeListViewArray.from_arrays(starts, sizes, data).flatten().to_numpy(),
        counts_to_offsets(sizes),
    )


def _merge_document_spans(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Table:
    """Merge overlapping or adjacent spans per document. Unmerged, a repeated passage has a span every few words."""
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    shift = encoded_ids.indices.to_numpy().astype(np.int64) << 32
    starts, stops = merge_spans(starts + shift, stops + shift)
    rows = starts >> 32
    return pa.table(
        {
            "doc_id": encoded_ids.dictionary.take(rows),
            "start": starts % (1 << 32),
            "stop": stops % (1 << 32),
        }
    )


def _find_candidate_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``text`` of the passages covered by windows with a non-unique anchor."""

    def map_anchors(chunk: pa.RecordBatch) -> Occurrences:
        rows, starts, counts, keys = split_by_anchor(chunk["text"], length)
        occurrences = {
            "key": keys,
            "doc_id": chunk["doc_id"].to_numpy()[rows],
            "start": starts,
            "windows": counts,
        }
        order = np.argsort(keys)
        return {name: column[order] for name, column in occurrences.items()}

    def reduce_to_spans(
        occurrences: Occurrences,
        _: np.ndarray,
        counts: np.ndarray,
        is_hot_key: np.ndarray,
    ) -> pa.Table:
        is_repeated = np.repeat(is_hot_key | (counts > 1), counts)
        starts = occurrences["start"][is_repeated].astype(np.int64)
        return _merge_document_spans(
            occurrences["doc_id"][is_repeated],
            starts,
            starts + occurrences["windows"][is_repeated] + length - 1,
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            data, offsets = to_byte_buffer(chunk["text"])
            rows, starts, stops = _merge_chunk_spans(chunk, offsets)
            text = _extract_substrings(data, offsets[rows] + starts, stops - starts)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"].take(rows), "start": starts, "text": text}
            )

    fields = {
        "key": np.uint64,
        "doc_id": np.int64,
        "start": np.int32,
        "windows": np.min_scalar_type(length),
    }
    expected_anchors = (
        2 * total_text_bytes(texts) // (length - anchor_length(length) + 2)
    )
    candidate_spans = stored(
        _group_spans_by_document(
            map_reduce_occurrences(
                texts,
                map_anchors,
                fields,
                expected_anchors,
                reduce_to_spans,
                _SPAN_SCHEMA,
            )
        )
    )
    return texts.join(candidate_spans, "doc_id").mapInArrow(
        extract_passages, "doc_id long, start long, text binary"
    )


def _split_passages(
    passages: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(passages, _CHUNK_BYTES):
        data, offsets = to_byte_buffer(chunk["text"])
        pieces = split_by_anchor(chunk["text"], length)
        for batch_slice in slice_by_weight(pieces.counts + length, 4 * _CHUNK_BYTES):
            rows, starts, counts, keys = (column[batch_slice] for column in pieces)
            yield pa.record_batch(
                {
                    "anchor": keys.view(np.int64),
                    "doc_id": chunk["doc_id"].take(rows),
                    "start": chunk["start"].to_numpy()[rows] + starts,
                    "text": _extract_substrings(
                        data, offsets[rows] + starts, counts + length - 1
                    ),
                }
            )


def _scan_shard(shard: pa.RecordBatch, length: int) -> pa.Table:
    """Return the spans repeated within a shard, followed by the windows (with their bytes) that may occur in others."""
    shard_id = hash((shard["doc_id"][0].as_py(), shard["start"][0].as_py()))
    boundary_anchors = shard["anchor"].to_numpy()[[0, -1]]
    # Sort into corpus order, so that the first occurrence of a window has the lowest position.
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids = shard["doc_id"].to_numpy()
    piece_starts = shard["start"].to_numpy()
    encoded_texts = shard["text"].dictionary_encode()
    data, offsets = to_byte_buffer(encoded_texts.dictionary)
    text_ids = encoded_texts.indices.to_numpy()
    sizes = np.diff(offsets)
    first_rows = np.unique(text_ids, return_index=True)[1]
    duplicate_rows = np.flatnonzero(first_rows[text_ids] != np.arange(len(shard)))

    byte_text_ids = counts_to_segment_ids(sizes)
    first_windows, duplicate_windows = _find_duplicate_windows(
        data, concat_ranges(offsets[:-1], sizes - length + 1), length
    )
    run_starts, n_windows = find_runs(
        duplicate_windows - np.arange(len(duplicate_windows))
    )
    boundary_windows = first_windows[
        np.isin(shard["anchor"].to_numpy()[first_rows], boundary_anchors)[
            byte_text_ids[first_windows]
        ]
    ]

    def to_document_spans(
        positions: np.ndarray, n_bytes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = first_rows[byte_text_ids[positions]]
        starts = piece_starts[rows] + positions - offsets[byte_text_ids[positions]]
        return doc_ids[rows], starts, starts + n_bytes

    duplicate_spans = (
        doc_ids[duplicate_rows],
        piece_starts[duplicate_rows],
        piece_starts[duplicate_rows] + sizes[text_ids[duplicate_rows]],
    )
    repeats = _merge_document_spans(
        *np.hstack(
            [
                duplicate_spans,
                to_document_spans(
                    duplicate_windows[run_starts], n_windows + length - 1
                ),
            ]
        )
    )
    sorted_run = dict(
        zip(
            repeats.column_names,
            to_document_spans(boundary_windows, length),
            strict=True,
        )
    )
    sorted_run |= {
        "shard": np.full(len(boundary_windows), shard_id),
        "rank": np.arange(len(boundary_windows)),
    }
    sorted_run["window"] = pack_binary(
        sliding_window_view(data, length)[boundary_windows].ravel(),
        np.arange(len(boundary_windows) + 1) * length,
    )
    return pa.concat_tables([repeats, pa.table(sorted_run)], promote_options="default")


def _find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the windows at ``starts`` into first occurrences (in suffix order) and duplicates (in text order)."""
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        build_lcp_array(data, suffix_array, length) < length, dtype=np.int32
    )
    is_window = np.zeros(len(data), bool)
    is_window[starts] = True
    window_ranks = np.flatnonzero(is_window[suffix_array])
    first_windows = np.minimum.reduceat(
        suffix_array[window_ranks], find_runs(group_ids[window_ranks])[0]
    )
    is_window[first_windows] = False
    return first_windows, np.flatnonzero(is_window)


def _find_cross_shard_repeats(windows: DataFrame, length: int) -> DataFrame:
    """Return the spans of windows with an earlier occurrence in another shard. Windows are unique within a shard."""

    def merge_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by([("shard", "ascending"), ("rank", "ascending")])
        window_bytes = to_byte_buffer(partition["window"].combine_chunks())[0].reshape(
            -1, length
        )
        keys = window_bytes.view(f"S{length}").ravel()
        order = merge_sorted_runs(window_bytes, counts_to_offsets(keys[1:] < keys[:-1]))
        is_group_start = run_start_mask(keys[order])
        doc_ids = partition["doc_id"].to_numpy()[order]
        starts = partition["start"].to_numpy()[order]
        duplicates = np.lexsort((starts, doc_ids, np.cumsum(is_group_start)))[
            ~is_group_start
        ]
        return pa.table(
            {
                "doc_id": doc_ids[duplicates],
                "start": starts[duplicates],
                "stop": starts[duplicates] + length,
            }
        )

    n_partitions = windows.count() * length // _BYTES_PER_MERGE + 1
    partitioned = windows.withColumn(
        "part", F.pmod(F.xxhash64("window"), F.lit(n_partitions))
    )
    return partitioned.groupBy("part").applyInArrow(merge_partition, _SPAN_SCHEMA)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, _CHUNK_BYTES):
        data, offsets = to_byte_buffer(chunk["text"])
        rows, starts, stops = _merge_chunk_spans(chunk, offsets)
        boundaries = np.column_stack([starts, stops]) + offsets[rows, None]
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pack_binary(
                    kept_bytes,
                    offsets - counts_to_offsets(stops - starts)[span_offsets],
                ),
            }
        )
