"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each row is a *segment* covering a few megabytes of text, with its own terms
and posting lists. Posting lists therefore stay short even for words that appear in every document, and neither
building nor searching shuffles the corpus. The index is a regular table, meant to be written once and queried often.
Its rows are wide, so write it with small row groups, as ``corpus.stored`` does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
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
from candlewick.llm.corpus import stored, select_texts
from candlewick.llm.groups import with_group_offsets
from candlewick.llm.words import build_byte_classes, split_words
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Digits, lowercase letters and all non-ASCII bytes.
_WORD_BYTE_CLASSES = build_byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# ``positions`` holds the concatenated posting lists, as 32-bit word offsets within the segment.
_SEGMENT_SCHEMA = "doc_ids array<long>, n_words array<long>, terms array<binary>, frequencies array<int>, positions binary"
_MATCH_SCHEMA = "doc_id long, item_id string, start long, stop long"
_PASSAGE_SCHEMA = (
    "doc_id long, item_ids array<string>, spans array<struct<start: long, stop: long>>"
)
_SEGMENT_BYTES = _BLOCK_BYTES = 2 << 20
_CANDIDATE_BATCH_SIZE = 500_000
_NO_WORD = -1
# Bits reserved for the position in a packed key, including a trailing gap that no match can span.
_POSITION_BITS = 34


class _QueryBlock(NamedTuple):
    """The distinct ``windows`` of a block of items, encoded as rows of indices into ``terms``.

    Windows that occur in the same set of items form a group. Window ``i`` belongs to group ``groups[i]``, and
    ``item_ids`` has one list per group.
    """

    terms: pa.Array
    windows: np.ndarray
    groups: np.ndarray
    item_ids: pa.ListArray


class _Matches(NamedTuple):
    """Window matches, each with the group id of the matched window."""

    doc_ids: np.ndarray
    groups: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


# Converts matches to result rows, given the item ids of each group.
_MatchFormatter = Callable[[_Matches, pa.ListArray], Iterator[pa.RecordBatch]]
# Searches index segments and yields result rows.
_SearchPass = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def build_index(docs: DataFrame, segment_bytes: int = _SEGMENT_BYTES) -> DataFrame:
    """Index every word of ``docs``, returning one row per segment.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null texts have no words.
    A document is never split across segments, regardless of length. Ids are deduplicated as in ``deduplicate_by_key``.
    """
    return select_texts(docs).mapInArrow(
        partial(_build_segments, segment_bytes=segment_bytes), _SEGMENT_SCHEMA
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every document in the index."""
    return index.selectExpr("inline(arrays_zip(doc_ids, n_words)) AS (doc_id, n_words)")


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Find every match of a window of ``items``, returning ``doc_id``, ``item_id`` and word offsets ``start`` and ``stop``.

    A window is ``window`` consecutive words of an item's ``text``, or all its words if it is shorter but not empty.
    ``slop`` is the total number of extra words allowed between them, and only minimal spans are returned.
    Matches never cross document boundaries. ``item_id`` is cast to string, and may be null or duplicated.

    The items are broadcast in blocks of about ``block_bytes``, each of which requires one scan of the index.
    """
    return _scan_index(
        index,
        _build_search_passes(items, window, slop, block_bytes, _to_match_batches),
        _MATCH_SCHEMA,
    )


def find_matching_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return the ``search`` matches in compact form: ``doc_id``, ``item_ids`` and the ``spans`` matching all those items.

    Overlapping or adjacent matches are merged, and a passage shared by many items, such as a common instruction, is
    not repeated per item. A document can have multiple rows, whose items and spans may overlap.
    """
    return _scan_index(
        index,
        _build_search_passes(items, window, slop, block_bytes, _to_passage_batches),
        _PASSAGE_SCHEMA,
    )


def find_matching_documents(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return the ``doc_id`` of each document in ``docs`` that has at least one ``search`` match.

    The corpus is indexed once. If the items fit in one block, each segment is searched by the Python worker that
    built it. Otherwise the index is materialized and scanned once per block.
    """
    first_pass, *other_passes = _build_search_passes(
        items, window, slop, block_bytes, _to_id_batches
    )
    if other_passes:
        return _scan_index(
            stored(build_index(docs)), [first_pass, *other_passes], "doc_id long"
        ).distinct()
    return (
        select_texts(docs)
        .mapInArrow(
            lambda texts: first_pass(_build_segments(texts, _SEGMENT_BYTES)),
            "doc_id long",
        )
        .distinct()
    )


def _scan_index(
    index: DataFrame, passes: Iterable[_SearchPass], schema: str
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (index.mapInArrow(search_pass, schema) for search_pass in passes),
    )


def _build_search_passes(
    items: DataFrame, window: int, slop: int, block_bytes: int, report: _MatchFormatter
) -> Iterator[_SearchPass]:
    """Broadcast each block of ``items`` and yield a function that searches segments for it."""
    if window < 1 or slop < 0:
        raise ValueError("window must be positive, and slop must not be negative")
    items = (
        items.selectExpr("string(item_id) AS item_id", "string(text) AS text")
        .filter("text != ''")
        .distinct()
    )
    keyed_items = items.selectExpr(
        "*", "0 AS everything", "md5(to_json(struct(item_id, text))) AS digest"
    )
    item_offsets = with_group_offsets(
        stored(keyed_items), "everything", "digest", F.octet_length("text"), seed=0
    )
    blocks = stored(
        item_offsets.selectExpr("item_id", "text", f"offset DIV {block_bytes} AS block")
    )
    for block_id in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        # Broadcasts pickle classes by reference rather than by value, so send the block as a plain tuple.
        query_block = tuple(
            _block(blocks.filter(f"block = {block_id}").toArrow(), window)
        )
        broadcast_block = items.sparkSession.sparkContext.broadcast(query_block)
        yield partial(
            _search_segments, shared=broadcast_block, slop=slop, report=report
        )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term id of each word, and the word count of each text."""
    words = split_words(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)
    encoded = words.strings().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.counts


def _build_segments(
    texts: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    return map(_build_segment, chunks(texts, segment_bytes))


def _build_segment(chunk: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_ids, word_counts = _dictionary_encode_words(chunk["text"])
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype("<u4")
    frequencies = np.bincount(term_ids, minlength=len(terms)).astype(np.int32)
    list_values = {
        "doc_ids": chunk["doc_id"],
        "n_words": word_counts,
        "terms": terms,
        "frequencies": frequencies,
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_values.items()
    }
    return pa.record_batch(
        {**columns, "positions": pa.array([positions.tobytes()], pa.binary())}
    )


def _block(items: pa.Table, length: int) -> _QueryBlock:
    terms, term_ids, word_counts = _dictionary_encode_words(
        items["text"].combine_chunks()
    )
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - length + 1, 1), 0
    )
    item_indices = counts_to_segment_ids(window_counts)
    offsets = counts_to_offsets(word_counts)
    word_indices = concat_ranges(offsets[:-1], window_counts)[:, None] + np.arange(
        length
    )
    windows = np.where(
        word_indices < offsets[item_indices + 1, None],
        term_ids.take(word_indices, mode="clip"),
        _NO_WORD,
    )
    window_item_pairs = np.unique(
        np.column_stack([windows, item_indices]).astype(np.int32), axis=0
    )
    (starts, item_counts), window_items = (
        find_runs(*window_item_pairs[:, :-1].T),
        window_item_pairs[:, -1].copy(),
    )
    groups = (
        pack_binary(window_items, counts_to_offsets(item_counts))
        .dictionary_encode()
        .indices.to_numpy()
    )
    group_order = np.argsort(groups, kind="stable")
    first_windows = group_order[run_start_mask(groups[group_order])]
    item_ids = (
        items["item_id"]
        .combine_chunks()
        .take(
            window_items[
                concat_ranges(starts[first_windows], item_counts[first_windows])
            ]
        )
    )
    item_lists = pa.ListArray.from_arrays(
        counts_to_offsets(item_counts[first_windows]).astype(np.int32), item_ids
    )
    return _QueryBlock(
        terms,
        window_item_pairs[starts[group_order], :-1],
        groups[group_order],
        item_lists,
    )


class _Postings:
    """A segment's posting lists, indexed by the term ids of a query block."""

    def __init__(self, segment: pa.RecordBatch, terms: pa.Array):
        frequencies = segment["frequencies"].flatten().to_numpy()
        query_term_ids = (
            pc.index_in(segment["terms"].flatten(), terms)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        matched = np.flatnonzero(query_term_ids != _NO_WORD)
        self.counts, starts = np.zeros((2, len(terms)), np.int64)
        self.counts[query_term_ids[matched]], starts[query_term_ids[matched]] = (
            frequencies[matched],
            counts_to_offsets(frequencies)[matched],
        )
        positions = np.frombuffer(segment["positions"][0].as_buffer(), "<u4")[
            concat_ranges(starts, self.counts)
        ]
        self._starts = counts_to_offsets(self.counts)[:-1] + 1
        # Store all posting lists as one sorted array of packed (term, position) keys, with a sentinel at each end.
        self._keys = np.concatenate(
            [
                [-1 << 62],
                (counts_to_segment_ids(self.counts) << _POSITION_BITS) + positions,
                [1 << 62],
            ]
        )

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        return (
            self._keys[concat_ranges(self._starts[terms], self.counts[terms])]
            & (1 << _POSITION_BITS) - 1
        )

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value far past the segment end if none."""
        base_keys = terms << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys
        )

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or a large negative value if none."""
        base_keys = terms << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions) - 1]
            - base_keys
        )


def _search_segments(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    slop: int,
    report: _MatchFormatter,
) -> Iterator[pa.RecordBatch]:
    block = _QueryBlock(*shared.value)
    for segment in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        for matches in _find_matches(segment, block, slop):
            yield from report(matches, block.item_ids)


def _find_matches(
    segment: pa.RecordBatch, block: _QueryBlock, slop: int
) -> Iterator[_Matches]:
    postings = _Postings(segment, block.terms)
    doc_ids = segment["doc_ids"].flatten().to_numpy()
    doc_starts = counts_to_offsets(segment["n_words"].flatten().to_numpy())
    frequencies = np.append(postings.counts, np.iinfo(np.int32).max).astype(np.int32)[
        block.windows
    ]
    min_frequencies = frequencies.min(axis=1)
    candidates = np.flatnonzero(min_frequencies)
    for window_ids in (
        candidates[rows]
        for rows in slice_by_weight(min_frequencies[candidates], _CANDIDATE_BATCH_SIZE)
    ):
        matched, starts, stops = _intersect_postings(
            postings,
            block.windows[window_ids].astype(np.int64),
            frequencies[window_ids],
            slop,
        )
        doc_indices = np.searchsorted(doc_starts, starts, side="right") - 1
        doc_offsets, within_doc = (
            doc_starts[doc_indices],
            stops <= doc_starts[doc_indices + 1],
        )
        columns = (
            doc_ids[doc_indices],
            block.groups[window_ids[matched]],
            starts - doc_offsets,
            stops - doc_offsets,
        )
        yield _Matches(*(column[within_doc] for column in columns))


def _to_id_batches(matches: _Matches, _: pa.ListArray) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"doc_id": np.unique(matches.doc_ids)})


def _to_match_batches(
    matches: _Matches, item_ids: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    spans = pa.record_batch(
        {"doc_id": matches.doc_ids, "start": matches.starts, "stop": matches.stops}
    )
    for rows, item_lists in _iter_item_lists(matches.groups, item_ids):
        yield spans[rows].take(pc.list_parent_indices(item_lists)).add_column(
            1, "item_id", item_lists.flatten()
        )


def _to_passage_batches(
    matches: _Matches, item_ids: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    order = np.lexsort([matches.groups, matches.doc_ids])
    doc_ids, groups, starts, stops = (column[order] for column in matches)
    run_starts, counts = find_runs(doc_ids, groups)
    # Shift each output row's spans into a disjoint position range so that all rows can be merged in one call.
    base_keys = counts_to_segment_ids(counts) << _POSITION_BITS
    starts, stops = merge_spans(base_keys + starts, base_keys + stops)
    endpoints = [endpoint & (1 << _POSITION_BITS) - 1 for endpoint in (starts, stops)]
    offsets = counts_to_offsets(np.bincount(starts >> _POSITION_BITS)).astype(np.int32)
    spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(endpoints, ["start", "stop"])
    )
    for rows, item_lists in _iter_item_lists(groups[run_starts], item_ids):
        yield pa.record_batch(
            {
                "doc_id": doc_ids[run_starts[rows]],
                "item_ids": item_lists,
                "spans": spans[rows],
            }
        )


def _iter_item_lists(
    groups: np.ndarray, item_ids: pa.ListArray
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield slices of ``groups`` with their item id lists, limiting the number of ids per slice."""
    for rows in slice_by_weight(
        item_ids.value_lengths().to_numpy()[groups], _CANDIDATE_BATCH_SIZE
    ):
        yield rows, item_ids.take(groups[rows])


def _intersect_postings(
    postings: _Postings, words: np.ndarray, frequencies: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the window index, start and stop of each match.

    Candidate starts are the rarest term's positions minus its offset in the window. They are intersected with the
    other terms' offset-adjusted posting lists in ascending frequency order, so long lists are probed, not scanned.
    """
    frequency_order = np.argsort(frequencies, axis=1, kind="stable")
    lengths = (words != _NO_WORD).sum(axis=1)
    rarest_terms = words[np.arange(len(words)), frequency_order[:, 0]]
    window_ids = counts_to_segment_ids(postings.counts[rarest_terms])
    starts = postings.positions(rarest_terms) - frequency_order[window_ids, 0]
    for step in range(1, words.shape[1]):
        offsets = frequency_order[window_ids, np.minimum(step, lengths[window_ids] - 1)]
        within_slop = (
            postings.next_from(words[window_ids, offsets], starts + offsets - slop)
            <= starts + offsets + slop
        )
        window_ids = window_ids[within_slop]
        starts = starts[within_slop]
    if not slop:
        return window_ids, starts, starts + lengths[window_ids]
    return _find_minimal_spans(
        postings,
        words,
        window_ids,
        frequency_order[window_ids, 0],
        starts + frequency_order[window_ids, 0],
        slop,
    )


def _find_minimal_spans(
    postings: _Postings,
    words: np.ndarray,
    window_ids: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, ...]:
    """Expand spans outward from the rarest term, keeping those that fit within ``slop`` and contain no other span."""
    lengths = (words != _NO_WORD).sum(axis=1)[window_ids]
    first_positions = positions.copy()
    last_positions = positions.copy()
    for step in range(1, words.shape[1]):
        within_slop = last_positions - first_positions < lengths + slop
        extend_left = within_slop & (offsets >= step)
        extend_right = within_slop & (offsets + step < lengths)
        first_positions[extend_left] = postings.last_before(
            words[window_ids[extend_left], offsets[extend_left] - step],
            first_positions[extend_left],
        )
        next_positions = postings.next_from(
            words[window_ids[extend_right], offsets[extend_right] + step],
            last_positions[extend_right] + 1,
        )
        last_positions[extend_right] = next_positions.clip(max=1 << _POSITION_BITS)
    spans = np.column_stack([window_ids, first_positions, last_positions + 1])[
        last_positions - first_positions < lengths + slop
    ]
    # Both endpoints are monotonic in the rarest term's position, so only adjacent spans sharing an endpoint can nest.
    spans = spans[run_start_mask(spans[:, 0], spans[:, 1])]
    return tuple(spans[np.roll(run_start_mask(spans[:, 0], spans[:, 2]), -1)].T)
