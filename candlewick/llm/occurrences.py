"""Group occurrences by 64-bit fingerprint, for corpora with roughly one fingerprint per word.

One Spark row per occurrence would be several times the size of the text. Occurrences are instead shuffled in packed
binary columns, with one row per document chunk and fingerprint bucket. To keep those rows large, a chunk is split into
at most ``FAN_OUT`` buckets. If more are needed, occurrences are shuffled into coarse buckets and then repartitioned.

A fingerprint that is frequent within one sender (a chunk, or part of a coarse bucket) is a *hot key*. That sender's
occurrences of it stay together, and its bucket only receives a marker in the ``crowded`` column. This limits skew:
however common a fingerprint is, its bucket receives at most ``HOT_KEY_THRESHOLD`` entries from each of a bounded
number of senders, while every occurrence is still processed exactly once and flagged as hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    chunks,
    argsort_hashes,
    pack_binary,
    find_runs,
    unpack_binary,
)
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

HOT_KEY_THRESHOLD = 8
CHUNK_BYTES = 4 << 20
PER_BUCKET = 1_000_000
FAN_OUT = 16_384

# Equal-length arrays by field name. The "key" array holds the fingerprints in ascending order.
Occurrences = dict[str, np.ndarray]
# Takes the occurrences and, for each run of equal keys, its start, length and hot-key flag.
BucketReducer = Callable[[Occurrences, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def map_reduce_occurrences(
    texts: DataFrame,
    mapper: Callable[[pa.RecordBatch], Occurrences],
    fields: Mapping[str, type],
    expected: int,
    reducer: BucketReducer,
    schema: str,
) -> DataFrame:
    """Apply ``mapper`` to chunks of ``texts``, then ``reducer`` to each bucket of the resulting occurrences.

    ``expected`` is the estimated number of occurrences and determines the bucket count. The texts are sorted within
    partitions so that a retried task produces the same chunks.
    """
    bucket_counts = [expected // PER_BUCKET + 1]
    while bucket_counts[0] > FAN_OUT:
        bucket_counts.insert(0, -(-bucket_counts[0] // FAN_OUT))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CHUNK_BYTES):
            occurrences = mapper(chunk)
            occurrences = {
                name: occurrences[name].astype(dtype, copy=False)
                for name, dtype in fields.items()
            }
            yield from _partition_occurrences(
                occurrences,
                np.zeros(0, np.uint64),
                bucket_counts[0],
                chunk["doc_id"][0].as_py(),
            ).to_batches()

    def reduce_bucket(blocks: pa.Table) -> pa.Table:
        occurrences, hot_keys = _unpack_blocks(blocks, fields)
        return reducer(occurrences, *_group_by_key(occurrences["key"], hot_keys))

    columns = [
        "sender long",
        "bucket long",
        "crowded binary",
        *(f"{name} binary" for name in fields),
    ]
    blocks = texts.sortWithinPartitions("doc_id").mapInArrow(
        map_partition, ", ".join(columns)
    )
    for n_coarse, n_fine in pairwise(bucket_counts):
        blocks = _rebucket(blocks, fields, -(-n_fine // n_coarse), n_fine)
    return blocks.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def _rebucket(
    blocks: DataFrame, fields: Mapping[str, type], n_parts: int, n_buckets: int
) -> DataFrame:
    """Split each coarse bucket into ``n_parts`` normal-sized parts and repartition them into ``n_buckets`` finer buckets."""

    def repartition_group(group_key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        bucket, part_id = (value.as_py() for value in group_key)
        if bucket < 0:
            return part.drop_columns("part")
        return _partition_occurrences(
            *_unpack_blocks(part, fields), n_buckets, hash((n_buckets, bucket, part_id))
        )

    salted_blocks = blocks.withColumn(
        "part", F.pmod(F.xxhash64("sender"), F.lit(n_parts))
    )
    return salted_blocks.groupBy("bucket", "part").applyInArrow(
        repartition_group, blocks.schema
    )


def _unpack_blocks(
    blocks: pa.Table, fields: Mapping[str, type]
) -> tuple[Occurrences, np.ndarray]:
    """Return the occurrences in ``blocks``, sorted by key, and the keys that the blocks flag as hot."""
    order = argsort_hashes(unpack_binary(blocks["key"], np.uint64))
    occurrences = {
        name: unpack_binary(blocks[name], dtype)[order]
        for name, dtype in fields.items()
    }
    return occurrences, unpack_binary(blocks["crowded"], np.uint64)


def _group_by_key(
    keys: np.ndarray, hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal ``keys``, and whether its key is in ``hot_keys``."""
    starts, counts = find_runs(keys)
    is_hot = np.zeros(len(starts), bool)
    distinct_keys = keys[starts]
    if len(distinct_keys):
        indices = np.searchsorted(distinct_keys, hot_keys).clip(
            max=len(distinct_keys) - 1
        )
        is_hot[indices[distinct_keys[indices] == hot_keys]] = True
    return starts, counts, is_hot


def _partition_occurrences(
    occurrences: Occurrences, known_hot_keys: np.ndarray, n_buckets: int, sender: int
) -> pa.Table:
    """Partition occurrences into one block per bucket, routing hot keys to a negative bucket specific to the sender."""
    starts, counts, is_known_hot = _group_by_key(occurrences["key"], known_hot_keys)
    is_hot = np.repeat(is_known_hot | (counts > HOT_KEY_THRESHOLD), counts)
    hot_keys = np.union1d(
        known_hot_keys, occurrences["key"][starts[counts > HOT_KEY_THRESHOLD]]
    )
    regular, hot = (
        {name: column[mask] for name, column in occurrences.items()}
        for mask in (~is_hot, is_hot)
    )
    hot_block = _pack_blocks(hot, np.unique(hot["key"]), -1 - sender % (1 << 62), 1)
    blocks = pa.concat_tables(
        [_pack_blocks(regular, hot_keys, 0, n_buckets), hot_block]
    )
    return blocks.add_column(0, "sender", pa.array(np.full(len(blocks), sender)))


def _pack_blocks(
    occurrences: Occurrences, crowded: np.ndarray, first_bucket: int, n_buckets: int
) -> pa.Table:
    """Pack occurrences and hot keys into one row per non-empty bucket. Buckets are key ranges, so each is contiguous."""
    occurrence_buckets, hot_key_buckets = (
        (keys >> 32) * np.uint64(n_buckets) >> 32
        for keys in (occurrences["key"], crowded)
    )
    used_buckets = np.union1d(
        occurrence_buckets[find_runs(occurrence_buckets)[0]], hot_key_buckets
    )

    def pack_by_bucket(values: np.ndarray, buckets: np.ndarray) -> pa.Array:
        return pack_binary(
            values, np.append(np.searchsorted(buckets, used_buckets), len(values))
        )

    columns = {
        name: pack_by_bucket(values, occurrence_buckets)
        for name, values in occurrences.items()
    }
    return pa.table(
        {
            "bucket": used_buckets.astype(np.int64) + first_bucket,
            "crowded": pack_by_bucket(crowded, hot_key_buckets),
            **columns,
        }
    )
