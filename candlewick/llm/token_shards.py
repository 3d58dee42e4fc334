"""Write a tokenized corpus to binary shards in training order.

Documents are concatenated into one stream of token ids, which is split into fixed-length sequences. A keyed
permutation assigns each sequence a *slot*, its position in the training order. Each range of slots becomes one
binary shard with a fixed stride. A trainer reads the shards sequentially and can resume at any step with one seek.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    chunks,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    find_runs,
)
from candlewick.llm.corpus import stored
from candlewick.llm.feistel import permute
from candlewick.llm.tokenizing import Encoder, Vocabulary
from candlewick.session import temporary_setting
from candlewick.sources.folders import Folder
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MANIFEST_FILE = "manifest.json"
# Documents are hashed into buckets (the ``lane`` column) that are tokenized independently.
# One token count per bucket is collected and broadcast.
MAX_LANES, DOCS_PER_LANE = 1 << 20, 256
MAX_WRITERS = 50_000
_RUN_SCHEMA = "lane long, offset long, n_tokens long, doc_ids array<long>, doc_starts array<long>, tokens binary"
_PART_SCHEMA = (
    "slot long, sequence long, offset long, doc_ids array<long>, tokens binary"
)
_INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence long, n_tokens long, crc32 long, doc_ids array<long>"


class ShardLayout(NamedTuple):
    """Metadata needed to locate a slot. It is written as the manifest once every shard is complete."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may hold fewer than ``shard_sequences`` sequences."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_token_shards(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    sequence_length: int = 2_048,
    shard_sequences: int = 8_192,
    key: int = 0,
    passes: int = 3,
) -> DataFrame:
    """Tokenize ``docs_df``, write the shards to ``output_dir`` and return an index with one row per slot.

    ``output_dir`` must be new or empty, and accessible to all executors.

    The index has ``slot``, ``shard``, ``byte_offset``, ``sequence`` (the position in the stream), ``n_tokens``, the
    ``crc32`` of the stored bytes and the ``doc_ids`` in the sequence. Nothing is dropped or truncated: a long text
    spans sequences, and the last sequence is padded with end-of-text ids. A null or empty text becomes a single
    end-of-text id. Every row is written, even with a null id, and duplicate rows are spread apart in the stream.
    The output depends on the rows and ``key``, not on row order or partitioning. Empty input writes only a manifest.

    The shards are written in ``passes`` passes, so that only one pass's tokens are in shuffle files at a time.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError("sequence_length, shard_sequences and passes must be positive")
    spark = docs_df.sparkSession
    target = Folder(docs_df.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    fs, path = _resolve_filesystem(target.uri())
    fs.create_dir(path)
    with temporary_setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
        tokens_df = stored(_tokenize_into_buckets(docs_df, vocabulary, key))
    bucket_totals = (
        tokens_df.groupBy("lane")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("lane")
    )
    bucket_starts = counts_to_offsets(bucket_totals["n_tokens"].to_numpy())
    buckets_bc = spark.sparkContext.broadcast(
        (bucket_totals["lane"].to_numpy(), bucket_starts)
    )
    layout = ShardLayout(
        int(bucket_starts[-1]),
        sequence_length,
        shard_sequences,
        vocabulary.dtype,
        vocabulary.end_of_text,
        key,
    )

    index_dfs = []
    shards_per_pass = max(math.ceil(layout.n_shards / passes), 1)
    n_writers = min(shards_per_pass, MAX_WRITERS)
    for first_shard in range(0, max(layout.n_shards, 1), shards_per_pass):
        slots = range(
            first_shard * shard_sequences,
            (first_shard + shards_per_pass) * shard_sequences,
        )
        parts_df = tokens_df.mapInArrow(
            partial(
                _split_into_sequences, lanes=buckets_bc, layout=layout, slots=slots
            ),
            _PART_SCHEMA,
        )
        partition_id = F.expr(
            f"int((slot DIV {shard_sequences} - {first_shard}) * {n_writers} DIV {shards_per_pass})"
        )
        sorted_df = parts_df.repartitionById(
            n_writers, partition_id
        ).sortWithinPartitions("slot", "offset")
        index_dfs.append(
            stored(
                sorted_df.mapInArrow(
                    partial(_write_shards, uri=target.uri(), layout=layout),
                    _INDEX_SCHEMA,
                )
            )
        )
    with fs.open_output_stream(f"{path}/{MANIFEST_FILE}") as manifest:
        manifest.write(json.dumps(layout._asdict()).encode())
    return reduce(DataFrame.union, index_dfs)


def read_layout(shard_dir: str) -> ShardLayout:
    """Read the manifest in ``shard_dir``, a URI or an absolute path. An incomplete write leaves no manifest."""
    fs, path = _resolve_filesystem(shard_dir)
    with fs.open_input_stream(f"{path}/{MANIFEST_FILE}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(shard_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in training order, starting at ``first_slot``. Does not require a Spark session."""
    layout, (fs, path) = read_layout(shard_dir), _resolve_filesystem(shard_dir)
    for shard in range(first_slot // layout.shard_sequences, layout.n_shards):
        with fs.open_input_file(f"{path}/{shard_filename(shard)}") as file:
            file.seek(
                min(
                    max(first_slot - shard * layout.shard_sequences, 0) * layout.stride,
                    file.size(),
                )
            )
            while data := file.read(layout.stride):
                yield np.frombuffer(data, layout.dtype)


def shard_filename(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a:// scheme for S3, while Arrow expects s3://.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _tokenize_into_buckets(
    docs_df: DataFrame, vocabulary: Vocabulary, key: int
) -> DataFrame:
    """Tokenize into runs of whole documents, each with its token ``offset`` in its bucket (``lane``).

    A keyed hash of each row determines its bucket and its order within that bucket.
    """
    n_buckets = min(docs_df.count() // DOCS_PER_LANE + 1, MAX_LANES)
    normalized_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(coalesce(string(text), '')) AS text",
    )
    hashed_df = normalized_df.withColumn(
        "draw", F.xxhash64(F.lit(str(key)), "doc_id", "text")
    )
    bucketed_df = hashed_df.withColumn(
        "lane", F.pmod("draw", F.lit(n_buckets))
    ).repartition("lane")
    duplicate_rank = F.row_number().over(
        Window.partitionBy("lane", "draw").orderBy("doc_id", "text")
    )
    sorted_df = bucketed_df.withColumn("copy", duplicate_rank).sortWithinPartitions(
        "lane", "copy", "draw"
    )
    token_ids_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary.ids)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bucket, offset = None, None, 0
        for chunk in chunks(batches, 6 << 20):
            encoder = encoder or Encoder(Vocabulary(token_ids_bc.value))
            tokens, doc_offsets = encoder.encode(chunk["text"])
            for first_doc, n_docs in zip(
                *find_runs(bucket_ids := chunk["lane"].to_numpy()), strict=True
            ):
                bucket, offset = bucket_ids[first_doc], (
                    offset if bucket_ids[first_doc] == bucket else 0
                )
                start = doc_offsets[first_doc]
                stop = doc_offsets[first_doc + n_docs]
                yield pa.record_batch(
                    {
                        "lane": [bucket],
                        "offset": [offset],
                        "n_tokens": [stop - start],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, n_docs], chunk["doc_id"].slice(first_doc, n_docs)
                        ),
                        "doc_starts": [
                            doc_offsets[first_doc : first_doc + n_docs] - start
                        ],
                        "tokens": [tokens[start:stop].tobytes()],
                    }
                )
                offset += stop - start

    return sorted_df.select("lane", "doc_id", "text").mapInArrow(tokenize, _RUN_SCHEMA)


def _split_into_sequences(
    stream: Iterator[pa.RecordBatch],
    lanes: Broadcast,
    layout: ShardLayout,
    slots: range,
) -> Iterator[pa.RecordBatch]:
    """Split token runs at sequence boundaries and yield the parts whose slot is in ``slots``."""
    (bucket_ids, bucket_starts), seq_len = lanes.value, layout.sequence_length
    for run in (row for batch in stream for row in batch.to_struct_array()):
        tokens = np.frombuffer(run["tokens"].as_buffer(), layout.dtype)
        doc_starts = run["doc_starts"].values.to_numpy()
        run_start = (
            bucket_starts[np.searchsorted(bucket_ids, run["lane"].as_py())]
            + run["offset"].as_py()
        )
        sequences = np.arange(
            run_start // seq_len, (run_start + len(tokens) - 1) // seq_len + 1
        )
        boundaries = np.append(
            (sequences * seq_len - run_start).clip(min=0), len(tokens)
        )
        first_docs = np.searchsorted(doc_starts, boundaries[:-1], side="right") - 1
        n_docs = np.searchsorted(doc_starts, boundaries[1:]) - first_docs
        doc_ids = run["doc_ids"].values.take(concat_ranges(first_docs, n_docs))
        assigned_slots = permute(sequences, layout.n_sequences, layout.key)
        parts = {
            "slot": assigned_slots,
            "sequence": sequences,
            "offset": (run_start + boundaries[:-1]) % seq_len,
            "doc_ids": pa.ListArray.from_arrays(
                counts_to_offsets(n_docs).astype(np.int32), doc_ids
            ),
            "tokens": pack_binary(tokens, boundaries),
        }
        yield pa.record_batch(parts).filter(
            (assigned_slots >= slots.start) & (assigned_slots < slots.stop)
        )


def _write_shards(
    parts: Iterator[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Stream sorted sequence parts to shard files and yield their index rows.

    Each shard is written to a temporary file and renamed when complete, so task retries are safe.
    """
    rows = (
        row
        for batch in parts
        for start in range(0, len(batch), 256)
        for row in batch.slice(start, 256).to_pylist()
    )
    padding = np.full(layout.sequence_length, layout.end_of_text, layout.dtype)
    for shard, shard_parts in groupby(
        rows, lambda row: row["slot"] // layout.shard_sequences
    ):
        (fs, path), index_rows = _resolve_filesystem(uri), []
        temp_path = f"{path}/_{shard_filename(shard)}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for (slot, sequence), slot_parts in groupby(
                shard_parts, lambda row: (row["slot"], row["sequence"])
            ):
                slot_parts = list(slot_parts)
                data = b"".join(part["tokens"] for part in slot_parts)
                n_tokens = len(data) // padding.itemsize
                data += padding[n_tokens:].tobytes()
                location = {
                    "slot": slot,
                    "shard": shard,
                    "byte_offset": len(index_rows) * layout.stride,
                    "sequence": sequence,
                }
                doc_ids = [doc_id for part in slot_parts for doc_id in part["doc_ids"]]
                index_rows.append(
                    location
                    | {
                        "n_tokens": n_tokens,
                        "crc32": zlib.crc32(data),
                        "doc_ids": doc_ids,
                    }
                )
                file.write(data)
        fs.move(temp_path, f"{path}/{shard_filename(shard)}")
        column_types = dict.fromkeys(index_rows[0], pa.int64()) | {
            "doc_ids": pa.list_(pa.int64())
        }
        yield pa.RecordBatch.from_pylist(index_rows, pa.schema(column_types))
