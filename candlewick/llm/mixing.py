"""Mix the sources of a corpus to target weights, using Sainte-Lague apportionment of fixed-size blocks.

Each source's documents are shuffled with a seed, repeated up to the epoch limit, and split into blocks with equal
word counts. The highest-quotient method determines each source's total block count and then its quota in every shard,
so that any prefix of the shards also has the target mix. A keyed permutation selects the blocks for each quota.

Each source contributes a prefix of its shuffled blocks. As a result, no document is repeated until all other documents
from its source have been used, and at most one document per source is partially included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from candlewick.llm.arrays import counts_to_segment_ids, concat_ranges, slice_by_weight
from candlewick.llm.corpus import deduplicate_by_key, stored
from candlewick.llm.feistel import permute
from candlewick.llm.groups import with_group_offsets
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# One row per source is collected to the driver and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000
# For small corpora, the block size shrinks until each apportioned source has this many, keeping rounding error near 0.1%.
MIN_BLOCKS = 500

# A mapping of source to weight (missing sources get 0), or a function from the sorted sources to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


class MixPlan(NamedTuple):
    """A sampling plan for a mixed corpus, with sizes measured in words.

    ``documents`` has ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` and ``source``.
    ``quotas`` has the number of ``blocks`` per ``source`` and ``shard``. ``pieces`` lists their contents: ``n_words``
    words starting at ``first_word`` of ``doc_id``, with the ``epoch``, ``block``, ``source`` and ``shard`` they belong to.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def cyclic_weights(*weights: float) -> Weights:
    """Return a function that assigns ``weights`` to the sorted sources in round-robin order."""
    return lambda sources: list(islice(cycle(weights), len(sources)))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1_024,
    shard_blocks: int = 1_024,
    seed: int = 0,
) -> MixPlan:
    """Plan a corpus of ``size_ratio`` times the word count of ``docs``, with each ``source`` sampled by weight.

    Words are delimited by ASCII whitespace. Sources are sorted by code point, and null is a separate source that sorts
    last. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Ties
    go to the earlier source. Null or blank texts have size 0 and are never sampled. Long texts span multiple blocks.
    Ids are deduplicated with ``deduplicate_by_key``, and empty input produces no rows. The plan depends only on the
    input rows and ``seed``.
    """
    spark = docs.sparkSession
    unique_docs = deduplicate_by_key(
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(source) AS source", "text")
    )
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    doc_sizes = stored(
        unique_docs.select("doc_id", "source", n_words.cast("long").alias("size"))
    )
    names, sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if (
        min([size_ratio, *source_weights]) < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "weights and share must not be negative, and epochs and sizes must be positive"
        )
    caps = [max_epochs * size for size in sizes]
    targets = allocate_capped_shares(
        Fraction(size_ratio) * sum(sizes), [*map(Fraction, source_weights)], caps
    )
    block_words, block_counts = _apportion_blocks(targets, caps, block_words)

    columns = {
        "number": pa.array(range(len(names)), pa.int32()),
        "source": pa.array(names, pa.string()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "seats": pa.array(block_counts, pa.int64()),
    }
    sources = F.broadcast(spark.createDataFrame(pa.table(columns)))
    shards = spark.range(-(-sum(block_counts) // shard_blocks))
    compute_quotas = partial(
        _compute_shard_quotas, seats=block_counts, shard_blocks=shard_blocks
    )
    select_blocks = partial(_select_blocks, seats=block_counts, seed=seed)
    quotas = shards.mapInArrow(
        compute_quotas, "shard long, number int, first_seat long, blocks long"
    )
    blocks = shards.mapInArrow(
        lambda batches: select_blocks(compute_quotas(batches)),
        "shard long, number int, block long",
    )

    enriched_docs = doc_sizes.join(
        sources, doc_sizes["source"].eqNullSafe(sources["source"])
    ).drop(sources["source"])
    doc_offsets = with_group_offsets(
        enriched_docs.filter("size > 0"), "number", "doc_id", F.col("size"), seed
    )
    # Force a sort-merge join: blocks are generated from a few rows, so Spark estimates them as small at any corpus size.
    pieces = _split_into_blocks(doc_offsets, max_epochs, block_words).join(
        blocks.hint("merge"), ["number", "block"]
    )
    sampled_word_counts = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return MixPlan(
        enriched_docs.join(
            sampled_word_counts.hint("merge"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        ),
        quotas.join(sources, "number").select("shard", "source", "blocks"),
        pieces.select(
            "shard", "source", "block", "doc_id", "epoch", "first_word", "n_words"
        ),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each document, with all columns, as many times as the plan samples it. Partial copies round half up."""
    repeat_counts = plan.documents.filter("size > 0").selectExpr(
        "doc_id AS chosen", "int(round(taken / size)) AS times"
    )
    sampled_ids = stored(
        repeat_counts.selectExpr("explode(array_repeat(chosen, times)) AS chosen")
    )
    docs = deduplicate_by_key(docs)
    return docs.join(
        sampled_ids.hint("merge"), docs["doc_id"] == sampled_ids["chosen"]
    ).drop(sampled_ids["chosen"])


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return [name for name, _ in totals], [size for _, size in totals]


def _apportion_blocks(
    targets: Sequence[Fraction], caps: Sequence[int], block_words: int
) -> tuple[int, list[int]]:
    """Return the words per block and blocks per source. A capped source is used in full, so its last block may be short."""
    weights = [
        target if target < cap else 0 for target, cap in zip(targets, caps, strict=True)
    ]
    block_words = max(
        min([block_words, *(weight // MIN_BLOCKS for weight in weights if weight)]), 1
    )
    allocated = apportion_sainte_lague(weights, round(sum(weights) / block_words))
    available = [
        -(-cap // block_words) if target else 0
        for target, cap in zip(targets, caps, strict=True)
    ]
    return block_words, [
        min(allocated[i], limit) if weights[i] else limit
        for i, limit in enumerate(available)
    ]


def _compute_shard_quotas(
    shards: Iterator[pa.RecordBatch], seats: Sequence[int], shard_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's blocks per source, as the difference between the cumulative apportionments before and after it."""
    for shard in (shard for batch in shards for shard in batch["id"].to_pylist()):
        block_bounds = (
            shard * shard_blocks,
            min((shard + 1) * shard_blocks, sum(seats)),
        )
        before, after = (
            np.array(apportion_sainte_lague(seats, n_blocks))
            for n_blocks in block_bounds
        )
        source_ids = np.flatnonzero(after > before).astype(np.int32)
        quotas = {
            "number": source_ids,
            "first_seat": before[source_ids],
            "blocks": (after - before)[source_ids],
        }
        yield pa.record_batch({"shard": np.full(len(source_ids), shard), **quotas})


def _select_blocks(
    quotas: Iterator[pa.RecordBatch], seats: Sequence[int], seed: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in quotas
        for rows in slice_by_weight(batch["blocks"].to_numpy(), 1 << 20)
    ):
        counts = chunk["blocks"].to_numpy()
        exploded = chunk.take(counts_to_segment_ids(counts))
        blocks = concat_ranges(chunk["first_seat"].to_numpy(), counts)
        source_ids = exploded["number"].to_numpy()
        for source_id in np.unique(source_ids).tolist():
            mask = source_ids == source_id
            blocks[mask] = permute(
                blocks[mask], seats[source_id], seed * MAX_SOURCES + source_id
            )
        yield exploded.select(["shard", "number"]).append_column(
            "block", pa.array(blocks)
        )


def _split_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split documents at block boundaries, returning one word range per document, epoch and block."""
    block_range_sql = (
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    return (
        doc_offsets.withColumn(
            "epoch", F.expr(f"explode(sequence(0, {max_epochs - 1}))")
        )
        .withColumn("start", F.expr("offset + epoch * source_size"))
        .filter(f"start < seats * {block_words}")
        .withColumn("block", F.explode(F.expr(block_range_sql)))
        .withColumn("first_word", F.expr(f"greatest(block * {block_words} - start, 0)"))
        .withColumn(
            "n_words",
            F.expr(f"least((block + 1) * {block_words} - start, size) - first_word"),
        )
    )
