"""Evenly sized shards that co-locate linked documents, using balanced label propagation. DataFrame functions only.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). Linked nodes
start evenly distributed. In each round, a node proposes a move to the shard that holds most of its neighbours, and
moves are approved up to shard capacity. Isolated nodes do not affect the edge cut, so they are assigned last to
balance the shard sizes.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from candlewick.llm.corpus import stored, select_texts
from candlewick.llm.groups import with_group_offsets, with_group_aggregates
from candlewick.operators.skew import salted_left_join

RECORD_OVERHEAD = 16
# Moves are approved in batches (the ``lot`` column). Only per-batch totals are collected to the driver: at most
# ``_CROWD_CLASSES`` times the greater of ``_LOTS`` and the number of shard pairs.
MAX_SHARDS, _LOTS, _CROWD_CLASSES = 512, 50_000, 3
_LINKED = -1


def shard_documents(
    docs: DataFrame,
    shards: int,
    links: DataFrame | None = None,
    rounds: int = 10,
    slack: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Assign each document to a shard, returning ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus ``RECORD_OVERHEAD``; null text is treated as empty. Documents with
    identical text are linked, as are the id pairs in the two columns of ``links``. Balance takes priority, so a
    group larger than a shard is split. ``slot`` is the zero-based position within the shard. Ids are handled as in
    ``deduplicate_by_key``, and empty input gives an empty result.
    See ``assign_balanced_shards`` for the other arguments.
    """
    size_expr = f"bigint(octet_length(text)) + {RECORD_OVERHEAD} AS size"
    node_exprs = (
        "doc_id AS id",
        size_expr,
        "crc32(binary(text)) AS text_crc32",
        "unhex(md5(text)) AS digest",
    )
    nodes = stored(select_texts(docs).selectExpr(*node_exprs))
    # Connect each duplicate group as a star centred on its smallest id, which needs only one edge per member.
    edges = with_group_aggregates(
        nodes.select("id", "digest"), ["digest"], "id", {"hub": (F.min, "id")}
    ).select("id", "hub")
    edges = edges if links is None else edges.union(links)
    assignments = assign_balanced_shards(
        nodes.select("id", "size"), edges, shards, rounds, slack, seed
    )
    with_slots = with_group_offsets(assignments, "shard", "id", F.lit(1), seed)
    return nodes.join(with_slots, "id").selectExpr(
        "id AS doc_id", "size", "text_crc32", "shard", "offset AS slot"
    )


def assign_balanced_shards(
    nodes: DataFrame,
    edges: DataFrame,
    shards: int,
    rounds: int = 10,
    slack: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Partition ``nodes`` (unique ``id``, ``size``) with few cross-shard ``edges``, returning ``id`` and ``shard``.

    ``edges`` has two id columns; direction, duplicates, self-loops, nulls and unknown ids are ignored. No move takes
    a shard more than the fraction ``slack`` above the mean size. Since nodes are indivisible, a shard can also be
    off by the size of one node. Ties are broken by hashing with ``seed``, so the result does not depend on the
    input partitioning.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    symmetric_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (id, other)")
    )
    links = stored(symmetric_edges.distinct())
    mean_load = (nodes.agg(F.sum("size")).first()[0] or 0) / shards
    # Assign large nodes first, so that smaller ones can even out the remaining imbalance.
    tier = F.expr(
        f"if(degree IS NULL, int(size < {mean_load / 8}) + int(size < {mean_load / 32}), {_LINKED})"
    )
    degrees = links.groupBy("id").agg(F.count("*").alias("degree"))
    nodes = stored(
        nodes.select("id", "size").join(degrees, "id", "left").withColumn("tier", tier)
    )

    loads = [0] * shards
    assignments = [nodes.selectExpr("id", "0 AS shard").limit(0)]
    for tier, total_size in sorted(nodes.groupBy("tier").agg(F.sum("size")).collect()):
        tier_assignments = stored(
            _water_fill_shards(
                nodes.filter(F.col("tier") == tier), total_size, loads, seed
            )
        )
        for shard, size in (
            tier_assignments.groupBy("shard").agg(F.sum("size")).collect()
        ):
            loads[shard] += size
        if tier == _LINKED:
            tier_assignments, loads = _propagate_labels(
                tier_assignments,
                links,
                loads,
                mean_load * (1 + slack),
                range(seed, seed + rounds),
            )
        assignments.append(tier_assignments.select("id", "shard"))
    return reduce(DataFrame.union, assignments)


def approve_moves(
    move_batches: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[Row], list[int]]:
    """Return the approved move batches and the resulting shard loads. No shard grows beyond ``capacity``.

    All moves are tentatively approved, so that full shards can swap nodes. An overloaded shard then rejects incoming
    batches: first those moving towards a high-degree node (highest ``crowd``), whose neighbours may never fit in one
    shard, then those with the lowest gain per unit of size.
    """
    new_loads = list(loads)
    incoming = defaultdict(list)
    for batch in sorted(
        move_batches,
        key=lambda batch: (batch.crowd, batch.size / batch.gain, batch.lot),
    ):
        new_loads[batch.shard] -= batch.size
        new_loads[batch.target] += batch.size
        incoming[batch.target].append(batch)
    to_check = list(range(len(loads)))
    while to_check:
        shard = to_check.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            batch = incoming[shard].pop()
            new_loads[shard] -= batch.size
            new_loads[batch.shard] += batch.size
            to_check.append(batch.shard)
    return [batch for approved in incoming.values() for batch in approved], new_loads


def _propagate_labels(
    assignments: DataFrame,
    links: DataFrame,
    loads: list[int],
    capacity: float,
    seeds: range,
) -> tuple[DataFrame, list[int]]:
    """Run one round of label propagation per seed, stopping early if no move is approved."""
    for seed in seeds:
        proposals = stored(
            _propose_moves(assignments, links, max(_LOTS // len(loads) ** 2, 1), seed)
        )
        totals = (F.sum("size").alias("size"), F.sum("gain").alias("gain"))
        move_batches = (
            proposals.groupBy("lot", "shard", "target", "crowd").agg(*totals).collect()
        )
        approved, loads = approve_moves(move_batches, loads, capacity)
        if not approved:
            break
        approved_ids = assignments.sparkSession.range(1).select(
            F.explode(_long_array_literal([batch.lot for batch in approved])).alias(
                "lot"
            )
        )
        moves = proposals.join(F.broadcast(approved_ids), "lot", "semi").select(
            "id", "target"
        )
        with_targets = assignments.join(moves, "id", "left")
        assignments = stored(
            with_targets.selectExpr(
                "id", "size", "degree", "coalesce(target, shard) AS shard"
            )
        )
    return assignments, loads


def _propose_moves(
    assignments: DataFrame, links: DataFrame, batches_per_shard_pair: int, seed: int
) -> DataFrame:
    """Return the nodes whose move to a ``target`` shard would reduce the edge cut by ``gain``, with a batch id (``lot``).

    Two neighbours moving towards each other would just swap shards. A node therefore only moves to a shard where it
    has a higher-ranked neighbour. Nodes are ranked by degree, with ties broken by a hash that is reseeded each round.
    """
    ranked = assignments.withColumn(
        "rank",
        F.struct("degree", F.xxhash64(F.lit(seed), "id", "degree").alias("draw")),
    )
    neighbours = ranked.selectExpr("id AS other", "shard AS target", "rank AS leader")
    candidate_shards = (
        salted_left_join(links, neighbours, ["other"], F.col("id"))
        .groupBy("id", "target")
        .agg(F.count("*").alias("votes"), F.max("leader").alias("leader"))
    )
    best_target = F.expr(
        "max(struct(votes, leader, target)) FILTER (WHERE target != shard AND leader > rank) AS best"
    )
    local_edge_count = F.expr("sum(if(target = shard, votes, 0)) AS at_home")
    best_moves = (
        candidate_shards.join(ranked, "id")
        .groupBy("id", "size", "shard")
        .agg(best_target, local_edge_count)
    )
    degree_bucket = (
        f"least(int(log(16, best.leader.degree)), {_CROWD_CLASSES - 1}) AS crowd"
    )
    proposals = best_moves.selectExpr(
        "id",
        "size",
        "shard",
        "best.target",
        "best.votes - at_home AS gain",
        degree_bucket,
    )
    batch_id = F.xxhash64(
        "shard",
        "target",
        "crowd",
        F.pmod(F.hash(F.lit(seed), "id"), F.lit(batches_per_shard_pair)),
    )
    return proposals.filter("gain > 0").withColumn("lot", batch_id)


def _water_fill_shards(
    nodes: DataFrame, total_size: int, loads: Sequence[int], seed: int
) -> DataFrame:
    """Range-partition nodes by cumulative size so that ``total_size`` fills the least-loaded shards to an equal load."""
    target_load = min(
        (total_size + total) / count
        for count, total in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = [
        round(boundary)
        for boundary in accumulate(max(target_load - load, 0) for load in loads[:-1])
    ]
    shard = F.size(
        F.filter(
            _long_array_literal(boundaries),
            lambda boundary: boundary <= F.expr("offset + size DIV 2"),
        )
    )
    return with_group_offsets(nodes, "tier", "id", F.col("size"), seed).select(
        "id", "size", "degree", shard.alias("shard")
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<long>`` column from a single literal, regardless of the number of values."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")
