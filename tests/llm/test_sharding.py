import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import Row

from candlewick.llm.sharding import (
    assign_balanced_shards,
    approve_moves,
    shard_documents,
)
from tests.llm.building import (
    index_by_id,
    documents,
    make_dataframe,
    assign_ids,
    random_text,
)

HOT = random_text(0, 40)
TEXTS = assign_ids(
    [
        *(random_text(seed, 5 + seed % 60) for seed in range(1, 900)),
        *(
            random_text(1_000 + group, 30)
            for group in range(40)
            for _ in range(2 + group % 4)
        ),
        *[HOT] * 500,
        *(None, None, "", random_text(5_000, 2_000)),
    ]
)


def test_shards_are_balanced_and_colocate_duplicate_texts(spark):
    assignments = index_by_id(shard_documents(documents(spark, TEXTS), 8))
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    assert assignments.keys() == TEXTS.keys()
    for doc_id, (size, checksum, shard, slot) in assignments.items():
        data = (TEXTS[doc_id] or "").encode()
        assert (size, checksum) == (len(data) + 16, zlib.crc32(data))
        loads[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_text[data].add(shard)
    assert sorted(loads) == list(range(8))
    assert all(abs(8 * load / loads.total() - 1) < 0.03 for load in loads.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        HOT.encode()
    ]


def test_colocates_linked_documents_regardless_of_input_partitioning(spark):
    docs_df = make_dataframe(
        spark, [(doc_id, random_text(doc_id, 20)) for doc_id in range(120)]
    )
    links_df = spark.createDataFrame(
        [
            *((doc_id, doc_id + 1) for doc_id in range(0, 20, 2)),
            (1, 0),
            (50, 50),
            (60, None),
            (70, 999),
        ]
    )
    assignments = index_by_id(shard_documents(docs_df, 3, links_df))
    assert len(assignments) == 120
    assert all(
        assignments[doc_id][2] == assignments[doc_id + 1][2]
        for doc_id in range(0, 20, 2)
    )
    assert (
        index_by_id(shard_documents(docs_df.repartition(5), 3, links_df)) == assignments
    )


def test_label_propagation_cuts_few_edges_when_all_nodes_are_linked(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(1_000)
        for _ in range(4)
    ]
    nodes_df = spark.range(1_000).selectExpr("id", "10L AS size")
    shards = dict(
        assign_balanced_shards(
            nodes_df, spark.createDataFrame(edges), 4, rounds=5, slack=0.05
        ).collect()
    )
    assert max(Counter(shards.values()).values()) <= 250 * 1.05
    # For comparison, a uniform assignment cuts about two thirds of these edges.
    assert sum(shards[a] != shards[b] for a, b in edges) < 0.25 * len(edges)


def test_full_shards_can_swap_but_not_exceed_capacity():
    def make_move(move_id, shard, target, gain):
        return Row(lot=move_id, shard=shard, target=target, crowd=0, size=10, gain=gain)

    approved, loads = approve_moves(
        [make_move(1, 0, 1, 5), make_move(2, 1, 0, 5), make_move(3, 2, 1, 1)],
        [100, 100, 100],
        capacity=105,
    )
    assert ({row.lot for row in approved}, loads) == ({1, 2}, [100, 100, 100])


def test_empty_input_and_fewer_documents_than_shards(spark):
    assert shard_documents(make_dataframe(spark, []), 40).collect() == []
    (row,) = shard_documents(make_dataframe(spark, [(1, None)]), 40).collect()
    assert (row.size, row.slot) == (16, 0) and 0 <= row.shard < 40
