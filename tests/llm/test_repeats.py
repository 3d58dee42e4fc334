import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm.queries import repeated_passages
from candlewick.llm.repeats import remove_repeats
from candlewick.llm.suffix_arrays import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.building import (
    index_by_id,
    documents,
    apply_random_edits,
    make_dataframe,
    assign_ids,
    random_text,
)

BASE = random_text(1, 200)
PASSAGE = random_text(2, 60)
DIGITS = "".join(random.Random(0).choices("0123456789", k=300))
TEXTS = assign_ids(
    [
        *[BASE] * 12,
        *(apply_random_edits(BASE, seed, 3) for seed in range(10)),
        *(
            f"{random_text(10 + seed, seed)} {PASSAGE} {random_text(50 + seed, 30)}"
            for seed in range(30)
        ),
        *(
            f"{random_text(100 + seed, 30)} {PASSAGE[:70]} {random_text(150 + seed, 30)}"
            for seed in range(30)
        ),
        *(
            f"{random_text(3, 50)} | {random_text(3, 50)}",
            random_text(4, 40_000) + BASE,
            "a" * 3_000,
            "ab" * 200,
            "\x00" * 150,
            "é" * 50,
        ),
        *(
            DIGITS[:100],
            DIGITS[:100],
            DIGITS[100:199],
            DIGITS[100:199],
            DIGITS[200:250],
            DIGITS[250:],
            DIGITS[200:],
        ),
        *("é" + random_text(5, 40) + "è", "ũ" + random_text(5, 40) + "é", None, ""),
    ]
)
small_alphabet_bytes = st.lists(
    st.sampled_from([0, 0, 1, 255]), min_size=1, max_size=40
).map(bytes)


@settings(deadline=None)
@given(
    small_alphabet_bytes, st.integers(1, 9), small_alphabet_bytes, st.integers(1, 120)
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats, tail, limit):
    text = pattern * repeats + tail
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda offset: text[offset:])
    assert build_suffix_array(data).tolist() == expected
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]])[:limit])
        for a, b in zip(expected, expected[1:], strict=False)
    ]
    assert build_lcp_array(data, np.array(expected), limit).tolist() == [
        0,
        *expected_lcp,
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 200])] * 3), min_size=1).map(
            sorted
        ),
        min_size=1,
    )
)
def test_merge_sorted_runs_matches_stable_sort(runs):
    rows = [row for run in runs for row in run]
    order = merge_sorted_runs(
        np.array(rows, np.uint8), np.repeat(np.arange(len(runs)), [*map(len, runs)])
    )
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 1 << 20), (100, 600), (17, 5_000)]
)
def test_removed_spans_are_independent_of_shard_size(spark, length, shard_bytes):
    actual = index_by_id(remove_repeats(documents(spark, TEXTS), length, shard_bytes))
    expected = brute_force.remove_repeated_spans(TEXTS, length)
    assert actual == {
        doc_id: (*row, row[-1].decode(errors="replace"))
        for doc_id, row in expected.items()
    }


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    assert index_by_id(repeated_passages(spark, sample_dir)) == {
        doc_id: (size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, (size, spans, remaining) in brute_force.remove_repeated_spans(
            sample_texts
        ).items()
    }


def test_empty_input_and_texts_shorter_than_window(spark):
    assert remove_repeats(make_dataframe(spark, [])).collect() == []
    result_df = remove_repeats(make_dataframe(spark, [(1, "short"), (2, None)]))
    assert index_by_id(result_df) == {
        1: (5, [], b"short", "short"),
        2: (0, [], b"", ""),
    }


def test_long_periodic_text_keeps_only_first_period(spark):
    result_df = remove_repeats(make_dataframe(spark, [(1, "word " * 400_000)])).select(
        "doc_id", "spans", "text"
    )
    assert index_by_id(result_df) == {1: ([{"start": 5, "stop": 2_000_000}], "word ")}
