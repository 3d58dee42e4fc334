import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm.feistel import permute
from candlewick.llm.queries import VOCABULARY_FILE
from candlewick.llm.token_shards import (
    read_layout,
    read_sequences,
    shard_filename,
    write_token_shards,
)
from candlewick.llm.tokenizing import SPLIT_PATTERN, Encoder, load_vocabulary
from tests.llm.building import make_dataframe, random_text

DOCUMENT_ROWS = [
    *((doc_id, random_text(doc_id, 1 + doc_id % 30)) for doc_id in range(700)),
    *[(800, random_text(800, 12))] * 3,
    *(
        (801, random_text(801, 20_000)),
        (802, None),
        (803, ""),
        (None, "no id"),
        (804, "<|endoftext|> \x00 😀  \n"),
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def plain(vocabulary):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ids,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards") / "new folder"
    index_df = write_token_shards(
        make_dataframe(spark, DOCUMENT_ROWS),
        vocabulary,
        str(output_dir),
        128,
        shard_sequences=100,
        key=7,
    )
    return output_dir, index_df.orderBy("slot").collect()


@given(st.integers(1, 3_000), st.integers(-(2**70), 2**70))
def test_permutation_is_bijective_and_invertible(size, key):
    permuted = permute(np.arange(size), size, key)
    assert sorted(permuted) == list(range(size))
    assert permute(permuted, size, key, inverse=True).tolist() == list(range(size))


def test_different_keys_give_uncorrelated_permutations():
    permutations = [
        np.arange(10_000),
        *(permute(np.arange(10_000), 10_000, key) for key in range(3)),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(4)).max() < 0.05


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text(" \n\t\xa0\x85 　\x1c\x00as'1.é€😀", max_size=12),
        min_size=1,
    )
)
def test_batch_encoding_matches_per_text_encoding(vocabulary, plain, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*plain.encode_ordinary(text or ""), vocabulary.end_of_text] for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("character", ["\n", "€"])
def test_very_long_word_round_trips(plain, encoder, character):
    text = f"a {character * 1_100_000} b"
    assert plain.decode(encoder.encode(pa.array([text]))[0][:-1].tolist()) == text


def test_shards_decode_to_original_documents(written, plain):
    output_dir, index = written
    layout = read_layout(str(output_dir))
    sequences = list(read_sequences(str(output_dir)))
    slots_in_stream_order = permute(
        np.arange(len(sequences)), len(sequences), layout.key
    )
    stream = np.concatenate([sequences[slot] for slot in slots_in_stream_order])
    assert (stream[layout.n_tokens :] == layout.end_of_text).all()
    end_offsets = np.flatnonzero(stream[: layout.n_tokens] == layout.end_of_text) + 1
    texts = [
        plain.decode(token_ids[:-1].tolist())
        for token_ids in np.split(stream, end_offsets)[:-1]
    ]
    assert Counter(texts) == Counter(text or "" for _, text in DOCUMENT_ROWS)

    text_by_id = {doc_id: text or "" for doc_id, text in DOCUMENT_ROWS}
    for row in index:
        first, last = np.searchsorted(
            end_offsets,
            [row.sequence * 128, row.sequence * 128 + row.n_tokens - 1],
            side="right",
        )
        assert [text_by_id[doc_id] for doc_id in row.doc_ids] == texts[first : last + 1]


def test_slots_are_stored_at_fixed_stride(written):
    output_dir, index = written
    assert [(row.slot, row.shard, row.byte_offset) for row in index] == [
        (slot, slot // 100, slot % 100 * 256)
        for slot in range(read_layout(str(output_dir)).n_sequences)
    ]
    shards = [
        (output_dir / shard_filename(shard)).read_bytes()
        for shard in range(index[-1].shard + 1)
    ]
    assert len(list(output_dir.iterdir())) == len(shards) + 1
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][:256]) == row.crc32
        for row in index
    )


@pytest.mark.parametrize("slot", [1, 100, 257, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    output_dir, index = written
    assert [
        zlib.crc32(token_ids) for token_ids in read_sequences(str(output_dir), slot)
    ] == [row.crc32 for row in index[slot:]]


def test_output_is_independent_of_row_order_and_pass_count(
    spark, vocabulary, written, tmp_path
):
    shuffled_df = make_dataframe(spark, DOCUMENT_ROWS[::-1]).repartition(5)
    index_df = write_token_shards(
        shuffled_df, vocabulary, str(tmp_path), 128, 100, 7, passes=1
    )
    assert index_df.orderBy("slot").collect() == written[1]


def test_empty_input_writes_manifest_that_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    output_dir = str(tmp_path / "new")
    assert (
        write_token_shards(make_dataframe(spark, []), vocabulary, output_dir).collect()
        == []
    )
    assert list(read_sequences(output_dir)) == []
    with pytest.raises(FileExistsError):
        write_token_shards(make_dataframe(spark, DOCUMENT_ROWS), vocabulary, output_dir)
