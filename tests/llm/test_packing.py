from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftload.control import create_local_df
from driftload.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from driftload.llm.queries import WORD_VOCABULARY
from driftload.llm.tokenizing import WordEncoder
from driftload.llm.vocabulary import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"abIJé \n\t.,!'s1Σ\u0301\u030c\u00a0\x1c", "<|endoftext|>", "'ll"]
)


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(vocabulary_path(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(EDGE_CASE_FRAGMENTS).map("".join), min_size=1, max_size=4
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, ids_of, texts):
    assert list(map(unpacked, encoder.encode(pa.array(texts)))) == list(
        map(ids_of, texts)
    )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="TextEncoder"):
        WordEncoder(vocabulary_path("byte_bpe_50k.json"))


@given(st.lists(st.integers(1, 16)), st.integers(16, 20))
def test_place_selects_best_fit_sequence(lengths, capacity):
    open_sequences = OpenSequences(capacity)
    free_space = defaultdict(lambda: capacity)
    for length in lengths:
        best_fit = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        sequence_id, offset = open_sequences.place(length)
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length


def test_packs_each_token_once_and_splits_only_oversized_documents(
    spark, encoder, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 10 * seed) for seed in range(20)),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    docs_df = add_conflicting_columns(
        documents(spark, texts, doc_ids), "ids", "length", "offset"
    )
    packed_df = pack_documents(docs_df, encoder, capacity=100, end_id=2).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 0).collect()
    }
    actual = Counter(
        (row.doc_id, row.start, row.doc_tokens)
        + tuple(
            unpacked(sequences[row.sequence_id].ids)[
                row.offset : row.offset + row.length
            ]
        )
        for row in packed_df.collect()
    )
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + 100])
        for doc_id, ids in zip(
            doc_ids, ([*ids_of(text), 2] for text in texts), strict=True
        )
        for start in range(0, len(ids), 100)
    )


def test_sharded_packing_has_no_gaps_and_little_padding(spark):
    lengths = np.random.default_rng(0).integers(1, 300, 3000).tolist()
    chunks_df = add_conflicting_columns(
        create_local_df(spark, enumerate(lengths), "id long, length long"), "offset"
    )
    token_counts = Counter()
    for row in sorted(
        pack_chunks(chunks_df, 512, shards=3).collect(), key=lambda row: row.offset
    ):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= 512
    assert token_counts.total() == sum(lengths) > 0.99 * 512 * len(token_counts)


def test_packing_is_independent_of_input_order_and_partitioning(spark):
    rows = [(chunk_id, 1 + chunk_id % 7) for chunk_id in range(300)]
    forward_df, reversed_df = (
        pack_chunks(
            create_local_df(spark, input_rows, "id long, length long").repartition(
                num_partitions
            ),
            16,
            2,
        )
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert sorted(forward_df.collect()) == sorted(reversed_df.collect())


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [
        (length, 0, length, np.full(length, 7, "<u4").tobytes()) for length in (3, 4)
    ]
    packed_df = create_local_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    actual = [
        unpacked(row.ids)
        for row in sorted(assemble_sequences(packed_df, 8, 1).collect())
    ]
    assert actual == [[7, 7, 7, 1, 1, 1, 1, 1], [7, 7, 7, 7]]


def test_empty_input_produces_no_chunks(spark, encoder):
    assert pack_documents(documents(spark, []), encoder, 100, 2).collect() == []
