from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftload.llm import byte_bpe
from driftload.llm.byte_bpe import Encoder, SpanTree, decode_ids, encode_texts
from driftload.llm.queries import MULTILINGUAL_VOCABULARY
from driftload.llm.vocabulary import build_plain_encoding, read_ranks, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

SHORT_STRINGS = [
    bytes(chars) for length in (2, 3, 4) for chars in product(b"ab", repeat=length)
]
SPANS = st.text("ab", max_size=30).map(str.encode)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(MULTILINGUAL_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(ranks):
    return Encoder(ranks)


@pytest.fixture(scope="module")
def by_tiktoken(ranks):
    encoding = build_plain_encoding(ranks)
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def reference_bpe_merge(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while candidates := [
        (ranks[pair], i)
        for i in range(len(parts) - 1)
        if (pair := parts[i] + parts[i + 1]) in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(ranks[part] for part in parts)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(SHORT_STRINGS), unique=True), SPANS, SPANS)
def test_span_tree_join_matches_encoding_concatenated_bytes_for_any_ranks(
    tokens, left, right
):
    ranks = {token: rank for rank, token in enumerate([b"a", b"b", *tokens])}
    tree = SpanTree(ranks)
    expected = reference_bpe_merge(left + right, ranks)
    assert tree.join(tree[left], tree[right]) == tree[left + right] == expected


@settings(deadline=None)
@given(st.text() | st.text("ae' \n\ts1é日!"))
def test_token_ids_match_tiktoken(encoder, by_tiktoken, text):
    assert encoder.encode(text) == by_tiktoken(text)


def test_pretokenization_matches_tiktoken_across_code_points(encoder, by_tiktoken):
    characters = [chr(n) for n in range(0x35000) if not 0xD800 <= n < 0xE000]
    text = "".join(f"{character}'s" for character in characters)
    assert encoder.encode(text) == by_tiktoken(text)


def test_cache_eviction_does_not_change_encoding(ranks, by_tiktoken, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MATCH_MEMO_BYTES", 2000)
    monkeypatch.setattr(byte_bpe, "TREE_MEMO_BYTES", 2000)
    small_cache_encoder = Encoder(ranks)
    text = generate_text(0, 1000)
    assert small_cache_encoder.encode(text) == by_tiktoken(text)
    assert len(small_cache_encoder) < 20


def test_encode_decode_round_trips_every_row(spark, by_tiktoken):
    path = vocabulary_path(MULTILINGUAL_VOCABULARY)
    texts = [*EDGE_CASE_TEXTS, generate_text(1), generate_text(1), " " + "ha" * 5000]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "decoded"
    )
    rows = decode_ids(encode_texts(docs_df, path), path).collect()
    expected = [(by_tiktoken(text or ""), (text or "").encode()) for text in texts]
    assert [(row.ids, row.decoded) for row in rows] == expected
    assert decode_ids(encode_texts(docs_df.limit(0), path), path).collect() == []
