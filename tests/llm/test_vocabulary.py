import pytest

from driftload.llm.queries import BYTE_VOCABULARY
from driftload.llm.vocabulary import (
    MAX_SEGMENT_CHARS,
    PlainTokenizer,
    build_plain_encoding,
    read_ranks,
    vocabulary_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(BYTE_VOCABULARY))


@pytest.mark.parametrize("gap", [" ", "   ", "\r\n\t", "'s \x1c "])
def test_segmented_encoding_matches_full_text_encoding(ranks, gap):
    text = generate_text(0, 40_000).replace(" ", gap)
    assert len(text) > 5 * MAX_SEGMENT_CHARS
    assert PlainTokenizer(ranks).encode(text) == build_plain_encoding(
        ranks
    ).encode_ordinary(text)


def test_text_round_trips_with_forced_segment_splits(ranks):
    tokenizer = PlainTokenizer(ranks)
    encoding = build_plain_encoding(ranks)
    for text in ["", " " * (2 * MAX_SEGMENT_CHARS + 1), *filter(None, EDGE_CASE_TEXTS)]:
        assert encoding.decode(tokenizer.encode(text)) == text
