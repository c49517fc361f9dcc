from hashlib import sha256
from struct import pack

from driftload.control import create_local_df
from driftload.llm.byte_bpe import digest_round_trip
from driftload.llm.queries import MULTILINGUAL_VOCABULARY, read_corpus, token_round_trip
from driftload.llm.vocabulary import build_plain_encoding, read_ranks, vocabulary_path
from tests.feed import values

COLUMNS = "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"


def reference_tiktoken_digests(docs):
    encoding = build_plain_encoding(
        read_ranks(vocabulary_path(MULTILINGUAL_VOCABULARY))
    )

    def compute_digests(text):
        token_ids = encoding.encode_ordinary(text)
        packed = pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    return sorted(
        (row.doc_id, *compute_digests(row.text or "")) for row in docs.collect()
    )


def test_edge_case_digests_match_tiktoken(spark):
    texts = [None, "", "it's  naïve\n\n東京 \U0001f600", "long " * 50_000]
    rows = [(doc_id, text, "clash") for doc_id, text in enumerate(texts)] * 2
    docs = create_local_df(spark, rows, "doc_id long, text string, n_tokens string")
    path = vocabulary_path(MULTILINGUAL_VOCABULARY)
    assert values(
        digest_round_trip(docs, path), *COLUMNS
    ) == reference_tiktoken_digests(docs)
    assert digest_round_trip(docs.limit(0), path).isEmpty()


def test_sample_corpus_digests_match_tiktoken(spark, data_root):
    folder = str(data_root / "sf0.001")
    assert values(token_round_trip(spark, folder)) == reference_tiktoken_digests(
        read_corpus(spark, folder)
    )
