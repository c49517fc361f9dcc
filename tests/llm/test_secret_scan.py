"""All keys, passwords and digests in this module are synthetic test data."""

import string
from hashlib import sha256
from random import Random

import pytest

from driftload.llm.queries import BYTE_VOCABULARY, secret_spans
from driftload.llm.secret_scan import SecretScanner, find_secrets
from driftload.llm.vocabulary import PlainTokenizer, read_ranks, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

HIGH_ENTROPY_TOKEN = "q7ZxK2vB9mTwL4pYc8RdN1hG"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(PlainTokenizer(read_ranks(vocabulary_path(BYTE_VOCABULARY))))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 API_Key': 'abcdef'", [("assign", 2, 19)]),
        ("passwd=short", []),
        ("token=token=x", [("assign", 0, 13)]),
        ("token:token: abcdefgh", []),
        ("to\u212aen=abcdefgh", []),
        ("xAKIA" + "A" * 16, [("access", 1, 21)]),
        ("AKIA" + "A" * 15, []),
        ("0" * 23 + " " + "ab" * 12, [("hex", 24, 48)]),
        ("secret=" + "1f" * 12, [("assign", 0, 31), ("hex", 7, 31)]),
        (f"use {HIGH_ENTROPY_TOKEN} here", [("random", 4, 28)]),
        (f"token={HIGH_ENTROPY_TOKEN}", [("assign", 0, 30)]),
    ],
)
def test_detects_secrets_by_pattern_and_token_efficiency(scanner, text, spans):
    assert scanner.spans(text) == spans


@pytest.mark.parametrize(
    "text",
    [
        "getUserProfileSettingsById MAX_RETRY_COUNT_PER_PARTITION parseHTTPResponseHeadersV2",
        "usr/lib/x86_64-linux-gnu/libc 2024-01-15-12-30-45-000123 31415926535897932384626",
        "123e4567-e89b-42d3-a456-426614174000 01HQ3Z8XKJ9W2M5N7P4R6T8V0Y",
        sha256(b"public").hexdigest().upper(),
        "sha256-" + HIGH_ENTROPY_TOKEN + HIGH_ENTROPY_TOKEN[:19] + "=",
        "data:image/png;base64," + HIGH_ENTROPY_TOKEN * 9,
        generate_text(0, 2000),
    ],
)
def test_ignores_digests_identifiers_and_prose(scanner, text):
    assert scanner.spans(text) == []


@pytest.mark.parametrize("length", [20, 40, 3000])
def test_detects_random_keys_with_high_recall(scanner, length):
    rng = Random(length)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(100)]
    assert sum(("random", 0, length) in scanner.spans(key) for key in keys) >= 97


def test_reports_secret_counts_and_spans_per_row(spark, tmp_path):
    text = f"{HIGH_ENTROPY_TOKEN} secret={'1f' * 12}"
    texts = [*EDGE_CASE_TEXTS, text, text]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None]
    docs = add_conflicting_columns(documents(spark, texts, ids), "secrets", "spans")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = secret_spans(spark, str(tmp_path)).collect()
    pattern_spans = "assign:25:56,hex:32:56"
    expected_flagged = (
        1,
        0,
        1,
        sha256(pattern_spans.encode()).hexdigest(),
        f"random:0:24,{pattern_spans}",
    )
    expected_clean = (0, 0, 0, sha256().hexdigest(), "")
    assert len(rows) == len(texts)
    assert all(
        row[1:] == (expected_flagged if row.doc_id is None else expected_clean)
        for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(documents(spark, []), vocabulary_path(BYTE_VOCABULARY)).collect()
        == []
    )
