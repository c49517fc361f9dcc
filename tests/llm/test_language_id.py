from itertools import combinations
from random import Random

import numpy as np
import pytest

from driftload.control import create_local_df
from driftload.llm.language_id import (
    LanguageModel,
    build_codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

# Synthetic languages that share an alphabet but use different syllables.
LANGUAGES = {
    f"l{n:02d}": Random(n).sample(
        [a + b for a in "bdgklmnprstvz" for b in "aeiouy"], 12
    )
    for n in range(12)
}


def generate_language_text(language, seed, num_words=40):
    return generate_text(seed, num_words, LANGUAGES[language])


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = dict.fromkeys(LANGUAGES, 15) | {"l00": 600, "l01": 4}
    rows = [
        (n, generate_language_text(lang, n), lang, None)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    rows += [
        (None, "no label", None, None),
        (None, None, "empty", None),
        (0, "42", "digits", None),
    ]
    docs_df = add_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), "draw", "rows"
    )
    return train_language_model(docs_df, max_rows=200)


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (7, 32), (8, 12), (200, 22)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    assert (
        min((a != b).sum() for a, b in combinations(build_codewords(languages), 2))
        >= distance
    )


def test_decode_corrects_bit_errors_and_flags_ties_as_ambiguous():
    codewords = build_codewords(5)
    model = LanguageModel(
        tuple("abcde"), codewords, np.empty(0), np.full(codewords.shape, 1 / 15)
    )
    corrupted = 4 * codewords[2] * np.where(np.arange(15) < 3, -1, 1)
    assert model.decode(corrupted, 0.1).lang_pred == "c"
    assert not model.decode(4 * codewords[2], 0.5).ambiguous
    assert model.decode(4 * (codewords[1] + codewords[3]), 0.5)[::2] == ("b", True)


def test_model_learns_all_languages_despite_class_imbalance(spark, model):
    assert model.languages == tuple(LANGUAGES)
    rows = [
        (n, generate_language_text(lang, n), lang, None)
        for lang in LANGUAGES
        for n in range(900, 910)
    ]
    predictions = identify_languages(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.98


def test_prediction_uses_full_text_not_just_prefix(model):
    text = (
        generate_language_text("l02", 1, 2000)
        + " "
        + generate_language_text("l03", 2, 40_000)
    )
    assert model.guess(text, 0.5).lang_pred == "l03"


def test_text_without_letters_is_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + ½ = ²", "one"]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "score", "lang_pred"
    )
    rows = identify_languages(docs_df, model).collect()
    assert [row.text for row in rows if row.lang_pred == "und"] == [
        *texts[:3],
        texts[-2],
    ]
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    ("texts", "guess"), [([], ("und", 0, True)), (["word"], ("xx", 1, False))]
)
def test_training_handles_empty_or_single_language_corpus(spark, texts, guess):
    docs_df = documents(spark, texts)
    model = train_language_model(docs_df)
    assert model.guess("other words", 0.5) == guess
    assert identify_languages(docs_df, model).count() == len(texts)
