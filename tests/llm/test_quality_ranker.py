import numpy as np
import pytest

from driftload.control import create_local_df
from driftload.llm.quality_ranker import (
    filter_by_strength,
    fit_preferences,
    with_quality_predictions,
    find_best_cutoff_quantile,
    strength_at_quantile,
    train_on_judgements,
    train_ranker,
)
from driftload.llm.queries import train_calibrated_ranker
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
JUDGEMENT_SCHEMA = "winner_id long, loser_id long"
# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " $$ "),
    lambda text: " ".join(text.split()[:4] * 30),
)


def corpus(seeds):
    """Return generated texts and their quality labels, with every fourth text corrupted."""
    quality = [int(seed % 4 > 0) for seed in seeds]
    return [
        generate_text(n) if n % 4 else TEXT_CORRUPTIONS[n % 3](generate_text(n))
        for n in seeds
    ], quality


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 3)).astype(np.float32)
    true_weights = np.array([1.5, -1, 0])
    left, right = rng.integers(500, size=(2, 20_000))
    left_wins = (
        rng.logistic(size=20_000) < (features[left] - features[right]) @ true_weights
    )
    weights = fit_preferences(
        features, np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert weights == pytest.approx(true_weights, abs=0.1)


def test_ranker_filters_unseen_documents_by_quality(spark):
    texts, quality = corpus(range(200))
    edge_case_labels = [(None, 0), (1, None), (2, 0), (3, 1), (999, 0)]
    labels = add_conflicting_columns(
        create_local_df(spark, [*enumerate(quality), *edge_case_labels], LABEL_SCHEMA),
        "text",
    )
    train_df = documents(
        spark, texts * 2 + EDGE_CASE_TEXTS, [*range(200)] * 2 + [5, None] * 4
    )
    calibrated = train_calibrated_ranker(
        add_conflicting_columns(train_df, "quality", "strength"), labels
    )
    scores = with_quality_predictions(calibrated.ranked, calibrated.cut).collect()
    assert len(scores) == 408
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )

    texts, quality = corpus(range(1000, 1100))
    test_df = add_conflicting_columns(documents(spark, texts), "strength")
    filtered_df = filter_by_strength(test_df, calibrated.ranker, calibrated.cut)
    assert filtered_df.dtypes == test_df.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == np.flatnonzero(
        quality
    ).tolist()


def test_learns_three_quality_levels_from_pairwise_judgements(spark):
    def generate_ranked_texts(seed):
        return [
            generate_text(seed),
            generate_text(seed).upper(),
            TEXT_CORRUPTIONS[1](generate_text(seed)),
        ]

    texts = [text for seed in range(40) for text in generate_ranked_texts(seed)]
    pairs = [
        (3 * n + level, 3 * (39 - n) + level + 1) for n in range(40) for level in (0, 1)
    ]
    invalid_pairs = [(None, 1), (2, None), (2, 2), (999, 0), (0, 999)]
    judgements = add_conflicting_columns(
        create_local_df(spark, pairs + invalid_pairs, JUDGEMENT_SCHEMA), "one", "doc_id"
    )
    docs = add_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS, [*range(120), *[None] * 8]), "wins"
    )
    ranker = train_on_judgements(docs, judgements, max_rows=100)
    for seed in range(1000, 1020):
        high, medium, low = map(ranker.strength, generate_ranked_texts(seed))
        assert high > medium > low


def test_strength_difference_matches_log_odds_of_conflicting_judgements(spark):
    texts = [generate_text(0).upper(), generate_text(1)]
    judgements = create_local_df(spark, [(1, 0)] * 6 + [(0, 1)] * 2, JUDGEMENT_SCHEMA)
    ranker = train_on_judgements(documents(spark, texts), judgements, max_rows=2)
    low, high = map(ranker.strength, texts)
    assert np.exp(high - low) == pytest.approx(3, rel=0.01)


def test_cutoff_matches_quantile_without_splitting_ties(spark):
    strengths = [*range(8), 8, 8, 8, 8, *range(9, 17)]
    ranked_df = create_local_df(
        spark, enumerate(map(float, strengths)), "doc_id long, strength double"
    )

    def count_rejected(quantile):
        return (
            with_quality_predictions(
                ranked_df, strength_at_quantile(ranked_df, quantile)
            )
            .where("predicted = 0")
            .count()
        )

    assert [count_rejected(quantile) for quantile in (0, 0.25, 0.56, 1)] == [
        0,
        5,
        12,
        20,
    ]
    labels = create_local_df(
        spark, [(0, 1), (1, 0), (2, 0), (3, 0), (6, 1), (9, 1)], LABEL_SCHEMA
    )
    assert find_best_cutoff_quantile(ranked_df, labels) == 0.25


def test_weights_are_zero_without_training_pairs(spark):
    ranker = train_ranker(
        documents(spark, ["a", "b"]), create_local_df(spark, [(0, 1)], LABEL_SCHEMA)
    )
    assert not ranker.weights.any()
    ranker = train_on_judgements(
        documents(spark, []), create_local_df(spark, [(0, 1)], JUDGEMENT_SCHEMA)
    )
    assert not ranker.weights.any()


def test_empty_input_returns_no_scores(spark):
    calibrated = train_calibrated_ranker(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert with_quality_predictions(calibrated.ranked, calibrated.cut).collect() == []
