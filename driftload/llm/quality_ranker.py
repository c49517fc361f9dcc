"""Learn a document quality ranking from pairwise preferences and filter the corpus by quantile.

In the Bradley-Terry model (1952), each document has a strength, and the probability that one is
preferred to another is the sigmoid of their difference. Here, strength is linear in the text
features. Preferences only give a relative order, so the quality threshold is calibrated afterwards
as a quantile.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import all_not_null, row_count
from driftload.llm.columns import text_or_empty
from driftload.llm.quality_features import quality_features
from driftload.llm.runtime import map_values
from driftload.operators.skew import salted_join
from driftload.scratch import materialize

MAX_TRAINING_ROWS = 20_000
PAIRS_PER_DOCUMENT = 8
PAIR_ID_COLUMNS = ("winner_id", "loser_id")
# L2 regularization coefficient, relative to the mean pairwise loss.
REGULARIZATION = 1e-3
DESCENT_STEPS = 400
# Histogram bins per unit of strength. Features and weights are bounded, so the number of bins is
# bounded regardless of corpus size.
BINS_PER_UNIT = 64


@dataclass(frozen=True)
class Ranker:
    weights: np.ndarray

    def rank(self, docs: DataFrame) -> DataFrame:
        """Add a `strength` column, based only on the full `text`.

        Null text is treated as empty. Duplicate rows are preserved, and empty input returns an
        empty DataFrame. An existing `strength` column is overwritten; all others are preserved.
        """
        strength = map_values(
            docs.sparkSession, self.strength, text_or_empty(), pa.float64()
        )
        return docs.withColumn("strength", strength)

    def strength(self, text: str) -> float:
        return float(quality_features(text) @ self.weights)


def fit_preferences(
    features: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    votes: np.ndarray | int = 1,
) -> np.ndarray:
    """Fit weights that minimize logistic loss on `features[winners] - features[losers]`.

    Uses Nesterov accelerated gradient descent. Feature differences are never materialized, since
    subtracting strengths is equivalent. Each pair is weighted by `votes`. Returns all zeros if
    there are no pairs.
    """
    weights = lookahead = np.zeros(features.shape[1], np.float32)
    if not len(winners):
        return weights
    doc_indices = np.concatenate([winners, losers])
    votes = np.broadcast_to(votes, winners.shape)
    pair_weights = votes / votes.sum()
    comparison_counts = np.bincount(doc_indices, np.tile(votes, 2), len(features))
    max_curvature = _largest_variance(features, comparison_counts) + REGULARIZATION
    for step in range(DESCENT_STEPS):
        strengths = features @ lookahead
        residuals = (
            np.exp(-np.logaddexp(0, strengths[winners] - strengths[losers]))
            * pair_weights
        )
        doc_residuals = np.bincount(
            doc_indices, np.concatenate([residuals, -residuals]), len(features)
        )
        neg_gradient = (
            doc_residuals.astype(np.float32) @ features - REGULARIZATION * lookahead
        )
        new_weights = lookahead + neg_gradient / max_curvature
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights


def train_ranker(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Ranker:
    """Train a ranker to prefer documents with `quality` 1 over those with `quality` 0.

    Samples at most `max_rows` labelled documents by id hash, up to half from each class. Labels
    that are null, conflicting or have no match in `docs` are ignored. For duplicate ids, the text
    that sorts first is used. If either class is missing, there are no pairs and all strengths
    are 0.
    """
    known_ids = docs.select("doc_id").distinct()
    valid_labels = materialize(
        _consistent_labels(labels).join(known_ids, "doc_id", "left_semi")
    )
    negatives, positives = (
        valid_labels.where(F.col("quality") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    sample, features = _collect_sample_features(docs, negatives.union(positives))
    return Ranker(
        fit_preferences(
            features, *_sample_preference_pairs(sample["quality"].to_numpy())
        )
    )


def train_on_judgements(
    docs: DataFrame, judgements: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Ranker:
    """Train a ranker on pairwise judgements in which `winner_id` is preferred to `loser_id`.

    Samples at most `max_rows // 2` pairs (`max_rows` documents) by hash, keeping each pair's votes
    in both directions. Judgements with equal ids, a null id or an id missing from `docs` are
    ignored. For duplicate document ids, the text that sorts first is used. Other columns are
    ignored. If there are no judgements, all strengths are 0.
    """
    winner, loser = map(F.col, PAIR_ID_COLUMNS)
    vote_counts_df = materialize(
        judgements.where(winner != loser)
        .groupBy(
            F.least(*PAIR_ID_COLUMNS).alias("one"),
            F.greatest(*PAIR_ID_COLUMNS).alias("other"),
        )
        .agg(
            F.count_if(winner < loser).alias("wins"),
            F.count_if(winner > loser).alias("losses"),
        )
    )
    known_ids = docs.select("doc_id").distinct()
    for join_key in ("one", "other"):
        vote_counts_df = materialize(
            salted_join(
                vote_counts_df, known_ids.toDF(join_key), [join_key], "left_semi"
            )
        )
    sampled_pairs_df = materialize(
        vote_counts_df.orderBy(F.xxhash64("one", "other")).limit(max_rows // 2)
    )
    sampled_ids = sampled_pairs_df.select(
        F.explode(F.array("one", "other")).alias("doc_id")
    ).distinct()
    sample, features = _collect_sample_features(docs, sampled_ids)
    pairs = sampled_pairs_df.toArrow().to_pydict()
    winners = np.searchsorted(
        sample["doc_id"].to_numpy(), pairs["one"] + pairs["other"]
    )
    losers = np.roll(winners, len(winners) // 2)
    votes = np.array(pairs["wins"] + pairs["losses"])
    return Ranker(fit_preferences(features, winners, losers, votes))


def find_best_cutoff_quantile(ranked_df: DataFrame, labels: DataFrame) -> float:
    """Return the quantile of all strengths that misclassifies the fewest labelled documents.

    Uses all labels, not just the training sample. Ties go to the cutoff closest to the midpoint of
    the tied cutoffs. Returns 0 if there are no labels.
    """
    labelled_df = salted_join(
        ranked_df.select("doc_id", "strength"), _consistent_labels(labels), ["doc_id"]
    )
    label_counts = (F.count_if(F.col("quality") == label) for label in (0, 1))
    cutoffs, (rows_below, negatives_below, positives_below) = _cumulative_counts(
        labelled_df, row_count(), *label_counts
    )
    if not negatives_below[-1]:
        return 0.0
    errors = positives_below + negatives_below[-1] - negatives_below
    best = np.flatnonzero(errors == errors.min())
    midpoint = (cutoffs[best[0]] + cutoffs[best[-1]]) / 2
    return float(
        rows_below[best[np.argmin(np.abs(cutoffs[best] - midpoint))]] / rows_below[-1]
    )


def strength_at_quantile(ranked_df: DataFrame, quantile: float) -> float:
    """Return the strength cutoff for which the fraction of rows below it is closest to `quantile`.

    Rows of equal strength always fall on the same side. Returns 0 for empty input.
    """
    cutoffs, (rows_below,) = _cumulative_counts(ranked_df, row_count())
    return float(cutoffs[np.argmin(np.abs(rows_below - quantile * rows_below[-1]))])


def with_quality_predictions(
    ranked_df: DataFrame, cutoff: float, pass_score: float = 0.7
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted`, which is 1 if the score is at least `pass_score`.

    The score is the probability of being preferred to a reference document, calibrated so that a
    strength of `cutoff` scores `pass_score`. Existing columns with these two names are overwritten.
    """
    reference_strength = cutoff - log(pass_score / (1 - pass_score))
    scored_df = ranked_df.withColumn(
        "score", 1 / (1 + F.exp(reference_strength - F.col("strength")))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= pass_score).cast("int"))


def filter_by_strength(docs: DataFrame, ranker: Ranker, cutoff: float) -> DataFrame:
    """Return rows whose text has a strength of at least `cutoff`, with all columns unchanged."""
    strength = map_values(
        docs.sparkSession, ranker.strength, text_or_empty(), pa.float64()
    )
    return docs.where(strength >= cutoff)


def _collect_sample_features(
    docs: DataFrame, sample_df: DataFrame
) -> tuple[pa.Table, np.ndarray]:
    """Collect a bounded sample and its text features to the driver, both sorted by `doc_id`."""
    vector = map_values(
        docs.sparkSession, quality_features, text_or_empty(), pa.list_(pa.float32())
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy(*sample_df.columns)
        .agg(F.min("text").alias("text"))
        .select(*sample_df.columns, vector.alias("features"))
        .toArrow()
    )
    order = np.argsort(sample["doc_id"].to_numpy())
    features = np.empty((len(sample), len(quality_features(""))), np.float32)
    for index, row in zip(np.argsort(order), sample["features"], strict=True):
        features[index] = row.values
    return sample.drop_columns("features").take(order), features


def _largest_variance(features: np.ndarray, comparison_counts: np.ndarray) -> float:
    """Return the top eigenvalue of the weighted feature covariance, which bounds the loss curvature."""
    sample_weights = (comparison_counts / comparison_counts.sum()).astype(np.float32)
    mean = sample_weights @ features
    batches = zip(
        np.array_split(features, 16), np.array_split(sample_weights, 16), strict=True
    )
    covariance = sum(
        (batch - mean).T * weights @ (batch - mean) for batch, weights in batches
    )
    return float(np.linalg.eigvalsh(covariance)[-1])


def _consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one `quality` label per document, dropping documents with conflicting labels."""
    return (
        labels.where(all_not_null("doc_id") & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where(F.col("quality") == F.col("highest"))
        .drop("highest")
    )


def _sample_preference_pairs(quality: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Randomly pair positives with negatives, using the documents in each class equally often."""
    positives = np.flatnonzero(quality == 1)
    negatives = np.flatnonzero(quality == 0)
    num_pairs = (
        PAIRS_PER_DOCUMENT * len(quality) if len(positives) and len(negatives) else 0
    )
    return np.resize(positives, num_pairs), np.random.default_rng(0).permutation(
        np.resize(negatives, num_pairs)
    )


def _cumulative_counts(
    ranked_df: DataFrame, *count_exprs: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cutoffs before, between and after the non-empty bins, and the counts below each."""
    bins = (
        ranked_df.groupBy(F.floor(F.col("strength") * BINS_PER_UNIT))
        .agg(*count_exprs)
        .collect()
    )
    if not bins:
        return np.zeros(1), np.zeros((len(count_exprs), 1))
    bin_ids, *bin_counts = np.array(sorted(bins)).T
    cutoffs = np.concatenate(
        [bin_ids[:1] - 1, (bin_ids[:-1] + 1 + bin_ids[1:]) / 2, bin_ids[-1:] + 2]
    )
    return cutoffs / BINS_PER_UNIT, np.pad(
        np.cumsum(bin_counts, axis=1), ((0, 0), (1, 0))
    )
