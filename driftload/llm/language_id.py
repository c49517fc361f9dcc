"""Language identification using error-correcting output codes (ECOC).

Based on Dietterich and Bakiri (1995). Each language is assigned a codeword, and each bit is
predicted by a logistic classifier over hashed character n-grams. The large Hamming distance between
codewords makes predictions robust to a few bit errors. Decoding is loss-weighted (Escalera et al.,
2010): each bit's loss against a codeword is weighted by its training accuracy for that language.
"""

from dataclasses import dataclass
from itertools import product
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.control import create_local_df
from driftload.functions.aggregates import all_not_null
from driftload.llm.columns import text_or_empty, with_fields
from driftload.llm.runtime import map_values

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4_000
MAX_NGRAM_LENGTH = 4
HASH_BITS = 16
# Up to this many languages, use an exhaustive code with one bit per binary split of the languages.
MAX_EXHAUSTIVE_CODE_LANGUAGES = 7
RANDOM_CODE_TRIALS = 50
# Lengths, in words, of the excerpts used as training examples in addition to each full text.
EXCERPT_WORDS = (2, 5, 20)
EPOCHS = 3
LEARNING_RATE = 2.0

_LETTER = regex.compile(r"\p{L}")
_WORD = regex.compile(r"[\p{L}\p{M}]+")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

EXAMPLES_TYPE = pa.list_(
    pa.struct([("buckets", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))])
)
PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]
)


class NgramVector(NamedTuple):
    """Sparse unit vector of n-gram hash buckets and the square roots of their relative frequencies."""

    buckets: np.ndarray
    values: np.ndarray


class LanguagePrediction(NamedTuple):
    lang_pred: str
    score: float
    ambiguous: bool


@dataclass(frozen=True)
class LanguageModel:
    """ECOC classifier. `code` and `trust` have shape (languages, bits); `weights` is (buckets, bits)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def guess(self, text: str, min_score_gap: float) -> LanguagePrediction:
        if not self.languages or not _LETTER.search(text):
            return LanguagePrediction(UNDETERMINED, 0.0, True)
        return self.decode(
            _margins(self.weights, _hash_ngrams(_extract_words(text))), min_score_gap
        )

    def decode(self, margins: np.ndarray, min_score_gap: float) -> LanguagePrediction:
        """Predict the language with the lowest weighted logistic loss, given per-bit log odds."""
        losses = (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        # Two codewords differ in about half their bits, so the gap in mean loss is half the log odds.
        odds = np.exp(2 * (losses.min() - losses))
        best, second = np.sort(np.append(odds / odds.sum(), 0))[:-3:-1]
        return LanguagePrediction(
            self.languages[np.argmin(losses)],
            float(best),
            bool(best - second < min_score_gap),
        )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language, using an exhaustive code or the best of several random codes."""
    if num_languages <= MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = [
            (1, *rest) for rest in product((-1, 1), repeat=max(num_languages - 1, 0))
        ][:-1]
        return np.array(splits, np.float32).reshape(len(splits), num_languages).T
    balanced_split = np.resize(np.float32([1, -1]), num_languages)
    columns = np.tile(balanced_split[:, None], ceil(10 * log2(num_languages)))
    rng = np.random.default_rng(0)
    codes = (rng.permuted(columns, axis=0) for _ in range(RANDOM_CODE_TRIALS))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def train_language_model(
    docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LanguageModel:
    """Train a classifier on rows with a non-null `lang` and at least one letter in `text`.

    Samples at most `max_rows` documents by hash, roughly balanced across languages so that rare
    languages are learned as well as common ones.
    """
    sample_df = _balanced_sample(docs, max_rows)
    examples_col = map_values(
        docs.sparkSession, _build_examples, F.col("text"), EXAMPLES_TYPE
    )
    table = sample_df.select("lang", "draw", examples_col.alias("examples")).toArrow()
    rows = zip(
        table["lang"].to_pylist(),
        table["draw"].to_pylist(),
        table["examples"],
        strict=True,
    )
    labelled = [
        (
            language,
            NgramVector(
                *(example[name].values.to_numpy() for name in NgramVector._fields)
            ),
        )
        for language, _, examples in sorted(rows, key=lambda row: row[:2])
        for example in examples
    ]
    languages, labels = np.unique(
        [language for language, _ in labelled], return_inverse=True
    )
    examples = [ngrams for _, ngrams in labelled]
    code = build_codewords(len(languages))
    weights = _fit_bit_classifiers(examples, code[labels])
    correct_counts = np.ones_like(code)
    for label, ngrams in zip(labels, examples, strict=True):
        correct_counts[label] += code[label] * _margins(weights, ngrams) > 0
    bit_reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.tolist()), code, weights, bit_reliability)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` columns, based only on the full `text`.

    A prediction is ambiguous if the top two scores differ by less than `min_score_gap`. Ties are
    broken alphabetically by language. The result is `und` with score 0 if the text is null or has
    no letters, or if the model has no languages. Duplicate rows are preserved, and empty input
    returns an empty DataFrame. Existing columns with these three names are overwritten; all others
    are preserved.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = map_values(
        spark,
        lambda text: broadcast_model.value.guess(text, min_score_gap),
        text_or_empty(),
        PREDICTION_TYPE,
    )
    return with_fields(docs, prediction, LanguagePrediction._fields)


def _balanced_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample the lowest-hash rows per language, filtering by threshold to avoid shuffling the corpus."""
    sample_key = (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw")
    valid_df = docs.where(
        all_not_null("lang") & F.col("text").rlike(_LETTER.pattern)
    ).select(F.col("lang").cast("string"), text_or_empty().alias("text"), sample_key)
    lang_stats = (
        valid_df.groupBy("lang").agg(F.count("draw"), F.min("draw")).take(max_rows + 1)
    )
    if len(lang_stats) > max_rows:
        raise ValueError(
            f"{max_rows} training rows are fewer than the languages; allow more"
        )
    lang_stats_df = create_local_df(
        docs.sparkSession, lang_stats, "lang string, rows long, lowest double"
    )
    # Approximate rank within the language. It is exactly 0 for the first row, so no language is dropped.
    approx_rank = (F.col("draw") - F.col("lowest")) * F.col("rows")
    candidates_df = valid_df.join(F.broadcast(lang_stats_df), "lang").where(
        approx_rank * len(lang_stats) < max_rows
    )
    sample_df = (
        candidates_df.distinct().orderBy(approx_rank, "draw", "lang").limit(max_rows)
    )
    return sample_df.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "draw"
    )


def _fit_bit_classifiers(
    examples: list[NgramVector], targets: np.ndarray
) -> np.ndarray:
    """Fit one logistic classifier per column of `targets`, updating all of them in each SGD step."""
    weights = np.zeros((1 << HASH_BITS, targets.shape[1]), np.float32)
    rng = np.random.default_rng(0)
    for epoch in range(EPOCHS):
        learning_rate = LEARNING_RATE / (1 + epoch)
        for index in rng.permutation(len(examples)):
            ngrams, bits = examples[index], targets[index]
            neg_gradient = bits * np.exp(
                -np.logaddexp(0, bits * _margins(weights, ngrams))
            )
            weights[ngrams.buckets] += np.outer(
                ngrams.values, learning_rate * neg_gradient
            )
    return weights


def _margins(weights: np.ndarray, ngrams: NgramVector) -> np.ndarray:
    return ngrams.values @ weights.take(ngrams.buckets, axis=0)


def _build_examples(text: str) -> list[NgramVector]:
    words = _extract_words(text)
    rng = np.random.default_rng(len(text))
    start_limits = {
        size: len(words) - size for size in EXCERPT_WORDS if size < len(words)
    }
    excerpts = (
        words[rng.integers(limit) :][:size] for size, limit in start_limits.items()
    )
    return [_hash_ngrams(words), *map(_hash_ngrams, excerpts)]


def _extract_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _hash_ngrams(words: list[str]) -> NgramVector:
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
    buckets, counts = np.unique(
        np.concatenate(hashes) >> (32 - HASH_BITS), return_counts=True
    )
    return NgramVector(
        buckets.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)
    )
