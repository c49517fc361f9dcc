"""Predefined queries that run each corpus operator on a directory of datasets.

The directory contains `<name>.parquet` for each of:

* `documents`: `doc_id`, `text`, `lang`, `source` and `n_chars`.
* `labels`: `doc_id` and a `quality` of 0 or 1, for a subset of the documents.
* `embeddings`: `vec_id` and an `embedding`, an array of floats.
* `conversations`: `conv_id`, `turn`, `role` and `text`.

Vocabularies are loaded from the directory set by the TOKENIZER_DIR environment variable.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.byte_bpe import digest_round_trip
from driftload.llm.chat_digests import digest_windows
from driftload.llm.chat_windows import format_windows
from driftload.llm.language_id import identify_languages, train_language_model
from driftload.llm.packing import pack_chunks, estimate_shard_count
from driftload.llm.quality_ranker import (
    Ranker,
    with_quality_predictions,
    find_best_cutoff_quantile,
    strength_at_quantile,
    train_ranker,
)
from driftload.llm.quality_rules import evaluate_quality
from driftload.llm.search import quantize, top_k
from driftload.llm.secret_scan import PATTERN_KINDS, find_secrets
from driftload.llm.simhash import near_duplicate_groups
from driftload.llm.surrogates import replace_personal_data
from driftload.llm.tokenizing import WordEncoder, chunk_documents
from driftload.llm.vocabulary import vocabulary_path
from driftload.scratch import materialize
from driftload.sources.datasets import dataset_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2

# Spark config key for the secret used to generate PII surrogates. The default value is not secure.
SURROGATE_KEY_SETTING = "spark.driftload.surrogate.secret"
DEMO_SURROGATE_KEY = "demonstration only"


class CalibratedRanker(NamedTuple):
    """A trained ranker, its per-document strengths for a corpus, and the calibrated cutoff."""

    ranker: Ranker
    ranked: DataFrame
    cut: float


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def held_out() -> Column:
    """Flag the 25% of documents held out from all model training for evaluation."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return bucket.eqNullSafe(2).alias("held_out")


def get_surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)


def train_calibrated_ranker(docs: DataFrame, labels: DataFrame) -> CalibratedRanker:
    """Train a ranker on the training split and choose the cutoff quantile that best fits its labels."""
    train_labels = labels.where(~held_out())
    ranker = train_ranker(docs, train_labels)
    ranked_df = materialize(ranker.rank(docs).select("doc_id", "strength"))
    cutoff = strength_at_quantile(
        ranked_df, find_best_cutoff_quantile(ranked_df, train_labels)
    )
    return CalibratedRanker(ranker, ranked_df, cutoff)


def build_packed_chunks(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Return each document chunk with its sequence assignment and a checksum of its token ids.

    The `ids` column dominates the shuffle, so omitting it is much cheaper when only the assignments
    are needed.
    """
    encoder = WordEncoder(vocabulary_path(WORD_VOCABULARY))
    chunks = chunk_documents(docs, encoder, SEQUENCE_TOKENS, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    projected_df = chunks if with_ids else chunks.drop("ids")
    return pack_chunks(projected_df, SEQUENCE_TOKENS, estimate_shard_count(docs))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as context windows and compute digests of the content read back from them."""
    return digest_windows(format_windows(turns, vocabulary_path(BYTE_VOCABULARY)))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th embedding, by quantized inner product."""
    vector = quantize(F.col("embedding")).alias("vector")
    vectors = read_corpus(spark, sf_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


EMBEDDING_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, c.weights)]), 0)::BIGINT
            AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences."""
    return build_packed_chunks(read_corpus(spark, sf_dir), with_ids=False)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical for its language and source."""
    return evaluate_quality(read_corpus(spark, sf_dir))


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the replacement count."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark), count_as="n_replaced")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        read_corpus(spark, sf_dir), shingle_words=3, max_distance=3
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        read_corpus(spark, sf_dir), vocabulary_path(BYTE_VOCABULARY)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and pass/fail prediction."""
    docs = read_corpus(spark, sf_dir)
    labels = read_corpus(spark, sf_dir, "labels")
    calibrated = train_calibrated_ranker(docs, labels)
    return with_quality_predictions(calibrated.ranked, calibrated.cut).select(
        "doc_id", held_out(), "score", "predicted"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted on the training split."""
    docs = read_corpus(spark, sf_dir)
    predictions_df = identify_languages(
        docs, train_language_model(docs.where(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out(), "lang_pred", "score", "ambiguous"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    ranks_path = vocabulary_path(MULTILINGUAL_VOCABULARY)
    digests_df = digest_round_trip(read_corpus(spark, sf_dir), ranks_path)
    return digests_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
