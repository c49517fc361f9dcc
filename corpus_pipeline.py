"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that deduplication never keeps a low-quality copy. PII is replaced
once the set of documents is final, and tokens are packed once the text is final.

Each stage takes a session, the output of the previous stage, and the directory of the datasets
described in `driftload.llm.queries`. All stages but the last preserve their input columns. The
first stage drops null and empty texts, and the third drops duplicate rows.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.packing import assemble_sequences
from driftload.llm.quality_ranker import filter_by_strength
from driftload.llm.quality_rules import drop_outliers
from driftload.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    train_calibrated_ranker,
    build_packed_chunks,
    read_corpus,
    get_surrogate_key,
)
from driftload.llm.simhash import drop_near_duplicates
from driftload.llm.surrogates import replace_personal_data
from driftload.scratch import materialize, create_scratch_folder, scratch_scope
from driftload.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers by language and source."""
    return drop_outliers(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the ranker scores as low quality.

    The ranker and its threshold are fitted on the raw corpus. Rule-based filtering leaves too few
    negative examples to train on, and a quantile of the filtered corpus would drop good documents.
    """
    raw_docs = read_corpus(spark, sf_dir)
    labels = read_corpus(spark, sf_dir, "labels")
    calibrated = train_calibrated_ranker(raw_docs, labels)
    return filter_by_strength(docs, calibrated.ranker, calibrated.cut)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`."""
    pseudonymized_df = replace_personal_data(docs, get_surrogate_key(spark))
    return pseudonymized_df.withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks, each with its token ids and position in a packed sequence."""
    return build_packed_chunks(docs, with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", near_duplicates),
    ("pii", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized in the shared scratch directory before the next stage
    starts, and the intermediate data used to produce it is then deleted.
    """
    docs = read_corpus(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "folder", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    with scratch_scope():
        chunks = run(build_session(), args.folder)
        assemble_sequences(chunks, SEQUENCE_TOKENS, END_OF_DOCUMENT).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
