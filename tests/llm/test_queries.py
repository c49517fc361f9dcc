"""Tests for the predefined queries and the pipeline, run against a stored corpus."""

from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driftload.llm import queries
from driftload.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_column_by_id(folder, table, column):
    data = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column], strict=True))


def test_embedding_neighbours_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.EMBEDDING_NEIGHBOURS_SQL).fetchall()
    assert sorted(queries.embedding_neighbours(spark, folder).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("query", "guess", "table", "truth"),
    [
        (queries.quality_scores, "predicted", "labels", "quality"),
        (queries.document_languages, "lang_pred", "documents", "lang"),
    ],
)
def test_models_are_accurate_on_held_out_documents(
    spark, folder, query, guess, table, truth
):
    rows = query(spark, folder).collect()
    labels = read_column_by_id(folder, table, truth)
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(folder, "documents", "lang")
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        sum(row[guess] == labels[row.doc_id] for row in eval_rows)
        >= 0.97 * len(eval_rows)
        > 0
    )


def test_each_pipeline_stage_produces_expected_output(spark, folder):
    quality = read_column_by_id(folder, "labels", "quality")
    texts = read_column_by_id(folder, "documents", "text")
    high_quality_ids = {
        n for n, label in quality.items() if label and len(texts[n].split()) >= 50
    }
    longest_id = max(high_quality_ids, key=lambda n: len(texts[n]))
    # Add two copies of a near-duplicate containing a synthetic email address.
    near_duplicate = texts[longest_id] + " kim@example.org"
    extra_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, near_duplicate, near_duplicate],
        [None] * len(EDGE_CASE_TEXTS) + [-1, -1],
    )
    input_df = queries.read_corpus(spark, folder).unionByName(
        extra_df, allowMissingColumns=True
    )
    results = [
        add_conflicting_columns(input_df, "kept", "strength", "digest", "row", "length")
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    _, _, filtered_ids, deduplicated_ids, pseudonymized_ids, sequence_doc_ids = (
        [row.doc_id for row in result.select("doc_id").collect()] for result in results
    )
    assert len(high_quality_ids & set(filtered_ids)) >= 0.97 * len(high_quality_ids)
    assert not any(
        doc_id is None or quality.get(doc_id) == 0 for doc_id in filtered_ids
    )
    assert deduplicated_ids.count(-1) == 1 and longest_id not in deduplicated_ids
    assert len({texts.get(doc_id) for doc_id in deduplicated_ids}) == len(
        deduplicated_ids
    )
    assert (
        sorted(pseudonymized_ids)
        == sorted(deduplicated_ids)
        == sorted(set(sequence_doc_ids))
    )
    has_pii_or_stale_length = F.col("text").contains("example.") | (
        F.col("n_chars") != F.length("text")
    )
    assert results[-2].where(has_pii_or_stale_length).isEmpty()


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_corpus(spark, folder, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    assert spark.read.parquet(str(tmp_path / "sequences")).select("ids").collect() == []
