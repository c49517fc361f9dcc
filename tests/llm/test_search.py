from random import Random

import pytest
from pyspark.sql import functions as F

from driftload.control import create_local_df
from driftload.llm.search import quantize, top_k
from tests.llm.corpus import add_conflicting_columns

SPARSE_VECTOR_SCHEMA = "vec_id long, vector array<struct<term: long, weight: long>>"


def brute_force_top_k(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        weights = dict(query)
        ranked = sorted(
            (-sum(weight * weights.get(term, 0) for term, weight in vector), vec_id)
            for vec_id, vector in candidates
            if vec_id not in (None, query_id) and vector is not None
        )
        hits += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(ranked[:k])
        ]
    return sorted(hits)


@pytest.mark.parametrize(("k", "rows_per_tile"), [(5, 7), (200, 1000)])
def test_top_k_matches_brute_force_regardless_of_tile_size(spark, k, rows_per_tile):
    rng = Random(1)
    rows = [
        (n, [(term, rng.randint(-2, 2)) for term in rng.sample(range(9), n % 4)])
        for n in range(80)
    ]
    queries = [*rows[::5], (5, [(2**40, 3), (1, 1)])]
    candidates = [
        *rows,
        *[rows[3]] * 30,
        (None, [(1, 9)]),
        (90, None),
        (91, [(2**40, 2**40)]),
    ]
    hits_df = top_k(
        create_local_df(
            spark, [*queries, queries[1], (None, []), (7, None)], SPARSE_VECTOR_SCHEMA
        ),
        add_conflicting_columns(
            create_local_df(spark, candidates, SPARSE_VECTOR_SCHEMA),
            "score",
            "rank",
            "shard",
            "copies",
        ),
        k,
        rows_per_tile,
    )
    assert sorted(map(tuple, hits_df.collect())) == brute_force_top_k(
        queries, candidates, k
    )


def test_empty_queries_or_candidates_return_no_hits(spark):
    non_empty_df, empty_df = (
        create_local_df(spark, rows, SPARSE_VECTOR_SCHEMA)
        for rows in ([(1, [(1, 1)])], [])
    )
    assert (
        top_k(non_empty_df, empty_df).union(top_k(empty_df, non_empty_df)).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf"), 1.0]]
    rows = [(vector,) for vector in [[0.5, 0.0001, -0.0001], [], *invalid_vectors]]
    df = create_local_df(spark, rows, "embedding array<float>")
    actual = [row[0] for row in df.select(quantize(F.col("embedding"))).collect()]
    assert actual == [[(0, 512), (2, -1)], [], None, None, None, None]
