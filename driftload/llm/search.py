"""Exact top-k inner product search with term-at-a-time scoring.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. For each
tile (a block-shard pair), a task builds an inverted index of the shard. Each query accumulates the
weighted postings of its terms into a dense score array, and a partial sort selects the shard's top
k. The per-shard results are then merged for each query. Nothing is broadcast, and the full set of
query-candidate pairs is never materialized as rows.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from driftload.functions.aggregates import all_not_null, row_count
from driftload.llm.runtime import prepare_session

ROWS_PER_TILE = 8192

_HIT_COLUMNS = ("query_id", "query_hash", "vec_id", "score")


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize a dense vector to a sparse one: `term` is the index, `weight` is floor(scale * x).

    The result is null if the vector is null or has a null or non-finite component.
    """
    entries = F.transform(
        embedding,
        lambda x, position: F.struct(
            position.cast("long").alias("term"),
            F.floor(x.cast("double") * scale).alias("weight"),
        ),
    )
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.filter(entries, lambda entry: entry["weight"] != 0))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and a sparse `vector`, an array of integer `term` and `weight`.
    Other columns are ignored. Ties go to the smaller `vec_id`, and a query never matches its own id.

    Rows with a null id or vector are skipped. Vectors with no terms in common, including empty
    ones, score 0 and are ranked normally. Each copy of a duplicate candidate gets its own rank.
    Queries are deduplicated, but distinct queries that share an id are ranked separately. If either
    input is empty, so is the result. An error is raised if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_blocks, n_shards = (
        max(ceil(df.count() / rows_per_tile), 1) for df in (queries, candidates)
    )
    query_tiles = _group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    candidate_tiles = _group_by_tile(candidates, "shard", n_shards, "block", n_blocks)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k)

    prepare_session(queries.sparkSession)
    schema = ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    hits = query_tiles.cogroup(candidate_tiles).applyInArrow(search, schema)
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def _group_by_tile(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> GroupedData:
    """Hash-partition distinct rows along one tile axis and replicate them along the other."""
    vector = F.col("vector").cast("array<struct<term: long, weight: long>>")
    return (
        df.where(all_not_null("vec_id", "vector"))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .agg(row_count().alias("copies"))
        .withColumn("hash", F.xxhash64("vec_id", "vector"))
        .withColumn(partition_col, F.pmod("hash", F.lit(n_partitions)).cast("int"))
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))
        .groupBy("block", "shard")
    )


class _InvertedIndex:
    """A shard's inverted index, mapping each term to its postings (row indices and weights)."""

    def __init__(self, vectors: pa.ChunkedArray):
        offsets, terms, weights = _unpack_sparse_vectors(vectors)
        self._row_count = len(vectors)
        self._heaviest = np.abs(weights.astype(float)).max(initial=0)
        order = np.argsort(terms, kind="stable")
        rows = np.repeat(np.arange(self._row_count), np.diff(offsets))
        unique_terms, starts = np.unique(terms[order], return_index=True)
        postings = (np.split(values[order], starts)[1:] for values in (rows, weights))
        self._by_term = dict(
            zip(unique_terms.tolist(), zip(*postings, strict=True), strict=True)
        )

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if np.abs(weights.astype(float)).sum() * self._heaviest >= 2.0**63:
            raise OverflowError("an inner product might not fit in 64 bits")
        scores = np.zeros(self._row_count, np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            if term in self._by_term:
                rows, row_weights = self._by_term[term]
                np.add.at(scores, rows, weight * row_weights)
        return scores


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        copies = np.minimum(shard["copies"].to_numpy(), k)
        inverted_index = _InvertedIndex(shard["vector"])
        offsets, terms, weights = _unpack_sparse_vectors(block["vector"])
        queries = zip(
            block["vec_id"].to_pylist(), block["hash"].to_pylist(), strict=True
        )
        for i, (query_id, query_hash) in enumerate(queries):
            query_slice = slice(offsets[i], offsets[i + 1])
            scores = inverted_index.scores(terms[query_slice], weights[query_slice])
            candidate_indices = np.flatnonzero(ids != query_id)
            best = candidate_indices[_top_k_indices(scores[candidate_indices], k)]
            best = np.repeat(best, copies[best])
            hits.append(
                np.broadcast_arrays(query_id, query_hash, ids[best], scores[best])
            )
    return pa.table(list(np.hstack(hits)), names=_HIT_COLUMNS)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, unordered. Ties go to the lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > threshold)
    tied = np.flatnonzero(scores == threshold)
    return np.concatenate([above, tied[: k - len(above)]])


def _unpack_sparse_vectors(
    vectors: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors in CSR layout: row offsets, then the flattened terms and weights."""
    list_array = vectors.combine_chunks()
    offsets = list_array.offsets.to_numpy()
    terms, weights = list_array.flatten().flatten()
    return offsets - offsets[0], terms.to_numpy(), weights.to_numpy()
