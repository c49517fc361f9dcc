"""Link all 64-bit fingerprints within a Hamming distance using an anchor-point similarity join.

Based on Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce"
(2014). The anchors are the codewords of a Hamming code with covering radius 1: every word is at
most one bit from its home anchor. Each word is replicated to every anchor within the radius plus
the threshold. By the triangle inequality these include the home anchor of each of its neighbours,
so comparing an anchor's home words (residents) with all its replicas (candidates) misses no pair.

Covering all 64 bits at once would replicate a fingerprint to over 10,000 anchors at threshold 3.
But two fingerprints within 3 bits are within 1 bit on one of their halves. Each half is therefore
covered separately at threshold 1, which takes 33 replicas, still distributed over 2**27 anchors.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, combinations
from math import ceil, comb
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.control import create_local_df
from driftload.functions.aggregates import row_count
from driftload.llm.runtime import Batches, map_batches
from driftload.scratch import materialize

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
# Row limit for the broadcast probe table, which maps a word to its anchors.
MAX_PROBES = 1_000_000
# A skewed anchor is split into tiles of about this many residents by this many candidates.
TILE_SIDE = 1024
REPLICAS_PER_TASK = 2_000_000
BATCHES_PER_REDUCE = 100

EDGE_SCHEMA = pa.schema([("one", pa.int64()), ("other", pa.int64())])


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    num_parts: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges (`one`, `other`) with the same components as all pairs within `max_distance`.

    `fingerprints` is a materialized table of distinct `fingerprint` values. Each task reduces its
    pairs to one edge per fingerprint, so a dense cluster never expands into all its pairs.
    `num_parts` is the number of bit segments covered separately, by default the fewest that bring
    the per-segment threshold down to 1. It affects only the cost, not the result.
    """
    num_parts = num_parts or 1 << (max_distance // 2).bit_length()
    if FINGERPRINT_BITS % num_parts or num_parts == FINGERPRINT_BITS:
        raise ValueError(f"fingerprints cannot be covered in {num_parts} parts")
    probes = build_anchor_probes(
        FINGERPRINT_BITS // num_parts, COVERING_RADIUS + max_distance // num_parts
    )
    replica_count = (
        fingerprints.count() * num_parts * len(probes) / (FINGERPRINT_BITS // num_parts)
    )
    partitioned = _repartition_by_replica_count(
        fingerprints.select("fingerprint"), "fingerprint", replica_count
    )
    replicas = _replicate_to_anchors(partitioned, num_parts, probes)
    grids = materialize(_size_skewed_anchor_grids(replicas, tile_side))
    skewed_tile_count = grids.selectExpr("sum(rows * columns)").first()[0] or 0
    tiled = _repartition_by_replica_count(
        _assign_tiles(replicas, grids),
        "tile",
        replica_count + 2 * tile_side * skewed_tile_count,
    )

    def find_edges(batches: Batches) -> Batches:
        star_edges = (
            reduce_to_star_edges(_find_close_pairs(*tile_batch, max_distance))
            for tile_batch in _rebatch_by_tile(batches)
        )
        for edge_arrays in batched(star_edges, BATCHES_PER_REDUCE):
            yield pa.record_batch(
                list(reduce_to_star_edges(np.hstack(edge_arrays))), schema=EDGE_SCHEMA
            )

    return map_batches(tiled.sortWithinPartitions("tile"), find_edges, EDGE_SCHEMA)


def build_anchor_probes(width: int, radius: int) -> list[tuple[int, int, bool]]:
    """Return (syndrome, mask, home anchor flag) for each way to flip up to `radius` bits.

    A word's syndrome is the XOR of the positions of its set bits, and anchors are the words with
    syndrome 0. A mask therefore maps a word to an anchor if and only if their syndromes match.
    """
    if sum(comb(width, flips) for flips in range(radius + 1)) > MAX_PROBES:
        raise ValueError(
            f"too many anchors lie within {radius} of {width} bits; use more parts"
        )
    return [
        (
            reduce(xor, positions, 0),
            _to_signed(sum(1 << position for position in positions)),
            flips <= COVERING_RADIUS and 0 not in positions,
        )
        for flips in range(radius + 1)
        for positions in combinations(range(width), flips)
    ]


def reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges from each node to its connected component's minimum."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[parent[is_child]]])


def _repartition_by_replica_count(
    df: DataFrame, key: str, replica_count: float
) -> DataFrame:
    """Repartition for the expected replica count, which Spark cannot infer from the input size."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(ceil(replica_count / REPLICAS_PER_TASK), parallelism), key
    )


def _replicate_to_anchors(
    fingerprints: DataFrame, num_parts: int, probes: list[tuple]
) -> DataFrame:
    """Replicate each fingerprint to every anchor within the probe radius of one of its parts."""
    width = FINGERPRINT_BITS // num_parts
    word_mask = _to_signed((1 << width) - 1)
    words = F.array(
        *(
            F.shiftright("fingerprint", part * width).bitwiseAND(word_mask)
            for part in range(num_parts)
        )
    )
    probes_df = create_local_df(
        fingerprints.sparkSession, probes, "syndrome int, mask long, home boolean"
    )
    anchor = F.xxhash64("part", F.col("word").bitwiseXOR(F.col("mask")))
    return (
        fingerprints.select("fingerprint", F.posexplode(words).alias("part", "word"))
        .withColumn("syndrome", _syndrome(F.col("word"), width))
        .join(F.broadcast(probes_df), "syndrome")
        .select(anchor.alias("anchor"), "fingerprint", "home")
    )


def _syndrome(word: Column, width: int) -> Column:
    def parity_bit(bit_index: int) -> Column:
        parity_mask = sum(
            1 << position for position in range(width) if position >> bit_index & 1
        )
        return F.shiftleft(
            F.bit_count(word.bitwiseAND(_to_signed(parity_mask))) % 2, bit_index
        )

    return reduce(add, map(parity_bit, range(width.bit_length() - 1)))


def _size_skewed_anchor_grids(replicas: DataFrame, tile_side: int) -> DataFrame:
    """Return the grid size (`rows`, `columns`) of each anchor that is too large for one tile."""
    rows = F.greatest(F.ceil(F.count_if("home") / tile_side), F.lit(1)).alias("rows")
    columns = F.ceil(row_count() / tile_side).alias("columns")
    return replicas.groupBy("anchor").agg(rows, columns).where(F.col("columns") > 1)


def _assign_tiles(replicas: DataFrame, grids: DataFrame) -> DataFrame:
    """Assign each replica to tiles in its anchor's grid.

    A resident is replicated across one grid row and a candidate across one column, so each pair
    shares exactly one tile. Residents are also candidates, so they are compared with each other.
    """
    with_grid_size = replicas.join(grids, "anchor", "left").fillna(
        1, ["rows", "columns"]
    )

    def replicate_to_tiles(
        df: DataFrame, hash_axis: str, explode_axis: str, resident: int
    ) -> DataFrame:
        return (
            df.withColumn(
                hash_axis, F.pmod(F.xxhash64("fingerprint"), F.col(hash_axis))
            )
            .withColumn(
                explode_axis, F.explode(F.sequence(F.lit(0), F.col(explode_axis) - 1))
            )
            .select(
                F.xxhash64("anchor", "rows", "columns").alias("tile"),
                "fingerprint",
                F.lit(resident).alias("resident"),
            )
        )

    residents = replicate_to_tiles(
        with_grid_size.where("home"), "rows", "columns", resident=1
    )
    return residents.union(
        replicate_to_tiles(with_grid_size, "columns", "rows", resident=0)
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the columns of tile-sorted batches, rebatched so that no tile spans two batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _find_close_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, resident: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the resident-candidate pairs within `max_distance` in each tile.

    A pair occurs at both fingerprints' home anchors, so it is emitted only at the smaller one's.
    """
    _, starts, sizes = np.unique(tiles, return_index=True, return_counts=True)
    has_resident = np.add.reduceat(resident, starts) > 0
    has_distinct_values = np.minimum.reduceat(
        fingerprints, starts
    ) < np.maximum.reduceat(fingerprints, starts)
    pairs = [np.empty((2, 0), np.int64)]
    for tile in np.flatnonzero(has_resident & has_distinct_values):
        tile_slice = slice(starts[tile], starts[tile] + sizes[tile])
        tile_fingerprints = fingerprints[tile_slice]
        is_resident = resident[tile_slice] == 1
        residents = tile_fingerprints[is_resident]
        candidates = tile_fingerprints[~is_resident]
        distances = np.bitwise_count((residents[:, None] ^ candidates).view(np.uint64))
        rows, columns = np.nonzero(
            (distances <= max_distance) & (residents[:, None] < candidates)
        )
        pairs.append([residents[rows], candidates[columns]])
    return np.hstack(pairs)


def _to_signed(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
