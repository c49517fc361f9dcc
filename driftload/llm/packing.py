"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split. Chunks are hash-partitioned into shards, so each shard has a similar
length distribution regardless of input order. Spark sorts each shard, and its task packs the chunks
in a single streaming pass, keeping only the ids of open sequences as state.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import row_hash
from driftload.llm.columns import row_struct
from driftload.llm.runtime import Batches, prepare_session
from driftload.llm.tokenizing import ID_TYPE, TextEncoder, chunk_documents

# At a few thousand characters per document, each task sorts about 100 MB, including token ids.
DOCUMENTS_PER_SHARD = 20_000
# A sequence id holds the shard number in its high bits and a per-shard counter in this many low bits.
SEQUENCE_BITS = 32


class OpenSequences:
    """Segment tree of partially filled sequences, indexed by remaining capacity.

    Leaf r holds r if some sequence has exactly r free token slots, and 0 otherwise. Each internal
    node holds the maximum of its children, so finding the best fit takes one root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence and return the sequence index and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._most_room[1] >= length:
            remaining = self._tightest(length)
            sequence_index = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_index = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_index)
            self._refresh(remaining - length)
        return sequence_index, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Split documents with `chunk_documents` and assign the chunks to sequences with `pack_chunks`."""
    return pack_chunks(
        chunk_documents(docs, encoder, capacity, end_id),
        capacity,
        estimate_shard_count(docs),
    )


def estimate_shard_count(docs: DataFrame) -> int:
    """Choose a shard count that spreads the work but wastes little on each shard's last open sequence."""
    return max(ceil(docs.count() / DOCUMENTS_PER_SHARD), 1)


def pack_chunks(chunks: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset` (contiguous from 0).

    Existing columns with those two names are overwritten; all others are preserved. Chunks of equal
    length are ordered by row hash, so task retries are deterministic. Duplicate rows are packed
    separately, and empty input produces no sequences.
    """
    chunks = chunks.drop("sequence_id", "offset")
    sorted_df = (
        chunks.repartition(shards, row_hash(chunks))
        .sortWithinPartitions(F.desc("length"), row_hash(chunks))
        .select(
            row_struct(chunks).alias("piece"), F.spark_partition_id().alias("shard")
        )
    )
    pack_fn = partial(_pack_shard, capacity=capacity)
    output_schema = (
        sorted_df.select("piece")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    prepare_session(chunks.sparkSession)
    return sorted_df.mapInArrow(pack_fn, output_schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with `ids`, `n_tokens` (excluding padding) and `piece_offsets`.

    Each sequence is padded to `capacity` unless its length is a power of two, which can be batched
    as is. The offsets mark chunk boundaries for attention masking.
    """
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return grouped_df.select(
        "sequence_id",
        F.rpad(
            token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _pack_shard(batches: Batches, capacity: int) -> Batches:
    """Assign one shard's chunks to sequences in input order."""
    open_sequences = OpenSequences(capacity)
    for batch in batches:
        assignments = [
            open_sequences.place(length)
            for length in batch["piece"].field("length").to_pylist()
        ]
        sequence_indices, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
        base_id = batch["shard"].to_numpy().astype(np.int64) << SEQUENCE_BITS
        yield pa.record_batch(
            {
                "piece": batch["piece"],
                "sequence_id": base_id + sequence_indices,
                "offset": offsets,
            }
        )
