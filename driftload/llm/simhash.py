"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from driftload.llm.anchors import FINGERPRINT_BITS, link_fingerprints
from driftload.llm.columns import row_digest, text_or_empty, row_struct
from driftload.llm.runtime import map_values
from driftload.operators.components import find_connected_components
from driftload.operators.skew import salted_join
from driftload.scratch import materialize

HASH_SEED = 42
# Small enough that per-bit counts fit in uint16 and very large texts are processed in chunks.
HASH_BATCH_SIZE = 50_000


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    is counted. A text with fewer than `shingle_words` words forms a single shingle, and a text with
    no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Each connected
    component is identified by its smallest non-null `doc_id`, or null if all its ids are null.
    Exact duplicates share a fingerprint, which is searched only once. Null and empty texts have
    fingerprint 0, which is linked like any other. Duplicate rows and ids are preserved. Other
    columns are ignored, and empty input gives empty output.
    """
    members = _assign_components(docs, [], shingle_words, max_distance)
    labels = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    hex_col = F.lpad(F.lower(F.hex("fingerprint")), FINGERPRINT_BITS // 4, "0").alias(
        "fingerprint"
    )
    return salted_join(members, labels, ["root"], "inner").select(
        "doc_id", hex_col, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with all columns unchanged.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by row hash, and
    identical rows are reduced to one copy.
    """
    digest = row_digest(row_struct(docs)).alias("digest")
    members = _assign_components(docs, [digest], shingle_words, max_distance)
    first_digest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))[
        "digest"
    ]
    representatives = members.groupBy("root").agg(first_digest.alias("digest"))
    # Duplicate rows are combined map-side before the shuffle, and the join reuses its partitioning.
    deduplicated = docs.select(digest, row_struct(docs).alias("row")).dropDuplicates(
        ["digest"]
    )
    return deduplicated.join(representatives, "digest", "left_semi").select("row.*")


def _assign_components(
    docs: DataFrame, extra_cols: list[Column], shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `root` (its component's lowest fingerprint)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingles need a word, and a distance cannot be negative")
    hash_fn = partial(fingerprint_of, shingle_words=shingle_words)
    fingerprint = map_values(
        docs.sparkSession, hash_fn, text_or_empty().cast("binary"), pa.int64()
    )
    hashed = materialize(
        docs.select("doc_id", *extra_cols, fingerprint.alias("fingerprint"))
    )
    edges = link_fingerprints(
        materialize(hashed.select("fingerprint").distinct()), max_distance
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = salted_join(hashed, roots, ["fingerprint"])
    return materialize(joined.withColumn("root", F.coalesce("root", "fingerprint")))
