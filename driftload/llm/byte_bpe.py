"""Byte-level BPE as a tree reduction, producing the same token ids as tiktoken.

Encodings form a monoid: the encodings of two adjacent spans can be joined by re-encoding only the
tokens near their boundary. A span is therefore encoded by encoding its halves and joining them,
and a new word costs one join once its halves are cached.

The stopping condition for re-encoding is provable. Call two tokens compatible if encoding their
bytes returns the same two tokens. A token list is the encoding of its bytes if and only if all
adjacent tokens are compatible: the first merge across any boundary would also occur for the two
tokens at that boundary alone. This already holds within the prefix, the re-encoded window and the
suffix, so only the window's two boundaries need checking.
"""

from hashlib import sha256
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.llm.columns import text_or_empty, with_fields
from driftload.llm.runtime import BoundedCache, map_values
from driftload.llm.vocabulary import SPLIT_PATTERN, PreTokenizer, read_ranks

type Ids = tuple[int, ...]

MATCH_MEMO_BYTES = 160 * 1024 * 1024
TREE_MEMO_BYTES = 40 * 1024 * 1024
IDS_PER_LEAF = 512

DIGEST_TYPE = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("ids_sha256", pa.string()),
        ("decoded_sha256", pa.string()),
    ]
)


class Decoder:
    """Decodes token ids by recursively decoding each half and concatenating the results."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: bytes) -> bytes:
        return self._decode(np.frombuffer(ids, "<u4"))

    def _decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= IDS_PER_LEAF:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self._decode(ids[:middle]) + self._decode(ids[middle:])


class _WindowEncodings(BoundedCache):
    """Cache that maps a window of adjacent tokens to the encoding of their bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(TREE_MEMO_BYTES)
        self._ranks = ranks
        self._tokens = Decoder(ranks).tokens

    def compute(self, key: Ids) -> Ids:
        """Merge the lowest-ranked pair, leftmost on ties, until no merges remain."""
        data = b"".join(map(self._tokens.__getitem__, key))
        ranks = self._ranks
        size = len(data)
        end_of = list(range(1, size + 2))
        start_of = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := ranks.get(data[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, boundary, end = heappop(merge_heap)
            if end_of[start] != boundary or end_of[boundary] != end:
                continue
            end_of[start], start_of[end], end_of[boundary] = end, start, None
            for candidate in ((start_of[start], start, end), (start, end, end_of[end])):
                in_bounds = candidate[0] >= 0 and candidate[2] <= size
                if (
                    in_bounds
                    and (rank := ranks.get(data[candidate[0] : candidate[2]]))
                    is not None
                ):
                    heappush(merge_heap, (rank, *candidate))
        return tuple(
            ranks[data[start:end]] for start, end in enumerate(end_of[:size]) if end
        )


class SpanTree(BoundedCache):
    """Cache of byte span encodings, each computed by joining the encodings of its halves."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(TREE_MEMO_BYTES)
        self._ranks = ranks
        self._windows = _WindowEncodings(ranks)

    def compute(self, key: bytes) -> Ids:
        if len(key) <= 1:
            return (self._ranks[key],) if key else ()
        middle = len(key) // 2
        return self.join(self[key[:middle]], self[key[middle:]])

    def join(self, left: Ids, right: Ids) -> Ids:
        """Re-encode a window at the boundary, doubling each side until both ends are compatible."""
        if not left or not right:
            return left or right
        windows = self._windows
        left_width = right_width = 1
        while True:
            prefix = left[:-left_width]
            suffix = right[right_width:]
            window = windows[left[-left_width:] + right[:right_width]]
            if (
                prefix
                and windows[boundary_pair := (prefix[-1], window[0])] != boundary_pair
            ):
                left_width *= 2
            elif (
                suffix
                and windows[boundary_pair := (window[-1], suffix[0])] != boundary_pair
            ):
                right_width *= 2
            else:
                return prefix + window + suffix


class Encoder(BoundedCache):
    """Encodes text. Tokens never span pre-tokens, so their encodings are simply concatenated."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__(MATCH_MEMO_BYTES)
        self._ranks = ranks
        self._splitter = PreTokenizer(pattern)
        self._tree = SpanTree(ranks)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self._splitter.split(text)))

    def compute(self, key: str) -> bytes:
        """Encode a pre-token, using an exact vocabulary match even if merges would not reach it."""
        data = key.encode()
        ids = (self._ranks[data],) if data in self._ranks else self._tree.compute(data)
        return pack(f"<{len(ids)}I", *ids)


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `ids`: the token ids of the full `text` as little-endian unsigned 32-bit integers.

    There are no special tokens. Null or empty text produces no ids. Rows are encoded independently,
    so duplicates are preserved and empty input gives empty output. An existing `ids` column is
    overwritten; other columns are preserved.
    """
    spark = docs.sparkSession
    encoder_bc = spark.sparkContext.broadcast(Encoder(read_ranks(ranks_path), pattern))
    ids = map_values(
        spark, lambda text: encoder_bc.value.encode(text), text_or_empty(), pa.binary()
    )
    return docs.withColumn("ids", ids)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add `decoded`: the bytes decoded from `ids`, which may end in the middle of a character.

    Null ids decode to empty bytes, and an out-of-vocabulary id raises an error. An existing
    `decoded` column is overwritten; other columns are preserved.
    """
    spark = encoded.sparkSession
    decoder_bc = spark.sparkContext.broadcast(Decoder(read_ranks(ranks_path)))
    ids = F.coalesce("ids", F.lit(b""))
    decoded = map_values(
        spark, lambda value: decoder_bc.value.decode(value), ids, pa.binary()
    )
    return encoded.withColumn("decoded", decoded)


def digest_round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `n_tokens` and SHA-256 digests of the `encode_texts` and `decode_ids` outputs.

    Both steps run in one Python worker to avoid transferring ids or bytes between processes. Null
    text is treated as empty, duplicates are preserved and empty input gives empty output. Existing
    `n_tokens`, `ids_sha256` and `decoded_sha256` columns are overwritten; others are preserved.
    """
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    codec_bc = spark.sparkContext.broadcast((Encoder(ranks, pattern), Decoder(ranks)))

    def compute_digests(text: str) -> tuple[int, str, str]:
        encoder, decoder = codec_bc.value
        ids = encoder.encode(text)
        return (
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(decoder.decode(ids)).hexdigest(),
        )

    return with_fields(
        docs,
        map_values(spark, compute_digests, text_or_empty(), DIGEST_TYPE),
        DIGEST_TYPE.names,
    )
