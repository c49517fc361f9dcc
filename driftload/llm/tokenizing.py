"""Tokenize documents and split long ones into context-window-sized chunks."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftload.llm.columns import text_or_empty
from driftload.llm.runtime import Batches, BoundedCache, map_batches, iter_slices
from driftload.llm.vocabulary import read_vocabulary

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
WORD_CACHE_BYTES = 128 * 1024 * 1024
WORDS_PER_CALL = 512

CHUNK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary())]
)


class TextEncoder:
    """Encodes whole texts with a `tokenizers` tokenizer file, without adding special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(read_vocabulary(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


class WordEncoder(TextEncoder):
    """A `TextEncoder` with a per-word cache, for tokenizers that discard whitespace.

    These encode each word independently, so caching gives the same ids several times faster.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._known = BoundedCache(WORD_CACHE_BYTES)
        probe = pa.array([" It's  two words,\n\nor three.\t"])
        if self.encode(probe) != super().encode(probe):
            raise ValueError(f"{path} does not drop white space; use a TextEncoder")

    def encode(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _ids_of(self, words: list[str]) -> pa.Array:
        ids = list(map(self._known.get, words))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for indices in batched(cache_misses, WORDS_PER_CALL):
            encoded = self._encode_words([words[index] for index in indices])
            for index, token_ids in zip(indices, encoded, strict=True):
                ids[index] = token_ids
                self._known.remember(words[index], token_ids)
        return pa.array(ids, pa.binary())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode a batch of words in one call, then split the ids by word using token offsets."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        word_ends = np.cumsum([len(word) + 1 for word in words])
        ends = (np.searchsorted(token_starts, word_ends) * ID_TYPE.itemsize).tolist()
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def chunk_documents(
    docs: DataFrame, encoder: TextEncoder, window: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into chunks of `window` tokens.

    Only a document's last chunk may be shorter. Each chunk has `doc_id`, `start` (its token offset
    in the document), `length`, `doc_tokens` and `ids`. Null or empty text yields one chunk with
    only `eos_id`. Every row is a separate document, even if its `doc_id` is null or duplicated.
    Other columns are ignored.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_slices(batch["text"]):
                chunks = [
                    chunk
                    for ids in broadcast_encoder.value.encode(texts)
                    for chunk in _iter_chunks(next(doc_ids), ids + eos_bytes, window)
                ]
                yield pa.record_batch(
                    list(zip(*chunks, strict=True)), schema=CHUNK_SCHEMA
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(texts, chunk_batches, CHUNK_SCHEMA)


def _iter_chunks(doc_id: int | None, ids: bytes, window: int) -> Iterator[tuple]:
    id_size = ID_TYPE.itemsize
    token_count = len(ids) // id_size
    for start in range(0, token_count, window):
        end = min(start + window, token_count)
        yield doc_id, start, end - start, token_count, ids[
            start * id_size : end * id_size
        ]
