"""Load vocabulary files. They are read on the driver, so executors need no local copy."""

import base64
import os
import re
import sys
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import regex
import tiktoken

# Pre-tokenization pattern for byte-level BPE. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabularies are broadcast, so larger files are rejected.
MAX_FILE_BYTES = 64 * 1024 * 1024
# Limit the input per call: tiktoken slows down or fails on very long runs of one character class.
MAX_SEGMENT_CHARS = 32_768
# Tokens never span a word-to-whitespace boundary, so end segments there whenever possible.
_SEGMENT_PATTERN = re.compile(
    rf"(?s).{{1,{MAX_SEGMENT_CHARS}}}(?:\Z|(?<=\S)(?=[ \t\r\n]))|.{{{MAX_SEGMENT_CHARS}}}"
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_text(encoding="utf-8")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file into a token-to-rank mapping. The rank is also the token id."""
    lines = (line.split() for line in read_vocabulary(path).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_plain_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build an encoding without special tokens, so input text is never interpreted as one."""
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass
class PlainTokenizer:
    """Tokenizes text of any length, calling `build_plain_encoding` lazily inside the task."""

    ranks: dict[bytes, int]

    def encode(self, text: str) -> list[int]:
        """Return token ids, identical to tiktoken's unless a long run is split across segments."""
        segments = _SEGMENT_PATTERN.findall(text)
        return list(chain.from_iterable(map(self._encoding.encode_ordinary, segments)))

    @property
    def first_free_id(self) -> int:
        return self._encoding.n_vocab

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return build_plain_encoding(self.ranks)


class PreTokenizer:
    """Splits text with a pre-tokenization pattern, at the same boundaries as tiktoken.

    The `regex` package and tiktoken may use different Unicode versions. A character that only one
    of them classifies as a letter or number is matched using a placeholder of tiktoken's class.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins()
        first_mismatch = chr(min(self._stand_ins, default=sys.maxunicode))
        self._maybe_disputed = re.compile(f"[{first_mismatch}-{chr(sys.maxunicode)}]")

    def split(self, text: str) -> list[str]:
        if not self._maybe_disputed.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(text.translate(self._stand_ins))
        return [text[match.start() : match.end()] for match in matches]


@cache
def _stand_ins() -> dict[int, str]:
    characters = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    placeholders = {}
    for pattern, placeholder in ((r"\p{L}", "é"), (r"\p{N}", "0")):
        enc = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        tiktoken_chars = set(bytes(enc.encode_ordinary(characters)).decode())
        for char in tiktoken_chars.symmetric_difference(
            regex.findall(pattern, characters)
        ):
            placeholders[ord(char)] = placeholder if char in tiktoken_chars else "!"
    return placeholders
