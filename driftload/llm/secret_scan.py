"""Detect secrets using regex patterns and tokenizer compression ratio.

A vocabulary trained on real text encodes words and identifiers as a few long tokens, but needs
almost one token per character for a random string. This separates them where entropy cannot:
`getUserProfileSettings` has as many distinct characters as an API key.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from driftload.llm.columns import text_or_empty
from driftload.llm.runtime import map_values
from driftload.llm.vocabulary import PlainTokenizer, read_ranks

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile("[0-9a-f]{24,}")

# Strings that look random but are public by design: digests, UUIDs, ULIDs and content addresses.
KNOWN_DIGEST = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?i:(?:0x)?(?:[0-9a-f]{40} | [0-9a-f]{56} | (?:[0-9a-f]{32}){1,4})
            | [0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
        | sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}
        | [0-7][0-9A-HJKMNP-TV-Z]{25}
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
# Words and numbers, joined by separators or in camel case: names, paths, dates and long numbers.
IDENTIFIER = re.compile(
    r"""(?:[+/_-]++ | (?:[0-9]++
        | (?:[A-Z]{1,16}+ | [A-Za-z][a-z]{0,30}+(?:[A-Z][a-z]{2,30}+)*+)[0-9]{0,4}+
    )(?![A-Za-z0-9]))++""",
    re.VERBOSE,
)
BASE64_DATA_MARKER = ";base64,"

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass
class SecretScanner:
    """Scans text for known secret patterns and random-looking strings.

    A string of at least `min_length` characters is considered random if its average token length
    is below `chars_per_token`.
    """

    tokenizer: PlainTokenizer
    min_length: int = 20
    chars_per_token: float = 1.9

    def spans(self, text: str) -> list[Span]:
        pattern_spans = list(_find_pattern_secrets(text))
        covered = bytearray(len(text))
        for span in pattern_spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        random_spans = [
            Span(RANDOM_KIND, start, end)
            for start, end in self._random_strings(text)
            if not all(covered[start:end])
        ]
        return sorted(pattern_spans + random_spans, key=lambda span: span.start)

    def _random_strings(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._runs.finditer(text):
            candidate = KNOWN_DIGEST.sub("", match[1])
            if (
                len(candidate) >= self.min_length
                and not IDENTIFIER.fullmatch(candidate)
                and not text.endswith(BASE64_DATA_MARKER, 0, match.start())
                and self._efficiency(candidate) < self.chars_per_token
            ):
                yield match.span()

    def _efficiency(self, string: str) -> float:
        return len(string) / len(self.tokenizer.encode(string))

    @cached_property
    def _runs(self) -> re.Pattern:
        return re.compile(
            f"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{{{self.min_length},}})={{0,2}}"
        )


def find_secrets(
    docs: DataFrame, ranks_path: str, min_length: int = 20, chars_per_token: float = 1.9
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each secret in `text`.

    Three kinds are detected by regex and may overlap: `assign` (a value assigned to a name like
    `password`), `access` (a cloud access key) and `hex`. The `random` kind covers any other string
    that the tokenizer compresses poorly, except known digests, identifiers and embedded files.
    Offsets are in code points, and `end` is exclusive. Spans are sorted by start, then by kind in
    the order listed above.

    Null or empty text has no spans. Each row is scanned in full and independently, so duplicate
    rows are preserved and empty input gives empty output. An existing `secrets` column is
    overwritten; all other columns are unchanged.
    """
    spark = docs.sparkSession
    scanner = SecretScanner(
        PlainTokenizer(read_ranks(ranks_path)), min_length, chars_per_token
    )
    scanner_bc = spark.sparkContext.broadcast(scanner)
    spans = map_values(
        spark, lambda text: scanner_bc.value.spans(text), text_or_empty(), SPANS_TYPE
    )
    return docs.withColumn("secrets", spans)


def _find_pattern_secrets(text: str) -> Iterator[Span]:
    assignments = (
        m for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED_VALUE_LENGTH
    )
    matches_per_kind = (assignments, ACCESS_KEY.finditer(text), HEX_RUN.finditer(text))
    for kind, matches in zip(PATTERN_KINDS, matches_per_kind, strict=True):
        yield from (Span(kind, *match.span()) for match in matches)
