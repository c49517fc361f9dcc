"""Text features for the quality ranker: byte class ratios, repetition and hashed word frequencies."""

import string
from collections import Counter
from itertools import pairwise
from math import log2
from operator import eq
from zlib import crc32

import numpy as np

# Byte classes whose ratios are used as features. Any other byte is treated as part of a letter.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()",
    "!?",
    "#*$%&|<>",
    "\n",
    " ",
)
# Knots for the piecewise linear encoding of each metric in [0, 1], which lets a linear model fit
# a nonlinear response.
KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1])
WORD_BUCKETS = 256

_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES]
)


def quality_features(text: str) -> np.ndarray:
    """Return a fixed-length feature vector for the full text, with all values in [0, 1]."""
    data = text.encode()
    words = data.split()
    word_counts = Counter(words)
    metrics = np.concatenate(
        [_byte_class_ratios(data), _word_features(data, words, word_counts)]
    )
    encoded_metrics = np.clip((metrics[:, None] - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    buckets = (
        np.fromiter(map(crc32, word_counts), np.int64, len(word_counts)) % WORD_BUCKETS
    )
    counts = np.bincount(
        buckets,
        np.fromiter(word_counts.values(), float, len(word_counts)),
        WORD_BUCKETS,
    )
    return np.concatenate(
        [encoded_metrics.ravel(), np.sqrt(counts / max(len(words), 1))],
        dtype=np.float32,
    )


def _byte_class_ratios(data: bytes) -> np.ndarray:
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return _BYTE_CLASS_MASKS @ counts / max(len(data), 1)


def _word_features(
    data: bytes, words: list[bytes], word_counts: Counter
) -> list[float]:
    """Return scaled word count and mean word length, plus word, bigram and line repetition ratios."""
    total = max(len(words), 1)
    lines = [line for line in data.splitlines() if line.strip()]
    return [
        log2(total) / 16,
        len(data) / total / 20,
        (len(words) - len(word_counts)) / total,
        (max(word_counts.values(), default=1) - 1) / total,
        sum(map(eq, words, words[1:])) / total,
        (total - 1 - len(set(pairwise(words)))) / total,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
