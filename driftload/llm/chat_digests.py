"""Compute conversation digests from windows to verify that formatting lost and added nothing."""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.llm.chat_template import parse_turns, unescape
from driftload.llm.chat_windows import WINDOW_SCHEMA
from driftload.llm.runtime import Rows, map_rows

WINDOW_KEY_COLUMNS = ("conv_id", "section", "window_no")
WINDOW_CONTENT_COLUMNS = ("text", "repeated_turns", "loss_spans", "is_last")
# Maximum number of windows a task buffers while checking for a complete conversation.
MAX_BUFFERED_WINDOWS = 256

DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
DIGEST_SCHEMA = pa.schema([WINDOW_SCHEMA.field("conv_id"), ("digest", DIGEST_TYPE)])
PARTIAL_DIGEST_SCHEMA = pa.schema(
    [
        *map(WINDOW_SCHEMA.field, WINDOW_KEY_COLUMNS),
        ("window", pa.struct(map(WINDOW_SCHEMA.field, WINDOW_CONTENT_COLUMNS))),
        ("digest", DIGEST_TYPE),
    ]
)


def digest_windows(windows: DataFrame) -> DataFrame:
    """Compute each conversation's digests from its windows, for reconciliation with the source.

    `turns_sha256` hashes the role, a newline, the text and a newline of every non-context turn.
    `loss_sha256` and `loss_chars` cover the unescaped text within the loss spans.

    Windows may be in any order. A conversation that is contiguous within a partition, as nearly all
    are after formatting, is hashed map-side. The remaining windows are shuffled. Hashing depends on
    order, so each such conversation then streams through a single task, one window at a time.
    """
    sorted_df = (
        digest_within_partitions(windows)
        .repartition("conv_id")
        .sortWithinPartitions(*WINDOW_KEY_COLUMNS)
    )
    return map_rows(sorted_df, _finalize_digests, DIGEST_SCHEMA).select(
        "conv_id", "digest.*"
    )


def digest_within_partitions(windows: DataFrame) -> DataFrame:
    """Emit a `digest` per contiguous, ordered conversation and pass through each other `window`."""
    packed = windows.select(
        *WINDOW_KEY_COLUMNS, F.struct(*WINDOW_CONTENT_COLUMNS).alias("window")
    )
    return map_rows(packed, _digest_complete_conversations, PARTIAL_DIGEST_SCHEMA)


def _digest_complete_conversations(rows: Rows) -> Iterator[tuple]:
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        for batch in batched(conv_rows, MAX_BUFFERED_WINDOWS):
            if _is_complete_conversation(batch):
                yield conv_id, None, None, None, _compute_digest(batch)
            else:
                yield from (
                    (*itemgetter(*WINDOW_KEY_COLUMNS, "window")(row), None)
                    for row in batch
                )


def _finalize_digests(rows: Rows) -> Iterator[tuple]:
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        first_row = next(conv_rows)
        yield conv_id, first_row["digest"] or _compute_digest(
            chain([first_row], conv_rows)
        )


def _is_complete_conversation(rows: Sequence[dict[str, Any]]) -> bool:
    window_keys = [(row["section"], row["window_no"]) for row in rows]
    return rows[-1]["window"]["is_last"] and window_keys == [
        (0, i) for i in range(len(rows))
    ]


def _compute_digest(rows: Rows) -> dict[str, Any]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in map(itemgetter("window"), rows):
        for role, text in parse_turns(window["text"])[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    values = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
    return dict(zip(DIGEST_TYPE.names, values, strict=True))
