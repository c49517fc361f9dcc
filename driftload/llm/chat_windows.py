"""Split conversations into training windows that fit a token budget.

A window is a sequence of complete turns. A window that starts mid-conversation is prefixed with the
system turn and recent history as context. Repeated assistant responses are masked from the loss,
so each response is a training target in exactly one window.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.llm.chat_template import TURN_END, TURN_START, escape, encode_role
from driftload.llm.columns import text_or_empty
from driftload.llm.runtime import Rows, map_rows
from driftload.llm.vocabulary import PlainTokenizer, read_ranks

SYSTEM, ASSISTANT = "system", "assistant"
# Null turn numbers sort last.
NULL_TURN_SENTINEL = 2**63 - 1

WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window_no": pa.int64(),
        "text": pa.string(),
        "repeated_turns": pa.int32(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
        "is_last": pa.bool_(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a window and its history.

    Conversations are partitioned into sections of `section_turns` turn numbers, so that a very long
    one is formatted by multiple tasks. A window's new turns always come from a single section.
    """

    tokens: int = 2048
    history_tokens: int = 1024
    history_turns: int = 4
    section_turns: int = 2048


class Turn(NamedTuple):
    """A formatted, tokenized turn. `text_from` is the offset in `ids` where its text starts."""

    role: str
    head: str
    text: str
    ids: np.ndarray
    text_from: int
    repeated: bool


def format_windows(
    turns: DataFrame, ranks_path: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Build the training windows of each `conv_id`, sequenced by `section` and `window_no`.

    Each window has `text` and token `ids`, and its first `repeated_turns` turns are context.
    `loss_spans` (code points, end exclusive) and `loss_mask` cover only new assistant text. Turns
    are never split: one that does not fit alongside the system turn gets a window without history,
    flagged `over_budget`. `is_last` flags a conversation's final window.

    Turns are sorted by `turn`, which should be sequential, with nulls last and ties broken by role
    and text. The system turn is the first with that role. A null `role` or `text` is treated as
    empty, rows with a null `conv_id` form one conversation, and duplicate rows are separate turns.
    Other columns are ignored, and empty input gives empty output.
    """
    tokenizer_bc = turns.sparkSession.sparkContext.broadcast(
        PlainTokenizer(read_ranks(ranks_path))
    )

    def format_partition(rows: Rows) -> Iterator[tuple]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            first_row = next(section_rows)
            is_last_section = section == (first_row["last_section"] or 0)
            turn_rows = (
                row
                for row in chain([first_row], section_rows)
                if row["turn"] is not None
            )
            spans = _iter_section_windows(
                (_encode_turn(row, tokenizer_bc.value) for row in turn_rows), budget
            )
            for window_no, (span, next_span) in enumerate(
                pairwise(chain(spans, [None]))
            ):
                is_last = is_last_section and next_span is None
                yield conv_id, section, window_no, *_build_window(
                    *span, budget
                ), is_last

    sorted_turns = (
        _assign_sections(turns, budget)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    return map_rows(sorted_turns, format_partition, WINDOW_SCHEMA)


def choose_spans(
    token_counts: Sequence[int],
    first_new: int,
    system_index: int | None,
    budget: WindowBudget,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns, starting at `first_new`."""
    offsets = [0, *accumulate(token_counts)]
    while first_new < len(token_counts):
        pinned = (
            [system_index]
            if system_index is not None and system_index < first_new
            else []
        )
        available_tokens = budget.tokens - sum(token_counts[i] for i in pinned)
        history_budget = min(
            budget.history_tokens, available_tokens - token_counts[first_new]
        )
        min_start = max(
            first_new - budget.history_turns, system_index + 1 if pinned else 0
        )
        start = bisect_left(
            offsets, offsets[first_new] - history_budget, min_start, first_new
        )
        end = max(
            bisect_right(offsets, offsets[start] + available_tokens) - 1, first_new + 1
        )
        yield [*pinned, *range(start, first_new)], range(first_new, end)
        first_new = end


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to a section and replicate those that later sections need as context."""
    turn_no = F.coalesce(F.col("turn").cast("long"), F.lit(NULL_TURN_SENTINEL))
    sectioned = turns.select(
        F.col("conv_id").cast("long"),
        turn_no.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("section", F.expr(f"greatest(turn, 0) div {budget.section_turns}"))
    is_section_tail = (
        F.col("turn") % budget.section_turns
        >= budget.section_turns - budget.history_turns
    )
    history = sectioned.where(is_section_tail & (F.col("role") != SYSTEM))
    context = history.withColumn("section", F.col("section") + 1).unionByName(
        _replicate_system_turn(sectioned)
    )
    return (
        sectioned.withColumn("repeated", F.lit(False))
        .unionByName(context.withColumn("repeated", F.lit(True)))
        .unionByName(_build_last_section_markers(sectioned), allowMissingColumns=True)
    )


def _build_last_section_markers(turns: DataFrame) -> DataFrame:
    """Build `last_section` markers for the first and last sections of multi-section conversations.

    Marker rows have a null `turn`, so they sort first within their section.
    """
    return (
        turns.where(F.col("section") > 0)
        .groupBy("conv_id")
        .agg(F.max("section").alias("last_section"))
        .withColumn("section", F.explode(F.array(F.lit(0), "last_section")))
    )


def _replicate_system_turn(turns: DataFrame) -> DataFrame:
    """Replicate a conversation's system turn to each of its later sections."""
    join_key = F.struct("conv_id").alias("conversation")
    later_sections = (
        turns.where(F.col("section") > 0).select(join_key, "section").distinct()
    )
    first_turn = F.min(F.struct("turn", "text", "role", "section")).alias("first")
    system_turns = (
        turns.where(F.col("role") == SYSTEM).groupBy(join_key).agg(first_turn)
    )
    return (
        later_sections.join(system_turns, "conversation")
        .where(F.col("section") > F.col("first.section"))
        .select(
            "conversation.conv_id", "first.turn", "first.role", "first.text", "section"
        )
    )


def _encode_turn(row: dict[str, Any], tokenizer: PlainTokenizer) -> Turn:
    """Tokenize a turn. The start and end markers use the first two ids after the vocabulary."""
    header = encode_role(row["role"])
    text = escape(row["text"])
    header_ids = [tokenizer.first_free_id, *tokenizer.encode(header)]
    ids = np.array(
        [*header_ids, *tokenizer.encode(text), tokenizer.first_free_id + 1], np.int32
    )
    return Turn(
        row["role"], TURN_START + header, text, ids, len(header_ids), row["repeated"]
    )


def _iter_section_windows(
    turns: Iterable[Turn], budget: WindowBudget
) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Yield the context turns and new turns of each window in a section.

    Turns are buffered in batches because duplicate turn numbers make section length unbounded.
    """
    context: list[Turn] = []
    for batch in batched(turns, 2 * budget.section_turns):
        buffer = [*context, *batch]
        first_new = len(context) + sum(turn.repeated for turn in batch)
        system_index = next(
            (i for i, turn in enumerate(buffer) if turn.role == SYSTEM), None
        )
        for context_indices, new_indices in choose_spans(
            [len(turn.ids) for turn in buffer], first_new, system_index, budget
        ):
            yield [buffer[i] for i in context_indices], [buffer[i] for i in new_indices]
        history_start = len(buffer) - budget.history_turns
        context = [
            turn
            for i, turn in enumerate(buffer)
            if i == system_index or i >= history_start
        ]


def _build_window(
    context: list[Turn], new_turns: list[Turn], budget: WindowBudget
) -> tuple:
    turns = context + new_turns
    ids = np.concatenate([turn.ids for turn in turns])
    loss_spans = []
    loss_mask = np.zeros(len(ids), bool)
    char_offset = token_offset = 0
    for i, turn in enumerate(turns):
        start = char_offset + len(turn.head)
        if turn.role == ASSISTANT and i >= len(context):
            loss_spans.append((start, start + len(turn.text)))
            loss_mask[
                token_offset + turn.text_from : token_offset + len(turn.ids) - 1
            ] = True
        char_offset = start + len(turn.text) + len(TURN_END)
        token_offset = token_offset + len(turn.ids)
    text = "".join(turn.head + turn.text + TURN_END for turn in turns)
    return text, len(context), loss_spans, ids, loss_mask, len(ids) > budget.tokens
