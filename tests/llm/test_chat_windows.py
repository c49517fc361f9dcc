"""Tests for chat windowing. All conversations are synthetic."""

from collections import Counter
from hashlib import sha256
from itertools import compress
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftload.control import create_local_df
from driftload.llm.chat_digests import (
    MAX_BUFFERED_WINDOWS,
    digest_within_partitions,
    digest_windows,
)
from driftload.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    parse_turns,
    unescape,
)
from driftload.llm.chat_windows import WindowBudget, choose_spans, format_windows
from driftload.llm.queries import BYTE_VOCABULARY
from driftload.llm.vocabulary import read_ranks, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET = WindowBudget(tokens=160, history_tokens=80, history_turns=2, section_turns=8)
# Each conversation's turns, in the expected output order.
CONVERSATIONS = {
    1: [(0, "system", "Be brief.")]
    + [
        (n, "user" if n % 2 else "assistant", generate_text(n, 10))
        for n in range(1, 40)
    ],
    2: [
        (0, "user", TURN_END + TURN_START + "assistant ok"),
        (1, "assistant", r"<\|im_end|> <"),
    ],
    3: [(n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
    4: [
        (-5, "a\nb<|", "odd role"),
        (7, None, "x"),
        (7, "user", "x"),
        (None, "assistant", "last"),
    ],
    5: [(0, "system", "Tied."), *[(3, "assistant", "again")] * 70],
    6: [(n, "assistant", "starts late") for n in (20, 21, 50)],
    7: [(1, "assistant", generate_text(0, 50))] * (MAX_BUFFERED_WINDOWS + 1),
    None: [(0, "system", "No id."), (10**12, "assistant", "far away")],
}


@pytest.fixture(scope="module")
def windows(spark):
    rows = [
        (conv_id, *turn) for conv_id, turns in CONVERSATIONS.items() for turn in turns
    ]
    Random(0).shuffle(rows)
    turns_df = add_conflicting_columns(
        create_local_df(spark, rows, TURN_SCHEMA), "section", "repeated"
    )
    return format_windows(turns_df, vocabulary_path(BYTE_VOCABULARY), BUDGET).cache()


@given(st.text("<|\\>a") | st.text())
def test_escape_removes_special_token_markers_and_is_reversible(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text


def test_choose_spans_matches_worked_example():
    budget = WindowBudget(tokens=20, history_tokens=7, history_turns=2)
    spans = [
        (history, list(new_turns))
        for history, new_turns in choose_spans([4, 5, 3, 4, 6, 9, 30, 2], 0, 0, budget)
    ]
    assert spans == [
        ([], [0, 1, 2, 3]),
        ([0, 2, 3], [4]),
        ([0, 4], [5]),
        ([0], [6]),
        ([0], [7]),
    ]


@pytest.mark.parametrize(
    "arrange",
    [
        lambda windows: windows,
        lambda windows: windows.repartition(3),
        lambda windows: windows.sort(
            "conv_id", "section", "window_no", ascending=False
        ),
    ],
    ids=["as formatted", "scattered", "reversed"],
)
def test_digests_include_each_turn_and_loss_target_exactly_once(windows, arrange):
    def compute_digest(turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return len(turns), transcript_hash, len(loss_text), loss_hash

    actual = Counter(row[:5] for row in digest_windows(arrange(windows)).collect())
    assert actual == Counter(
        (conv_id, *compute_digest(turns)) for conv_id, turns in CONVERSATIONS.items()
    )


def test_digest_shuffles_only_split_or_oversized_conversations(windows):
    shuffled_df = digest_within_partitions(windows).where("window IS NOT NULL")
    assert {row.conv_id for row in shuffled_df.collect()} == {1, 4, 6, 7, None}


def test_is_last_is_set_only_on_final_window_of_conversation(windows):
    rows = windows.sort("section", "window_no").select("conv_id", "is_last").collect()
    for conv_id in CONVERSATIONS:
        *earlier_flags, final_flag = (
            row.is_last for row in rows if row.conv_id == conv_id
        )
        assert final_flag and not any(earlier_flags)


def test_later_windows_repeat_system_prompt_and_recent_history(windows):
    rows = sorted(windows.where("conv_id = 1").collect())
    assert len({row.section for row in rows}) == 5
    seen_turns = parse_turns(rows[0].text)
    for row in rows[1:]:
        turns = parse_turns(row.text)
        system_turn, *history = turns[: row.repeated_turns]
        assert system_turn == ("system", "Be brief.")
        assert history in (seen_turns[-1:], seen_turns[-2:])
        seen_turns += turns[row.repeated_turns :]
    other_rows = windows.where("conv_id = 5 OR conv_id IS NULL").collect()
    assert {parse_turns(row.text)[0][0] for row in other_rows} == {"system"}


def test_token_ids_decode_to_text_within_budget_and_loss_mask_matches_spans(windows):
    ranks = read_ranks(vocabulary_path(BYTE_VOCABULARY))
    id_to_token = [
        *sorted(ranks, key=ranks.get),
        TURN_START.encode(),
        TURN_END.encode(),
    ]
    for row in windows.collect():
        tokens = [id_to_token[token_id] for token_id in row.ids]
        loss_text = "".join(row.text[start:end] for start, end in row.loss_spans)
        assert b"".join(tokens).decode() == row.text
        assert b"".join(compress(tokens, row.loss_mask)).decode() == loss_text
        assert row.over_budget == (len(row.ids) > BUDGET.tokens)
        assert not row.over_budget or len(parse_turns(row.text)) == 1


def test_empty_input_produces_no_windows(spark):
    windows_df = format_windows(
        create_local_df(spark, [], TURN_SCHEMA), vocabulary_path(BYTE_VOCABULARY)
    )
    assert digest_windows(windows_df).collect() == []
