"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import index_by_key, collect_records
from tests.llm.corpus import LONG_TEXT, table, with_conflicting_columns
from tillhouse.llm.chat import audit_chats, format_chats
from tillhouse.llm.chat_template import INSTRUCT_TEMPLATE, Role

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*INSTRUCT_TEMPLATE.markers, *"\\<>[]/s\n😀", "INST"]), max_size=8
).map("".join)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(INSTRUCT_TEMPLATE.roles)) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=5,
    )
)
def test_template_round_trips_arbitrary_turns(turns):
    states = [None, *(role for role, _ in turns)]
    segments = [
        segment
        for state, turn in zip(states, turns)
        for segment in INSTRUCT_TEMPLATE.emit(state, *turn)
    ]
    assert list(INSTRUCT_TEMPLATE.parse("".join(text for text, _ in segments))) == turns
    loss_text = INSTRUCT_TEMPLATE.unescape(
        "".join(text for text, loss in segments if loss)
    )
    assert loss_text == "".join(text for role, text in turns if role == "assistant")
    assert not any(
        marker in INSTRUCT_TEMPLATE.escape(text)
        for _, text in turns
        for marker in INSTRUCT_TEMPLATE.markers
    )


@pytest.mark.parametrize(
    "role",
    [
        Role("[INST]", "[/X]"),
        Role("##", "[/X]"),
        Role("[X]", "INST"),
        Role("[X]", "\n"),
    ],
)
def test_rejects_ambiguous_templates(role):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, roles={**INSTRUCT_TEMPLATE.roles, "critic": role})


def test_formats_conversation_as_single_row_with_loss_mask(spark):
    turns = [
        (1, 2, "assistant", "a\\b</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "[INST] hi"),
    ]
    (row,) = collect_records(format_chats(table(spark, turns, TURNS_SCHEMA)))
    assert (
        row["text"]
        == r"<s>[SYSTEM]Be brief.[/SYSTEM][INST][\INST] hi[/INST][ANSWER]a\\b<\/s></s>"
    )
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == [
        r"a\\b<\/s>"
    ]
    assert row["is_whole"] and row["problems"] == []


@pytest.mark.parametrize(
    "limits", [{}, {"part_turns": 1}, {"part_turns": 4, "max_chars": 30}]
)
def test_preserves_content_of_malformed_and_split_conversations(spark, limits):
    conversations = {
        1: [
            (turn, ("user", "assistant")[turn % 2], f"text {turn} </s>")
            for turn in range(-6, 40)
        ],
        2: [(0, "assistant", LONG_TEXT), (1, "user", None), (5, "user", "")],
        3: [
            (0, "user", "a"),
            (0, "user", "a"),
            (1, None, "b"),
            (2, "[INST]", "c"),
            (None, "assistant", "d"),
        ],
        None: [(0, "user", "x"), (1, "assistant", "y")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted = format_chats(
        with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)), **limits
    )
    problems = {
        (row["conv_id"], *problem.values())
        for row in collect_records(formatted)
        for problem in row["problems"]
    }
    assert problems == {
        *((2, turn, "role_order") for turn in (0, 5)),
        (2, 5, "unfinished"),
        *((3, turn, "role_order") for turn in (0, 1, 2, None)),
        *((3, turn, "turn_number") for turn in (0, None)),
    }
    audit_by_id = index_by_key(audit_chats(formatted), "conv_id")
    assert audit_by_id[None]["formatted_chars"] == len("<s>[INST]x[/INST][ANSWER]y</s>")
    for conv_id, turns in conversations.items():
        serialized_turns = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in turns
        )
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        row = audit_by_id[conv_id]
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(turns),
            hashlib.sha256(serialized_turns.encode()).hexdigest(),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(audit_chats(format_chats(table(spark, [], TURNS_SCHEMA)))) == []
    )
