"""Tests for chat formatting: expected segments, the role state machine and exact round trips.

All conversation turns are synthetic.
"""

import random
import re
from dataclasses import replace
from itertools import groupby, product

import pytest
from pyspark.sql.functions import array_size, col

from stationlake.llm.chat import (
    INSTRUCTION_TEMPLATE,
    RoleFormat,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from tests.llm.samples import make_df, collect_sorted_rows, with_clashing_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def make_turns_df(spark, rows):
    return make_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def collect_turns_and_loss_text(formatted_df):
    """Map each conversation ID to its parsed turns and the text included in the training loss."""
    parts_df = formatted_df.select(
        "conv_id", "part", parse_turns(col("text")), extract_loss_text(col("segments"))
    )
    parts_by_id = {
        conv_id: list(parts)
        for conv_id, parts in groupby(
            collect_sorted_rows(parts_df), key=lambda part: part[0]
        )
    }
    return {
        conv_id: (
            [tuple(turn) for part in parts for turn in part[2]],
            "".join(part[3] for part in parts),
        )
        for conv_id, parts in parts_by_id.items()
    }


def test_segments_follow_the_template(spark):
    rows = [
        (1, 2, "assistant", "a</s>\\"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "[INST]?"),
    ]
    row = format_conversations(make_turns_df(spark, rows)).first()
    assert (
        row.text == r"<s>[SYS]Be brief.[/SYS][INST][\INST]?[/INST][REPLY]a<\/s>\\</s>"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["a<\\/s>\\\\"]
    assert (row.part, row.n_parts, row.valid, row.n_valid_turns) == (0, 1, True, 3)


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_state_machine_accepts_only_valid_role_sequences(spark, turns_per_part):
    sequences = [
        "".join(sequence)
        for size in range(1, 6)
        for sequence in product(ROLES, repeat=size)
    ]
    rows = [
        (conv_id, turn, ROLES[role], "hi")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    full_pattern = re.compile("s?ua([ut]a)*")
    prefix_pattern = re.compile("s?(u(a[ut])*a?)?")
    assert collect_sorted_rows(
        formatted_df.filter("part = 0"), "conv_id", "valid", "n_valid_turns"
    ) == [
        (
            conv_id,
            bool(full_pattern.fullmatch(sequence)),
            prefix_pattern.match(sequence).end(),
        )
        for conv_id, sequence in enumerate(sequences)
    ]


def test_text_with_control_markers_round_trips(spark):
    rng = random.Random(1)
    markers = INSTRUCTION_TEMPLATE.markers
    fragments = [
        *markers,
        *(m[:2] for m in markers),
        *(m[2:] for m in markers),
        *"\\\\\n$[<😀",
        "$1",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (rng.choice([*ROLES.values(), generate_text()]), generate_text())
            for _ in range(7)
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    assert collect_turns_and_loss_text(
        format_conversations(make_turns_df(spark, rows), turns_per_part=3)
    ) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "[INST] \\ " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, -5, None, "first"),
        (None, 0, "assistant", long_text),
    ]
    turns_df = with_clashing_columns(
        make_turns_df(spark, rows), "part", "turns", "segments"
    )
    replies = [("assistant", text) for text in "aab"]
    assert collect_turns_and_loss_text(format_conversations(turns_df)) == {
        1: ([("", "first"), ("user", ""), *replies, ("user", "last")], "aab"),
        None: ([("assistant", long_text)], long_text),
    }


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, turn, ROLES["ua"[turn % 2]], "hi") for turn in range(3_000)]
    formatted_df = format_conversations(
        make_turns_df(spark, rows), turns_per_part=1_000
    )
    sizes_df = formatted_df.select("part", "n_parts", "valid", array_size("segments"))
    assert collect_sorted_rows(sizes_df) == [
        (0, 3, True, 3_001),
        (1, 3, True, 3_000),
        (2, 3, True, 3_000),
    ]


def test_template_can_include_end_marker_in_loss(spark):
    roles = {
        **INSTRUCTION_TEMPLATE.roles,
        "assistant": RoleFormat("<a>", "</s>", True, True),
    }
    turns_df = make_turns_df(spark, [(1, 0, "user", "?"), (1, 1, "assistant", "!")])
    formatted_df = format_conversations(
        turns_df, replace(INSTRUCTION_TEMPLATE, roles=roles)
    )
    assert collect_sorted_rows(
        formatted_df.select(extract_loss_text(col("segments")))
    ) == [("!</s>",)]


@pytest.mark.parametrize(
    "change",
    [{"begin": "##"}, {"begin": "<"}, {"begin": "INST"}, {"accepting": {"nowhere"}}],
)
def test_rejects_ambiguous_or_invalid_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_turns_df(spark, [])).count() == 0
