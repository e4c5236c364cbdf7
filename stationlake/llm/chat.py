"""Format chat conversations from a declarative template using only native Spark expressions.

A template defines a finite-state machine over roles. Each transition consumes one turn, validates
its role, and emits that role's text segments with their loss flags. Long conversations are split
into parts: each part is evaluated from every possible start state, and the results are composed.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    floor,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from stationlake.llm.columns import let, null_to_empty

_LAST_BLOCK = 2**63 - 1


@dataclass(frozen=True)
class RoleFormat:
    """A role's opening and closing markers, with loss flags for its text and closing marker."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role formatting and the allowed order of turns.

    ``transitions`` maps a state and a role to the next state; its first key is the initial state.
    Roles missing from ``roles`` are rendered by name between the three ``other_role`` markers and
    are excluded from the loss.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    begin: str = "<s>"
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        targets = {
            state for edges in self.transitions.values() for state in edges.values()
        }
        if unknown := (targets | self.accepting) - set(self.transitions):
            raise ValueError(f"States without transitions: {sorted(unknown)}")
        if len({role.opening for role in self.roles.values()}) < len(self.roles):
            raise ValueError("Each role needs an opening marker of its own.")
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs two characters or more, and no backslash.")
        for first, second in product(self.markers, repeat=2):
            overlap = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlap or (first != second and first in second):
                raise ValueError(
                    f"A text could forge {first!r} with the help of {second!r}."
                )

    @property
    def markers(self) -> list[str]:
        """All distinct control markers in the template, sorted."""
        role_markers = (
            text
            for role in self.roles.values()
            for text in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.other_role, *role_markers})


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, dropping any other columns.

    Returns one row per range of ``turns_per_part`` turn numbers, so only very long conversations
    span multiple rows. Each row has ``conv_id``, ``part`` (zero-based), ``n_parts``, ``segments``
    (structs of ``text`` and a ``loss`` flag) and the concatenated ``text``. Two more columns apply
    to the whole conversation: ``n_valid_turns`` counts the turns before the first invalid
    transition, and ``valid`` is true if all transitions are allowed and end in an accepting state.
    Invalid conversations are still formatted in full.

    Turns are sorted by number (nulls last), then by role and text. Null roles and texts are treated
    as empty strings, duplicate rows are kept as separate turns, and rows with a null ``conv_id``
    form one conversation.
    """
    block = coalesce(floor(col("turn") / turns_per_part), lit(_LAST_BLOCK))
    turns = turns.select(
        struct("conv_id", block.alias("block")).alias("key"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    validation_df = _validate(_collect_sorted_turns(turns, "turn", "role"), template)
    segments = flatten(transform("turns", lambda turn: _render_turn(turn, template)))
    segments_with_bos = array_prepend(segments, _segment(lit(template.begin), False))
    parts_df = _collect_sorted_turns(turns, "turn", "role", "text").join(
        validation_df, "key"
    )
    return parts_df.select(
        "key.conv_id",
        "part",
        "n_parts",
        "valid",
        "n_valid_turns",
        when(col("part") == 0, segments_with_bos).otherwise(segments).alias("segments"),
    ).withColumn("text", array_join("segments.text", ""))


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Double each backslash and insert a backslash after the first character of each marker."""
    marker_pattern = "|".join(map(re.escape, template.markers))
    return regexp_replace(text, rf"(?s)\\|(?={marker_pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""
    role_start, text_start, role_end = map(re.escape, template.other_role)
    openings = "|".join(re.escape(role.opening) for role in template.roles.values())
    closings = "|".join(re.escape(role.closing) for role in template.roles.values())
    turn_pattern = lit(
        rf"(?s)({openings}|{role_start}.*?{text_start})(.*?)(?:{closings}|{role_end})"
    )
    role_by_opening = _literal_map(
        {role.opening: name for name, role in template.roles.items()}
    )

    def parse_turn(opening: Column, body: Column) -> Column:
        fallback_role = unescape(
            regexp_extract(opening, rf"(?s){role_start}(.*){text_start}", 1)
        )
        role = coalesce(try_element_at(role_by_opening, opening), fallback_role)
        return struct(role.alias("role"), unescape(body).alias("text"))

    return zip_with(
        *(regexp_extract_all(text, turn_pattern, group) for group in (1, 2)), parse_turn
    )


def extract_loss_text(segments: Column) -> Column:
    """Unescape and concatenate the segments that contribute to the training loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(loss_segments, lambda segment: unescape(segment["text"])), ""
    )


def _collect_sorted_turns(turns: DataFrame, *fields: str) -> DataFrame:
    return turns.groupBy("key").agg(
        sort_array(collect_list(struct(*fields))).alias("turns")
    )


def _validate(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's ``key``, index and conversation-level validity, without reading text."""
    state_ids = {state: index for index, state in enumerate(template.transitions)}
    error_state = len(state_ids)
    transitions = array(
        *(
            _literal_map({role: state_ids[state] for role, state in edges.items()})
            for edges in (*template.transitions.values(), {})
        )
    )

    def make_accumulator(state: Column, n_accepted: Column) -> Column:
        return struct(state.alias("state"), n_accepted.cast("bigint").alias("accepted"))

    def apply_transition(acc: Column, role: Column) -> Column:
        state = coalesce(
            try_element_at(transitions[acc["state"]], role), lit(error_state)
        )
        return make_accumulator(
            state, acc["accepted"] + (state != error_state).cast("int")
        )

    def compose_runs(acc: Column, part: Column) -> Column:
        run = part["runs"][acc["state"]]
        return make_accumulator(run["state"], acc["accepted"] + run["accepted"])

    runs = transform(
        lit(list(range(error_state + 1))),
        lambda state: aggregate(
            "turns.role", make_accumulator(state, lit(0)), apply_transition
        ),
    )
    summaries = sort_array(collect_list(struct("key.block", runs.alias("runs"))))
    conversations_df = parts_df.groupBy("key.conv_id").agg(summaries.alias("parts"))
    final_states_df = conversations_df.select(
        "conv_id",
        aggregate("parts", make_accumulator(lit(0), lit(0)), compose_runs).alias("end"),
        array_size("parts").alias("n_parts"),
        col("parts.block").alias("blocks"),
    )
    return final_states_df.select(
        "*", posexplode("blocks").alias("part", "block")
    ).select(
        struct("conv_id", "block").alias("key"),
        "part",
        "n_parts",
        col("end.state")
        .isin([state_ids[state] for state in template.accepting])
        .alias("valid"),
        col("end.accepted").alias("n_valid_turns"),
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """Render a turn as three segments: opening marker, escaped text and closing marker."""
    role_start, text_start, role_end = map(lit, template.other_role)

    def build_segments(body: Column) -> Column:
        opening = concat(role_start, escape(turn["role"], template), text_start)
        segments = array(*(_segment(text, False) for text in (opening, body, role_end)))
        for name, role in template.roles.items():
            role_segments = array(
                _segment(lit(role.opening), False),
                _segment(body, role.loss),
                _segment(lit(role.closing), role.closing_loss),
            )
            segments = when(turn["role"] == name, role_segments).otherwise(segments)
        return segments

    return let(escape(turn["text"], template), build_segments)


def _segment(text: Column, loss: bool) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _literal_map(entries: Mapping[str, str | int]) -> Column:
    return create_map(*(lit(value) for entry in entries.items() for value in entry))
