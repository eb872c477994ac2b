"""Chat formatting with built-in functions only.

A template declares the markers of each role, which roles are trained on, and a finite-state machine
for the order of roles. Conversations are worked on in parts of consecutive turn numbers. A part
reports where it takes the machine from every state, and only these reports meet per conversation,
so a very long conversation is spread over many tasks.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuresieve.llm.columns import column, text_or_empty

TURNS_PER_PART = 256

_REJECTED_STATE = 0
_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class RoleFormat:
    opening: str
    closing: str
    text_loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """``transitions`` maps a state and a role to the next state; its first state is the start.

    A role without a format is written as its name and its text between the three ``other_role``
    markers. Markers and ``reserved`` strings are control strings: inside a text they get a
    backslash after their first character, and a backslash is doubled.
    """

    begin: str
    roles: Mapping[str, RoleFormat]
    other_role: tuple[str, str, str]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: Collection[str]
    reserved: Collection[str] = ()

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control
            for control in {*self.markers, *self.reserved}
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for one, other in product(self.markers, repeat=2):
            ends_in_other = any(
                other.startswith(one[start:]) for start in range(1, len(one))
            )
            if ends_in_other or (one != other and other in one):
                raise ValueError(f"the markers {one!r} and {other!r} can overlap")
        targets = {
            state for moves in self.transitions.values() for state in moves.values()
        }
        if unknown := (targets | set(self.accepting)) - set(self.transitions):
            raise ValueError(
                f"the states {sorted(unknown)} are missing from the transitions"
            )

    @property
    def markers(self) -> set[str]:
        of_roles = (
            mark
            for role in self.roles.values()
            for mark in (role.opening, role.closing)
        )
        return {*of_roles, *self.other_role} | ({self.begin} - {""})


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", text_loss=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
    transitions={
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=("answered",),
    reserved=("<unk>",),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """From conv_id, turn, role and text: ``conv_id``, ``part``, ``status`` and ``segments``.

    Each segment has a ``text`` and a ``loss`` flag. The status is that of the whole conversation:
    ``complete`` if the machine accepts it, ``unfinished`` if it ends in another state, and
    ``invalid`` if a role is out of order. Conversations of every status are formatted in full.

    A null role or text is empty. Turns without a number come last, and turns with the same number
    all stay, ordered by role and text. Rows without a ``conv_id`` are one conversation. Other
    columns are ignored, and an empty table gives no rows.
    """
    number = column("turn").cast("long")
    keyed = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.floor(number / part_turns), F.lit(_LAST_PART)).alias("part"),
        number.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    parts = _collect_sorted_turns(keyed, "role", "text").join(
        _run_state_machine(_collect_sorted_turns(keyed, "role"), template).hint(
            "shuffle_hash"
        ),
        ["conversation", "part"],
    )
    begin = F.array(
        _make_segment(F.when(F.col("is_first"), template.begin).otherwise(""))
    )
    of_turns = F.flatten(
        F.transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    segments = F.filter(
        F.concat(begin, of_turns), lambda segment: segment["text"] != ""
    )
    return parts.select(
        "conversation.conv_id", "part", "status", segments.alias("segments")
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """One row per conversation, with all its ``segments`` and their concatenation as ``text``.

    Such a row has to fit in a task's memory. Keep the parts for conversations that may not.
    """
    gathered = parts.groupBy("conv_id", "status").agg(
        F.sort_array(F.collect_list(F.struct("part", "segments"))).alias("parts")
    )
    joined = gathered.select(
        "conv_id", "status", F.flatten("parts.segments").alias("segments")
    )
    return joined.withColumn("text", F.array_join("segments.text", ""))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """The role and text of each turn of a formatted text, exactly as they went in."""
    before_name, after_name, other_closing = template.other_role
    openings = _regex_alternation(role.opening for role in template.roles.values())
    closings = _regex_alternation(
        [other_closing, *(role.closing for role in template.roles.values())]
    )
    named = f"{re.escape(before_name)}(.*?){re.escape(after_name)}"
    pattern = F.lit(f"(?s)(?:({openings})|{named})(.*?)(?:{closings})")
    fields = [
        F.regexp_extract_all(formatted, pattern, group).alias(name)
        for group, name in enumerate(("opening", "name", "text"), start=1)
    ]
    role_of = _to_map_column(
        {role.opening: F.lit(name) for name, role in template.roles.items()}
    )

    def parsed(turn: Column) -> Column:
        role = F.coalesce(role_of[turn["opening"]], unescape(turn["name"]))
        return F.struct(role.alias("role"), unescape(turn["text"]).alias("text"))

    return F.transform(F.arrays_zip(*fields), parsed)


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    controls = sorted({*template.markers, *template.reserved})
    heads = "".join(sorted({re.escape(control[0]) for control in controls}))
    tails = "|".join(
        f"(?<={re.escape(mark[0])}){re.escape(mark[1:])}" for mark in controls
    )
    return F.regexp_replace(text, rf"[\\{heads}](?=(?<=\\)|{tails})", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _collect_sorted_turns(keyed: DataFrame, *fields: str) -> DataFrame:
    turns = F.sort_array(F.collect_list(F.struct("turn", *fields)))
    return keyed.groupBy("conversation", "part").agg(turns.alias("turns"))


def _run_state_machine(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """``status`` and ``is_first`` for each part. States are numbered from 1, the start."""
    numbers = {
        state: number for number, state in enumerate(template.transitions, start=1)
    }
    moves = [{}, *template.transitions.values()]
    next_states = _to_map_column(
        {
            role: F.lit(
                [numbers.get(of_state.get(role), _REJECTED_STATE) for of_state in moves]
            )
            for role in sorted({role for of_state in moves for role in of_state})
        }
    )

    def step(state: Column, role: Column) -> Column:
        return F.coalesce(next_states[role][state], F.lit(_REJECTED_STATE))

    states = F.lit(list(range(len(moves))))
    leads_to = F.transform(states, lambda state: F.aggregate("turns.role", state, step))
    reports = parts.select(
        "conversation", F.struct("part", leads_to.alias("to")).alias("report")
    )
    chained = reports.groupBy("conversation").agg(
        F.sort_array(F.collect_list("report")).alias("reports")
    )
    ended = chained.select(
        "conversation",
        F.aggregate("reports.to", F.lit(1), lambda state, to: to[state]).alias("state"),
        F.col("reports.part").alias("parts"),
    )
    status = (
        F.when(
            F.col("state").isin([numbers[state] for state in template.accepting]),
            "complete",
        )
        .when(F.col("state") == _REJECTED_STATE, "invalid")
        .otherwise("unfinished")
    )
    return ended.select(
        "conversation",
        status.alias("status"),
        F.posexplode("parts").alias("place", "part"),
    ).withColumn("is_first", F.col("place") == 0)


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    before_name, after_name, other_closing = map(F.lit, template.other_role)
    text = escape(turn["text"], template)
    of_roles = [
        F.when(
            turn["role"] == name,
            F.array(
                _make_segment(F.lit(role.opening)),
                _make_segment(text, role.text_loss),
                _make_segment(F.lit(role.closing), role.closing_loss),
            ),
        )
        for name, role in template.roles.items()
    ]
    opening = F.concat(before_name, escape(turn["role"], template), after_name)
    return F.coalesce(
        *of_roles, F.array(*map(_make_segment, (opening, text, other_closing)))
    )


def _make_segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _to_map_column(entries: Mapping[str, Column]) -> Column:
    return F.create_map(
        *(part for key, value in entries.items() for part in (F.lit(key), value))
    )


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(set(strings))))
