"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from featuresieve.llm.chat import (
    INSTRUCTION_TEMPLATE,
    RoleFormat,
    format_chats,
    merge_parts,
    parse_turns,
)
from tests.support import make_df, get_query_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "critic",
    "0": None,
}


def round_trip_turns(turns_df, **options) -> dict:
    chats_df = merge_parts(format_chats(turns_df, **options))
    parsed_rows = chats_df.select("conv_id", parse_turns(F.col("text"))).collect()
    return {conv_id: [tuple(turn) for turn in turns] for conv_id, turns in parsed_rows}


def test_loss_mask_includes_only_assistant_responses(spark):
    rows = [
        (1, 2, "assistant", "a</s>\\"),
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "[INST]?"),
    ]
    (chat,) = merge_parts(
        format_chats(make_df(spark, rows, TURNS_SCHEMA), part_turns=2)
    ).collect()
    assert (
        chat.text
        == r"<s><<SYS>>Be kind.<</SYS>>[INST][\INST]?[/INST][ANSWER]a<\/s>\\</s>"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == [r"a<\/s>\\"]


@pytest.mark.parametrize("part_turns", [1, 3, 256])
def test_state_machine_status_is_independent_of_part_size(spark, part_turns):
    statuses = dict.fromkeys(["ua", "sua", "uata", "ua" * 400], "complete")
    statuses |= dict.fromkeys(["s", "u", "uau", "suat"], "unfinished")
    statuses |= dict.fromkeys(
        ["a", "uua", "uaaua", "usa", "uxa", "u0a", "uasua"], "invalid"
    )
    rows = [
        (sequence, n, ROLES[role], "hi")
        for sequence in statuses
        for n, role in enumerate(sequence)
    ]
    turns_df = make_df(
        spark, rows, "conv_id string, turn long, role string, text string"
    )
    parts_df = format_chats(turns_df, part_turns=part_turns)
    assert set(parts_df.select("conv_id", "status").collect()) == set(statuses.items())
    assert parts_df.agg(F.max(F.size("segments"))).first()[0] <= 3 * part_turns + 1


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = sorted(INSTRUCTION_TEMPLATE.markers)
    fragments += [*"\\\\<<[]>/$\n\U0001f600", "INST]", "SYS>>", "s>"]

    def make_random_string() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = {
        conv_id: [
            (
                rng.choice([*INSTRUCTION_TEMPLATE.roles, make_random_string()]),
                make_random_string(),
            )
            for _ in range(7)
        ]
        for conv_id in range(300)
    }
    chats[300] = [("user", "a long [text] \\ " * 100_000)]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    assert round_trip_turns(make_df(spark, rows, TURNS_SCHEMA), part_turns=3) == chats


def test_handles_nulls_ties_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, -7, None, None), (None, 1, "assistant", None), (None, 0, "user", "")]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"part": F.lit("own"), "status": F.lit(1)}
    )
    assert round_trip_turns(turns_df) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")],
        None: [("user", ""), ("assistant", "")],
    }
    assert round_trip_turns(turns_df.filter("turn = 99")) == {}


def test_custom_template_is_applied_without_python_udfs(spark, capsys):
    template = replace(
        INSTRUCTION_TEMPLATE,
        begin="",
        roles={
            "q": RoleFormat("<q>", "<end>"),
            "a": RoleFormat("<a>", "<end>", True, True),
        },
        transitions={"open": {"q": "asked"}, "asked": {"a": "shut"}, "shut": {}},
        accepting=["shut"],
    )
    turns_df = make_df(spark, [(1, 0, "q", "why"), (1, 1, "a", "so")], TURNS_SCHEMA)
    chats_df = merge_parts(format_chats(turns_df, template))
    (chat,) = chats_df.collect()
    assert (chat.status, chat.text) == ("complete", "<q>why<end><a>so<end>")
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "so",
        "<end>",
    ]
    assert "Python" not in get_query_plan(chats_df, capsys)


@pytest.mark.parametrize(
    "change",
    [
        {"begin": "[INST"},
        {"begin": "]["},
        {"reserved": ["\\n"]},
        {"accepting": ["gone"]},
    ],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)
