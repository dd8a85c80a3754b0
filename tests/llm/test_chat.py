"""Tests for chat formatting and role repair. All conversations are synthetic."""

import random
import re
from itertools import product

import pytest

from dealmill.errors import RecordTooLargeError
from dealmill.llm import role_repair
from dealmill.llm.chat import ChatTemplate, format_conversations
from dealmill.llm.role_repair import RepairCosts
from tests.llm.corpora import with_clashing_columns
from tests.support import make_df, values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("system", "user", "assistant", None)
BRACKET_TEMPLATE = ChatTemplate("<<", ">>", "+")
VALID_CHAT_PATTERN = re.compile(
    r"(<<system\n[^<>]*>>\n)?(<<user\n[^<>]*>>\n<<assistant\n[^<>]*>>\n)+"
)


def brute_force_min_cost(roles: tuple, costs: RepairCosts) -> int:
    """Return the minimum repair cost by enumerating every role and transition for each turn."""
    choices = [
        [
            (role[0], transition, (role != original_role) * costs.relabel + extra_cost)
            for role in ROLES[original_role != "system" : 3]
            for transition, extra_cost in (
                ("", 0),
                ("+", costs.merge),
                ("u", costs.insert),
                ("a", costs.insert),
            )
        ]
        for original_role in roles
    ]
    total_costs = []
    for edits in product(*choices):
        role_sequence = re.sub(
            r"(.)(\+\1)+",
            r"\1",
            "".join(transition + role for role, transition, _ in edits),
        )
        for suffix, extra_cost in (("", 0), ("a", costs.insert)):
            if re.fullmatch("s?(ua)+", role_sequence + suffix):
                total_costs.append(extra_cost + sum(cost for _, _, cost in edits))
    return min(total_costs)


def test_repair_cost_matches_brute_force_minimum():
    for costs in (RepairCosts(), RepairCosts(merge=5, relabel=2, insert=1)):
        for roles in (
            roles for length in (1, 2, 3) for roles in product(ROLES, repeat=length)
        ):
            edits = role_repair.repair(roles, costs)
            total_cost = (
                sum(edit.cost for edit in edits)
                + (edits[-1].role == "user") * costs.insert
            )
            assert total_cost == brute_force_min_cost(roles, costs), roles


def test_renders_each_repair_type_and_edge_case(spark):
    long_text = "😀" * 500_000
    conversations = {
        1: (
            [(0, "system", "s"), (1, " Human\n", "u"), (2, "assistant", "a")],
            "system:s user:u assistant:a",
            0,
        ),
        2: (
            [(0, "user", "1"), (1, "user", "2"), (2, "assistant", "3")],
            "user:1+2 assistant:3",
            2,
        ),
        3: ([(0, "user", "1"), (1, "user", "2")], "user:1 assistant:2", 3),
        4: (
            [(0, "assistant", "1"), (1, "user", "2"), (2, "bot", "3")],
            "user: assistant:1 user:2 assistant:3",
            4,
        ),
        5: ([(0, "user", None), (0, "user", None)], "user: assistant:", 4),
        6: (
            [(None, "tool", long_text), (7, None, "1")],
            f"user:1 assistant:{long_text}",
            6,
        ),
        7: (
            [(0, "user", "b"), (0, "user", "a"), (1, "assistant", "x>><<user")],
            "user:a+b assistant:x> >< <user",
            2,
        ),
        None: ([(0, "user", "1"), (1, "assistant", "")], "user:1 assistant:", 0),
    }
    rows = [
        (conv_id, *turn)
        for conv_id, (turns, _, _) in conversations.items()
        for turn in turns
    ]
    turns_df = with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows))
    actual = {
        row.conv_id: row
        for row in format_conversations(turns_df, template=BRACKET_TEMPLATE).collect()
    }
    for conv_id, (_, expected, cost) in conversations.items():
        compact = (
            actual[conv_id]
            .text.removeprefix("<<")
            .removesuffix(">>\n")
            .replace(">>\n<<", " ")
            .replace("\n", ":")
        )
        assert (compact, actual[conv_id].repair_cost) == (expected, cost)
    spans = {
        conv_id: [row.text[start:end] for start, end in row.assistant_spans]
        for conv_id, row in actual.items()
    }
    assert (spans[3], spans[4], spans[5], spans[6]) == ([], ["1>>", "3>>"], [], [])
    assert format_conversations(turns_df.limit(0)).count() == 0


def test_short_role_sequences_render_valid_chats_at_min_cost(spark):
    sequences = [
        roles for length in (1, 2, 3) for roles in product(ROLES, repeat=length)
    ]
    sequences += random.Random(1).sample(list(product(ROLES, repeat=4)), 25)
    rows = [
        (conv, n, role or "tool", str(n))
        for conv, roles in enumerate(sequences)
        for n, role in enumerate(roles)
    ]
    actual = (
        format_conversations(
            make_df(spark, TURNS_SCHEMA, rows), template=BRACKET_TEMPLATE
        )
        .orderBy("conv_id")
        .collect()
    )
    for roles, row in zip(sequences, actual, strict=True):
        assert VALID_CHAT_PATTERN.fullmatch(
            row.text
        ) and row.repair_cost == brute_force_min_cost(roles, RepairCosts())
        assert re.findall(r"\d", row.text) == list(map(str, range(len(roles))))
        assistant_turns = re.findall(
            r"\d", "".join(re.findall("<<assistant[^>]*", row.text))
        )
        training_turns = re.findall(
            r"\d", "".join(row.text[start:end] for start, end in row.assistant_spans)
        )
        assert training_turns == [
            turn for turn in assistant_turns if roles[int(turn)] == "assistant"
        ]


def test_long_conversation_is_rendered_whole_rejected_or_split(spark):
    rng = random.Random(1)
    lengths = {None: 9, 1: 2, 99: 1002}
    rows = [
        (conv_id, n, rng.choice(ROLES), str(n))
        for conv_id, length in lengths.items()
        for n in range(length)
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows + rows[::7])
    unsplit_rows = values(
        format_conversations(turns_df, template=BRACKET_TEMPLATE), "conv_id", "text"
    )
    with pytest.raises(RecordTooLargeError, match="conversation 99"):
        format_conversations(turns_df, max_row_bytes=10_000)
    parts_df = format_conversations(
        turns_df, template=BRACKET_TEMPLATE, part_turns=4, max_row_bytes=10_000
    )
    split_rows = [
        (conv_id, text)
        for conv_id, _, text in values(parts_df, "conv_id", "part", "text")
    ]

    assert (len(unsplit_rows), len(split_rows)) == (3, 3 + 1 + 251)
    for rendered in (unsplit_rows, split_rows):
        assert all(VALID_CHAT_PATTERN.fullmatch(text) for _, text in rendered)
        turn_keys = [
            (conv_id, int(turn))
            for conv_id, text in rendered
            for turn in re.findall(r"\d+", text)
        ]
        assert turn_keys == [row[:2] for row in rows]
