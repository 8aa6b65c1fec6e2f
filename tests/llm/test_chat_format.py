"""Tests for role repair (against brute force) and chat rendering (against expected text). All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby, product

import pytest

from clickmill.llm.chat_format import ChatTemplate, format_chats
from clickmill.llm.role_repair import RepairCosts
from tests.comparing import assert_same_rows
from tests.llm.made_up import TURNS_SCHEMA, add_conflicting_columns
from tests.made_up import table

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}
MINIMAL_TEMPLATE = ChatTemplate("<{role}>", "|", "+")


def brute_force_min_cost(conversation: str, costs: RepairCosts) -> float:
    """Return the minimum cost over all relabel, merge and insert sequences that produce a valid conversation."""
    insertions = [
        "".join(roles) for count in range(3) for roles in product("sua", repeat=count)
    ]
    prefix_costs = {"": 0.0}
    for original_role in conversation:
        candidates = []
        for (prefix, cost), role in product(prefix_costs.items(), "sua"):
            base_cost = cost + costs.relabel * (role != original_role)
            candidates += [
                (base_cost + costs.insert * len(inserted), prefix + inserted + role)
                for inserted in insertions
            ]
            candidates += (
                [(base_cost + costs.merge, prefix)] if prefix.endswith(role) else []
            )
        prefix_costs = {
            roles: cost
            for cost, roles in sorted(candidates, reverse=True)
            if re.fullmatch("s?(ua)*u?", roles)
        }
    completions = [
        (roles, suffix)
        for roles in prefix_costs
        for suffix in insertions
        if re.fullmatch("s?(ua)+", roles + suffix)
    ]
    return min(
        prefix_costs[roles] + costs.insert * len(suffix)
        for roles, suffix in completions
    )


def assert_repaired(
    spark, conversations: list[str], costs: RepairCosts, turns_per_part: int
) -> None:
    rows = [
        (conv_id, n, ROLES[role], f"t{n}")
        for conv_id, conv in enumerate(conversations)
        for n, role in enumerate(conv)
    ]
    result = (
        format_chats(
            table(spark, rows, TURNS_SCHEMA), costs, MINIMAL_TEMPLATE, turns_per_part
        )
        .orderBy("conv_id", "part")
        .collect()
    )
    grouped = [list(parts) for _, parts in groupby(result, key=lambda row: row.conv_id)]
    for conv, parts in zip(conversations, grouped, strict=True):
        text, roles = "".join(part.text for part in parts), [
            role for part in parts for role in part.roles
        ]
        assert sum(part.cost for part in parts) == brute_force_min_cost(conv, costs)
        assert re.fullmatch("".join(rf"<{role}>[t\d+]*\|" for role in roles), text)
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role in roles))
        assert re.findall(r"t(\d+)", text) == [str(n) for n in range(len(conv))]
        assistant_texts = [
            part.text[start:stop]
            for part in parts
            for start, stop in part.assistant_spans
        ]
        assert assistant_texts == re.findall(
            r"t\d+", "".join(re.findall(r"<assistant>[^|]*", text))
        )
        assert max(part.n_turns for part in parts) <= turns_per_part


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, insert=2, relabel=1)]
)
def test_repairs_all_short_conversations_at_minimum_cost(spark, costs):
    assert_repaired(
        spark,
        ["".join(roles) for n in range(1, 5) for roles in product(ROLES, repeat=n)],
        costs,
        256,
    )


def test_splitting_long_conversations_preserves_minimum_cost(spark):
    rng = random.Random(0)
    conversations = [
        "".join(rng.choices("suuaa?", k=length)) for length in (2, 3, 4, 9, 10, 27, 40)
    ]
    assert_repaired(spark, conversations, RepairCosts(merge=5, insert=4, relabel=1), 3)


def test_renders_edge_case_rows(spark):
    long_text = "ž" * 500_000
    rows = [
        (1, 7, " Assistant ", "b"),
        (1, None, "user", "c"),
        *[(1, 2, None, "a")] * 300,
    ]
    rows += [
        (None, 0, "user", "y"),
        (None, 0, "user", "x"),
        (None, 1, "assistant", None),
        (2, 0, "assistant", long_text),
    ]
    result = format_chats(
        add_conflicting_columns(table(spark, rows, TURNS_SCHEMA)),
        template=MINIMAL_TEMPLATE,
    )
    assert_same_rows(
        result.select(
            "conv_id", "part", "text", "n_merged", "n_relabelled", "n_inserted"
        ),
        [
            (1, 0, "<user>a|<assistant>b|<user>c|<assistant>|", 0, 1, 1),
            (None, 0, "<user>x+y|<assistant>|", 1, 0, 0),
            (2, 0, f"<user>|<assistant>{long_text}|", 0, 0, 1),
        ],
    )


def test_default_template_renders_chatml(spark):
    (row,) = format_chats(
        table(spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")], TURNS_SCHEMA)
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
