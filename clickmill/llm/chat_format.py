"""Chat formatting: repair each conversation's role sequence at minimum cost and render it with a template.

A valid conversation is an optional system message followed by alternating user and assistant messages, ending
with the assistant. No text is dropped. Long conversations are repaired and rendered in parts of bounded size,
whose texts concatenate to the full conversation; the repair is still globally optimal.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.frames import sanitize_text, with_looked_up
from clickmill.llm.role_repair import (
    ASSISTANT,
    START,
    STATES,
    RepairCosts,
    find_min_cost_path,
    get_closing_roles,
    min_plus_product,
    get_filler_roles,
)
from clickmill.operators.prefix_sums import with_prefix_sum
from clickmill.session import materialize

_MATRIX_SHAPE = (len(STATES), len(STATES))
_RENDERED_SCHEMA = (
    "text string, roles array<string>, assistant_spans array<struct<start: int, stop: int>>, "
    "n_merged int, n_relabelled int, n_inserted int"
)


class ChatTemplate(NamedTuple):
    """The message prefix, message suffix and separator for merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation and zero-based ``part``.

    Each row has the rendered ``text``, the ``roles`` of the messages that start in it, ``assistant_spans``
    (the code point range of each assistant turn), ``n_turns``, a count per edit type, and the total edit
    ``cost``. Turns are ordered by number (nulls last), then by role and text. Roles are trimmed and matched
    case-insensitively; null or unknown roles are relabelled. Null text is treated as empty, duplicate rows
    are removed, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    if turns_per_part < 2:
        raise ValueError("A part must hold two turns or more.")
    role = F.zeroifnull(
        F.array_position(F.lit(list(STATES[1:])), F.lower(F.trim("role")))
    ).cast("int")
    item = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        sanitize_text("text").alias("text"),
    )
    items = turns.select(F.struct("conv_id").alias("chat"), item.alias("item"))
    long_chats = materialize(
        items.groupBy("chat").count().filter(F.col("count") > turns_per_part)
    )
    with_counts = with_looked_up(items, long_chats, "chat", "count")

    parts = _as_single_part(
        _collect_part_items(
            with_counts.filter(F.isnull("count")).withColumn(
                "part", F.lit(0).cast("long")
            )
        )
    )
    if not long_chats.isEmpty():
        long_chat_items = (
            with_counts.filter(F.isnotnull("count")).select("chat", "item").distinct()
        )
        parts = parts.unionByName(
            _split_into_parts(long_chat_items, costs, turns_per_part)
        )

    render_udf = F.udf(
        partial(_render_part, costs, costs.turn_matrices(), template),
        _RENDERED_SCHEMA,
        useArrow=True,
    )
    rendered = parts.withColumn(
        "rendered", render_udf("items.role", "items.text", "entry", "exit")
    )
    cost = (
        F.col("n_merged") * costs.merge
        + F.col("n_relabelled") * costs.relabel
        + F.col("n_inserted") * costs.insert
    )
    rendered = rendered.select(
        "chat.conv_id", "part", F.size("items").alias("n_turns"), "rendered.*"
    )
    return rendered.withColumn("cost", cost.cast("double"))


def _collect_part_items(items: DataFrame) -> DataFrame:
    """Collect each part's distinct items into a sorted ``items`` array."""
    return items.groupBy("chat", "part").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )


def _as_single_part(parts: DataFrame) -> DataFrame:
    """Add the boundary states of an unsplit conversation. A null ``exit`` ends it in the minimum-cost state."""
    return parts.withColumns({"entry": F.lit(START), "exit": F.lit(None).cast("int")})


def _split_into_parts(
    items: DataFrame, costs: RepairCosts, turns_per_part: int
) -> DataFrame:
    """Split conversations into parts, each with its entry and exit states on the minimum-cost path."""
    numbered = with_prefix_sum(items, F.lit(1), ["item"], F.col("chat"))
    parts = materialize(
        _collect_part_items(
            numbered.withColumn("part", _int_div("before", turns_per_part))
        )
    )
    by_role = costs.turn_matrices()
    matrix_udf = F.udf(
        lambda roles: min_plus_product(by_role[roles]).ravel().tolist(),
        "array<double>",
        useArrow=True,
    )
    boundaries = _solve_boundary_states(
        parts.select("chat", "part", matrix_udf("items.role").alias("matrix")),
        costs,
        turns_per_part,
    )
    return parts.join(boundaries, ["chat", "part"])


def _solve_boundary_states(
    part_matrices: DataFrame, costs: RepairCosts, fan_in: int
) -> DataFrame:
    """Compute each part's ``entry`` and ``exit`` states by recursively combining groups of ``fan_in`` parts."""
    item = F.struct("part", "matrix").alias("item")
    groups = materialize(
        _collect_part_items(
            part_matrices.select("chat", _int_div("part", fan_in).alias("part"), item)
        )
    )
    if groups.filter("part > 0").isEmpty():
        solved = _as_single_part(groups)
    else:
        matrix_udf = F.udf(
            lambda flat_matrices: min_plus_product(_to_matrices(flat_matrices))
            .ravel()
            .tolist(),
            "array<double>",
            useArrow=True,
        )
        group_states = _solve_boundary_states(
            groups.select("chat", "part", matrix_udf("items.matrix").alias("matrix")),
            costs,
            fan_in,
        )
        solved = groups.join(group_states, ["chat", "part"])

    def find_states(
        flat_matrices: list[list[float]], entry: int, exit_state: int | None
    ) -> list[int | None]:
        return [
            *find_min_cost_path(
                _to_matrices(flat_matrices), entry, _terminal_costs(costs, exit_state)
            )[:-1],
            exit_state,
        ]

    with_states = solved.withColumn(
        "states",
        F.udf(find_states, "array<int>", useArrow=True)(
            "items.matrix", "entry", "exit"
        ),
    )
    exploded = with_states.select(
        "chat", "states", F.posexplode("items.part").alias("place", "part")
    )
    entry, exit_state = (F.get("states", F.col("place") + offset) for offset in (0, 1))
    return exploded.select(
        "chat", "part", entry.alias("entry"), exit_state.alias("exit")
    )


def _int_div(column: str, divisor: int) -> Column:
    return F.call_function("div", F.col(column), F.lit(divisor))


def _to_matrices(flat_matrices: list[list[float]]) -> np.ndarray:
    return np.reshape(flat_matrices, (-1, *_MATRIX_SHAPE))


def _terminal_costs(costs: RepairCosts, exit_state: int | None) -> np.ndarray:
    return (
        costs.closing()
        if exit_state is None
        else np.where(np.arange(len(STATES)) == exit_state, 0.0, np.inf)
    )


def _render_part(
    costs: RepairCosts,
    by_role: np.ndarray,
    template: ChatTemplate,
    given: list[int],
    texts: list[str],
    entry: int,
    exit_state: int | None,
) -> tuple:
    """Repair and render one part as a row. Its last message is left open unless the conversation ends here."""
    states = find_min_cost_path(
        by_role[given], entry, _terminal_costs(costs, exit_state)
    )
    rendered, roles, spans, n_merged = "", [], [], 0

    def open_messages(state: int, next_roles: list[int]) -> str:
        roles.extend(STATES[role] for role in next_roles)
        headers = template.closing.join(
            template.opening.format(role=STATES[role]) for role in next_roles
        )
        return (
            headers if state == START or not next_roles else template.closing + headers
        )

    for state, role, text in zip(states, states[1:], texts):
        n_merged += costs.merges(state, role)
        rendered += (
            template.joint
            if costs.merges(state, role)
            else open_messages(state, [*get_filler_roles(state, role), role])
        )
        if role == ASSISTANT:
            spans.append((len(rendered), len(rendered) + len(text)))
        rendered += text
    if exit_state is None:
        rendered += (
            open_messages(states[-1], get_closing_roles(states[-1])) + template.closing
        )
    n_relabelled = sum(
        original_role != role for original_role, role in zip(given, states[1:])
    )
    return (
        rendered,
        roles,
        spans,
        n_merged,
        n_relabelled,
        len(roles) + n_merged - len(texts),
    )
