"""State machine of valid role transitions, and minimum-cost repair of a conversation's turns.

A state is the role of the last message. Each turn is a matrix of state transition costs. A sequence
of turns is the min-plus product of their matrices, which is itself a cost matrix. Chunks of a long
conversation can therefore be solved independently and combined exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

STATES = ("start", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(len(STATES))

# The roles that may follow each state. The first is inserted as filler when a role can't follow directly.
VALID_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}


def get_filler_roles(state: int, role: int) -> list[int] | None:
    """Return the roles of the fewest empty messages needed for ``role`` to follow ``state``, or None if unreachable."""
    filler_roles: list[int] = []
    while role not in VALID_TRANSITIONS[state]:
        state = VALID_TRANSITIONS[state][0]
        if state in filler_roles:
            return None
        filler_roles.append(state)
    return filler_roles


def get_closing_roles(state: int) -> list[int]:
    """Return the roles of the empty messages needed to end a conversation with the required assistant turn."""
    return (
        [] if state == ASSISTANT else [*get_filler_roles(state, ASSISTANT), ASSISTANT]
    )


class RepairCosts(NamedTuple):
    """Costs of merging a turn into the previous message, inserting an empty message, and relabelling a turn."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0

    def merges(self, state: int, role: int) -> bool:
        """Return whether a turn assigned ``role`` should be merged into the previous message."""
        filler_roles = get_filler_roles(state, role)
        return state == role and (
            filler_roles is None or self.merge <= self.insert * len(filler_roles)
        )

    def turn_matrices(self) -> np.ndarray:
        """Return transition costs indexed by the turn's original role (``START`` if unknown), state and assigned role."""
        transition_costs = np.full((len(STATES), len(STATES)), np.inf)
        for state, role in np.ndindex(transition_costs.shape):
            if role != START and self.merges(state, role):
                transition_costs[state, role] = self.merge
            elif (filler_roles := get_filler_roles(state, role)) is not None:
                transition_costs[state, role] = self.insert * len(filler_roles)
        return transition_costs + self.relabel * (1 - np.eye(len(STATES)))[:, None, :]

    def closing(self) -> np.ndarray:
        """Return the cost of ending the conversation in each state."""
        return np.array(
            [
                self.insert * len(get_closing_roles(state))
                for state in range(len(STATES))
            ]
        )


def min_plus_product(matrices: Iterable[np.ndarray]) -> np.ndarray:
    """Return the minimum cost between each pair of states across the given sequence of cost matrices."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def find_min_cost_path(
    matrices: Sequence[np.ndarray], initial_state: int, terminal_costs: np.ndarray
) -> list[int]:
    """Return the Viterbi path: ``initial_state``, then the state after each step. Ties go to the lowest state index."""
    path_costs = np.where(np.arange(len(STATES)) == initial_state, 0.0, np.inf)
    backpointers = []
    for matrix in matrices:
        candidate_costs = path_costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        path_costs = candidate_costs.min(axis=0)
    states = [int((path_costs + terminal_costs).argmin())]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]
