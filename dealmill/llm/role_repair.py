"""Find the minimum-cost edits that make a role sequence valid, using dynamic programming over a state machine.

The state is the role of the previous turn. Each turn is represented by a matrix of the costs of the
state transitions that consume it. The repair is the minimum-cost path through these matrices.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

START_STATE = "start"
STATES = (START_STATE, "system", "user", "assistant")
FINAL_STATE = "assistant"
ALLOWED_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous one, relabelling its role, and inserting an empty turn."""

    merge: int = 2
    relabel: int = 3
    insert: int = 4


@dataclass(frozen=True, order=True)
class Edit:
    """The edit applied to one turn.

    ``role`` is the resulting role, ``merges`` is whether the turn is merged into the previous one,
    and ``inserted`` is the role of the empty turn inserted before it, if any.
    """

    cost: int
    role: str
    merges: bool = False
    inserted: str = ""


def repair(roles: Sequence[str | None], costs: RepairCosts) -> list[Edit]:
    """Return the minimum-cost edits, one per turn. Unknown roles are passed as None.

    If the last edit results in a user turn, the search has accounted for the cost of an empty reply.
    """
    final_costs = _build_cost_matrix(
        {(FINAL_STATE, FINAL_STATE): 0, ("user", FINAL_STATE): costs.insert}
    )
    path = _find_min_cost_path(
        [*(_turn_cost_matrix(role, costs) for role in roles), final_costs]
    )
    return [
        _best_edits(role, costs)[STATES[src], STATES[dst]]
        for role, (src, dst) in zip(roles, pairwise(path))
    ]


def _find_min_cost_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state indices before, between and after the matrices on the minimum-cost path.

    Ties are broken by lowest state index, backtracking from the end.
    """
    path_costs = np.where(np.array(STATES) == START_STATE, 0, np.inf)
    backpointers = []
    for matrix in matrices:
        candidate_costs = path_costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        path_costs = candidate_costs.min(axis=0)
    path = [STATES.index(FINAL_STATE)]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


@cache
def _turn_cost_matrix(given: str | None, costs: RepairCosts) -> np.ndarray:
    return _build_cost_matrix(
        {
            transition: edit.cost
            for transition, edit in _best_edits(given, costs).items()
        }
    )


@cache
def _best_edits(given: str | None, costs: RepairCosts) -> dict[tuple[str, str], Edit]:
    return {
        (state, edit.role): edit
        for state in STATES
        for edit in sorted(_candidate_edits(state, given, costs), reverse=True)
    }


def _candidate_edits(
    state: str, given: str | None, costs: RepairCosts
) -> Iterator[Edit]:
    # Never relabel a turn as a system prompt, as that would give user content system-level authority.
    for role in (
        ("user", "assistant", "system") if given == "system" else ("user", "assistant")
    ):
        relabel_cost = 0 if role == given else costs.relabel
        if role == state:
            yield Edit(relabel_cost + costs.merge, role, merges=True)
        if role in ALLOWED_TRANSITIONS[state]:
            yield Edit(relabel_cost, role)
        for inserted_role in ALLOWED_TRANSITIONS[state]:
            if inserted_role != "system" and role in ALLOWED_TRANSITIONS[inserted_role]:
                yield Edit(relabel_cost + costs.insert, role, inserted=inserted_role)


def _build_cost_matrix(transition_costs: dict[tuple[str, str], int]) -> np.ndarray:
    return np.array(
        [[transition_costs.get((src, dst), np.inf) for dst in STATES] for src in STATES]
    )
