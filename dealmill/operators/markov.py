"""Markov chain probabilities estimated from observed transition counts."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from dealmill.functions.columns import named
from dealmill.operators.joins import lookup_join, splittable_join
from dealmill.sources.literals import literal_table
from dealmill.sources.scratch import pin

MAX_TRANSITIONS_IN_MEMORY = 2000

_CONVERGENCE_TOLERANCE = 1e-13


def compute_pass_through_probabilities(
    transitions: DataFrame,
    start: str,
    goal: str,
    max_moves_in_memory: int = MAX_TRANSITIONS_IN_MEMORY,
) -> DataFrame:
    """Compute the probability (``chance``) that a walk from ``start`` visits each ``state`` and reaches ``goal``.

    ``transitions`` is a materialized table of ``source``, ``target`` and a positive ``count``, derived
    from walks that all terminated. States with zero probability may be omitted.
    """
    if transitions.count() > max_moves_in_memory:
        visits = _expected_visits(transitions)
        source, target = col("source"), col("target")
        visits_from_start = visits.filter(source == start).select(
            *named(state=target, arrivals="weight")
        )
        self_visits = visits.filter(source == target).select(
            *named(state=source, returns="weight")
        )
        goal_probabilities = visits.filter(target == goal).select(
            *named(state=source, onward="weight")
        )
        probability = col("arrivals") / col("returns") * col("onward")
        joined = (
            visits_from_start.join(self_visits, "state")
            .join(goal_probabilities, "state")
            .filter(col("state") != goal)
        )
        return joined.select("state", probability.alias("chance"))
    counts = {
        (source, target): count
        for source, target, count in transitions.select(
            "source", "target", "count"
        ).collect()
    }
    chain = AbsorbingChain(counts, goal)
    rows = [
        (state, chain.chance_through(start, state))
        for state in {source for source, _ in counts}
    ]
    return literal_table(transitions.sparkSession, "state string, chance double", rows)


class AbsorbingChain:
    """An absorbing Markov chain solved in memory. Walks end at ``goal`` or a state with no outgoing transitions.

    Args:
        transitions: Observed transition counts, keyed by (source, target).
    """

    def __init__(
        self, transitions: Mapping[tuple[Hashable, Hashable], int], goal: Hashable
    ) -> None:
        transitions = {pair: count for pair, count in transitions.items() if count}
        # Exclude states that can't reach the goal, which also keeps the matrix below invertible.
        self._places = {
            state: index
            for index, state in enumerate(_find_states_reaching_goal(goal, transitions))
        }
        totals = Counter()
        for (source, _), count in transitions.items():
            totals[source] += count
        num_states = len(self._places)
        transition_matrix = np.zeros((num_states, num_states))
        to_goal = np.zeros(num_states)
        for (source, target), count in transitions.items():
            if target == goal:
                to_goal[self._places[source]] = count / totals[source]
            elif target in self._places:
                transition_matrix[self._places[source], self._places[target]] = (
                    count / totals[source]
                )
        self._visits = np.linalg.inv(np.eye(num_states) - transition_matrix)
        self._chances = self._visits @ to_goal

    def chance(self, state: Hashable) -> float:
        """Return the probability of eventually reaching the goal from ``state``."""
        return (
            min(1.0, float(self._chances[self._places[state]]))
            if state in self._places
            else 0.0
        )

    def chance_through(self, start: Hashable, state: Hashable) -> float:
        """Return the probability that a walk from ``start`` visits ``state`` and reaches the goal."""
        if start not in self._places or state not in self._places:
            return 0.0
        start_index = self._places[start]
        state_index = self._places[state]
        return float(
            self._visits[start_index, state_index]
            / self._visits[state_index, state_index]
        ) * self.chance(state)


def _find_states_reaching_goal(
    goal: Hashable, transitions: Iterable[tuple[Hashable, Hashable]]
) -> list[Hashable]:
    predecessors = defaultdict(list)
    for source, target in transitions:
        predecessors[target].append(source)
    visited, frontier = {}, [goal]
    while frontier:
        unvisited = [
            state for state in predecessors[frontier.pop()] if state not in visited
        ]
        visited.update(dict.fromkeys(unvisited))
        frontier += unvisited
    return list(visited)


def _expected_visits(transitions: DataFrame) -> DataFrame:
    """Compute expected visits to ``target`` starting from ``source``. Each iteration doubles the walk length covered."""
    outgoing_totals = transitions.groupBy("source").agg(F.sum("count").alias("total"))
    matrix_power = pin(
        lookup_join(transitions, outgoing_totals, "source").select(
            "source", "target", expr("count / total AS weight")
        )
    )
    visits = outgoing_totals.select("source", *named(target="source", weight=lit(1.0)))
    while not matrix_power.filter(col("weight") > _CONVERGENCE_TOLERANCE).isEmpty():
        visits = pin(
            _sum_transition_weights(
                visits.unionByName(_multiply_transitions(visits, matrix_power))
            )
        )
        matrix_power = pin(
            _sum_transition_weights(_multiply_transitions(matrix_power, matrix_power))
        )
    return visits


def _multiply_transitions(left: DataFrame, right: DataFrame) -> DataFrame:
    renamed_right = right.select(*named(target="source", end="target", factor="weight"))
    return splittable_join(left, renamed_right, ["target"]).selectExpr(
        "source", "end AS target", "weight * factor AS weight"
    )


def _sum_transition_weights(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
