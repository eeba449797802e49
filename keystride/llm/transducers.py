"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights multiply along a path, and the highest-weight path is selected (the Viterbi semiring).
"""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Weight(NamedTuple):
    """A factor from 0 to 1, with the names of the rules that contributed to it."""

    value: float = 1.0
    rules: tuple[str, ...] = ()

    def times(self, other: "Weight") -> "Weight":
        return Weight(self.value * other.value, self.rules + other.rules)


ONE = Weight()


class Arc(NamedTuple):
    output: str
    state: Hashable
    weight: Weight = ONE


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer with consecutively numbered states. State 0 is the start state.

    Attributes:
        arcs: the outgoing arcs of each state, keyed by input symbol.
        finals: the accepting states and their final weights.
    """

    arcs: Sequence[Mapping[str, Sequence[Arc]]]
    finals: Mapping[int, Weight]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], Weight | None] = lambda state: ONE,
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def renumber(arc: Arc) -> Arc:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
            return arc._replace(state=state_ids[arc.state])

        while len(arcs) < len(states):
            arcs.append(
                {
                    symbol: [
                        renumber(arc) for arc in transition(states[len(arcs)], symbol)
                    ]
                    for symbol in alphabet
                }
            )
        return cls(
            arcs,
            {
                state_ids[state]: weight
                for state in states
                if (weight := final_weight(state)) is not None
            },
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for first in self.arcs[state[0]][symbol]:
                for second in other.arcs[state[1]].get(first.output, ()):
                    yield Arc(
                        second.output,
                        (first.state, second.state),
                        first.weight.times(second.weight),
                    )

        def final_weight(state: tuple[int, int]) -> Weight | None:
            first = self.finals.get(state[0])
            second = other.finals.get(state[1])
            return first and second and first.times(second)

        return Transducer.from_rule(self.arcs[0], (0, 0), transition, final_weight)

    def best_path(
        self, lattice: Iterable[Sequence[tuple[str, float]]]
    ) -> Weight | None:
        """Return the weight of the best accepting path, if any, given weighted candidate symbols for each position."""
        paths = {0: ONE}
        for candidates in lattice:
            next_paths = {}
            for state, (path_weight, rules) in paths.items():
                for symbol, symbol_weight in candidates:
                    for _, next_state, arc_weight in self.arcs[state][symbol]:
                        path = (
                            path_weight * symbol_weight * arc_weight.value,
                            rules + arc_weight.rules,
                        )
                        if (
                            next_state not in next_paths
                            or path > next_paths[next_state]
                        ):
                            next_paths[next_state] = path
            paths = next_paths
        accepted = [
            Weight(*path).times(self.finals[state])
            for state, path in paths.items()
            if state in self.finals
        ]
        return max(accepted, default=None)
