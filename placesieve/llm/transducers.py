"""Weighted finite-state transducers that emit one output symbol per input symbol. Weights multiply along a path."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple


class Arc(NamedTuple):
    """A weighted transition to ``state`` that emits ``output``."""

    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer whose outgoing transitions are given by ``arcs(state, symbol)``.

    It may be nondeterministic. Only paths that consume the whole input and end in a final state are accepted.
    """

    start: Hashable
    arcs: Callable[[Hashable, Hashable], Iterable[Arc]]
    is_final: Callable[[Hashable], bool] = lambda state: True
    _expanded: dict = field(default_factory=dict, repr=False, compare=False)

    def best_path(self, symbols: Iterable[Hashable]) -> list[Arc]:
        """Return the arcs of the highest-weight accepting path for ``symbols``, using the Viterbi algorithm."""
        paths = {self.start: (1.0, None)}
        for symbol in symbols:
            next_paths = {}
            max_weight = max(weight for weight, _ in paths.values())
            for state, (weight, path) in paths.items():
                if (state, symbol) not in self._expanded:
                    self._expanded[state, symbol] = list(self.arcs(state, symbol))
                for arc in self._expanded[state, symbol]:
                    scaled_weight = weight / max_weight * arc.weight
                    if (
                        arc.state not in next_paths
                        or scaled_weight > next_paths[arc.state][0]
                    ):
                        next_paths[arc.state] = scaled_weight, (path, arc)
            paths = next_paths
        _, path = max(
            (entry for state, entry in paths.items() if self.is_final(state)),
            key=lambda entry: entry[0],
        )
        arcs = []
        while path:
            path, arc = path
            arcs.append(arc)
        return arcs[::-1]


def _compose_pair(first: Transducer, second: Transducer) -> Transducer:
    def composed_arcs(state: tuple, symbol: Hashable) -> Iterable[Arc]:
        for arc1 in first.arcs(state[0], symbol):
            for arc2 in second.arcs(state[1], arc1.output):
                yield Arc(
                    (arc1.state, arc2.state), arc2.output, arc1.weight * arc2.weight
                )

    return Transducer(
        (first.start, second.start),
        composed_arcs,
        lambda state: first.is_final(state[0]) and second.is_final(state[1]),
    )


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that each consumes the output of the previous one. States are expanded lazily."""
    return reduce(_compose_pair, transducers)
