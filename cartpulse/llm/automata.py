"""Probabilistic automaton learning from examples using ALERGIA (Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

END = "$"

# Additive smoothing pseudocount, applied to every symbol in every state.
_PRIOR_COUNT = 0.05


class _State:
    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.successors: dict[str, _State] = {}


class Automaton(NamedTuple):
    """Per-state transition tables of symbol to (log probability, next state). Starts in state 0."""

    states: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, symbols: str) -> float:
        """Return the log probability that the automaton emits exactly this sequence."""
        total, state = 0.0, 0
        for symbol in symbols + END:
            log_prob, state = self.states[state][symbol]
            total += log_prob
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.successors.get(symbol) or state.successors.setdefault(
                symbol, _State()
            )
        state.counts[END] += 1
    return root


def _are_compatible(target: _State, subtree: _State, significance: float) -> bool:
    """Check that two states and their successors have frequencies within the Hoeffding bound."""
    stack = [(target, subtree)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = math.sqrt(math.log(2 / significance) / 2) * (n**-0.5 + m**-0.5)
        for symbol in left.counts.keys() | right.counts.keys():
            if abs(left.counts[symbol] / n - right.counts[symbol] / m) > bound:
                return False
        for symbol in left.successors.keys() & right.successors.keys():
            stack.append((left.successors[symbol], right.successors[symbol]))
    return True


def _merge_states(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        destination, source = stack.pop()
        destination.counts.update(source.counts)
        for symbol, successor in source.successors.items():
            if destination.successors.setdefault(symbol, successor) is not successor:
                stack.append((destination.successors[symbol], successor))


def learn_automaton(
    examples: Iterable[str], alphabet: str, significance: float = 0.05
) -> Automaton:
    """Merge statistically compatible states of the examples' prefix tree, most frequent first.

    A symbol never observed in a state gets a small smoothed probability and follows that state's
    most frequent transition. With no examples, the symbol distribution is uniform.
    """
    state_ids = {_build_prefix_tree(examples): 0}
    while frontier := [
        (state, symbol, successor)
        for state in state_ids
        for symbol, successor in state.successors.items()
        if successor not in state_ids
    ]:
        parent, symbol, subtree = max(frontier, key=lambda edge: edge[2].counts.total())
        target = next(
            (
                state
                for state in state_ids
                if _are_compatible(state, subtree, significance)
            ),
            None,
        )
        if target:
            parent.successors[symbol] = target
            _merge_states(target, subtree)
        else:
            state_ids[subtree] = len(state_ids)

    def get_transition(state: _State, symbol: str) -> tuple[float, int]:
        total = state.counts.total() + _PRIOR_COUNT * len(alphabet + END)
        probability = (state.counts[symbol] + _PRIOR_COUNT) / total
        fallback = state.successors.get(
            max(state.successors, key=state.counts.get, default=""), state
        )
        return math.log(probability), state_ids[state.successors.get(symbol, fallback)]

    return Automaton(
        [
            {symbol: get_transition(state, symbol) for symbol in alphabet + END}
            for state in state_ids
        ]
    )
