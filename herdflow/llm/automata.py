"""Probabilistic automata learned from examples by ALERGIA (Carrasco and Oncina, 1994).

The algorithm builds a prefix tree from the examples, then merges states whose suffix distributions
a Hoeffding test cannot distinguish. A fixed prefix remains a chain of states, while a random body
collapses into a loop over its alphabet. Strings are non-zero ASCII bytes; 0 marks end of string.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

END_SYMBOL = 0
ALPHABET_SIZE = 128
SIGNIFICANCE_LEVEL = 0.01


@dataclass(frozen=True)
class Automaton:
    """Transition and log2 probability tables indexed by state and symbol. The start state is 0."""

    next_states: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def learn(cls, examples: Iterable[bytes]) -> "Automaton":
        states = _merge_states(_build_prefix_tree(examples))
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        next_states = np.zeros((len(states), ALPHABET_SIZE), np.int32)
        log_probabilities = np.full((len(states), ALPHABET_SIZE), -np.inf)
        for state_id, state in enumerate(states):
            for symbol, count in state.counts.items():
                log_probabilities[state_id, symbol] = math.log2(
                    count / state.counts.total()
                )
            for symbol, target in state.targets.items():
                next_states[state_id, symbol] = state_ids[target]
        return cls(next_states, log_probabilities)

    @classmethod
    def from_pair_counts(cls, counts: np.ndarray) -> "Automaton":
        """Build a bigram automaton (the state is the previous symbol) with add-one smoothing."""
        smoothed = counts.reshape(ALPHABET_SIZE, ALPHABET_SIZE) + 1
        next_states = np.tile(
            np.arange(ALPHABET_SIZE, dtype=np.int32), (ALPHABET_SIZE, 1)
        )
        return cls(next_states, np.log2(smoothed / smoothed.sum(axis=1, keepdims=True)))

    def log_likelihoods(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log2 probability of each non-empty span of ``data`` (-inf for probability 0)."""
        symbols = np.frombuffer(data, np.uint8)
        totals = np.zeros(len(starts))
        active_spans = np.arange(len(starts))
        states = np.zeros(len(starts), np.int32)
        positions = starts
        while len(active_spans):
            at_end = positions == ends[active_spans]
            current_symbols = np.where(
                at_end, END_SYMBOL, symbols.take(positions, mode="clip")
            )
            step_log_probs = self.log_probabilities[states, current_symbols]
            totals[active_spans] += step_log_probs
            is_active = ~at_end & np.isfinite(step_log_probs)
            active_spans = active_spans[is_active]
            positions = positions[is_active] + 1
            states = self.next_states[states[is_active], current_symbols[is_active]]
        return totals


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    targets: dict[int, "_State"] = field(default_factory=dict)


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.targets:
                state.targets[symbol] = _State()
            state = state.targets[symbol]
        state.counts[END_SYMBOL] += 1
    return root


def _merge_states(root: _State) -> list[_State]:
    """Merge compatible states, most frequent first, and return the remaining states."""
    retained = [root]
    while frontier := [
        (state, symbol)
        for state in retained
        for symbol, target in state.targets.items()
        if target not in retained
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.targets[symbol]
        # A low-frequency state is compatible with any other. Search in reverse, since the most
        # recently retained state is likely the body this state continues, not part of the prefix.
        merge_target = next(
            (other for other in reversed(retained) if _are_compatible(other, state)),
            None,
        )
        if merge_target:
            parent.targets[symbol] = merge_target
            _fold_subtree(merge_target, state)
        else:
            retained.append(state)
    return retained


def _are_compatible(merge_target: _State, subtree: _State) -> bool:
    stack = [(merge_target, subtree)]
    while stack:
        a, b = stack.pop()
        a_total, b_total = a.counts.total(), b.counts.total()
        bound = math.sqrt(math.log(2 / SIGNIFICANCE_LEVEL) / 2) * (
            a_total**-0.5 + b_total**-0.5
        )
        probs = (
            (a.counts[s] / a_total, b.counts[s] / b_total)
            for s in {*a.counts, *b.counts}
        )
        if any(abs(a_prob - b_prob) > bound for a_prob, b_prob in probs):
            return False
        stack += [
            (a.targets[s], target) for s, target in b.targets.items() if s in a.targets
        ]
    return True


def _fold_subtree(merge_target: _State, subtree: _State) -> None:
    stack = [(merge_target, subtree)]
    while stack:
        dest, source = stack.pop()
        dest.counts.update(source.counts)
        for symbol, target in source.targets.items():
            if dest.targets.setdefault(symbol, target) is not target:
                stack.append((dest.targets[symbol], target))
