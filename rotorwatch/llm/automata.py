"""Probabilistic automata learned by merging the states of a prefix tree (ALERGIA).

Based on Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging
method" (1994). Two states are merged if a Hoeffding test finds no significant difference between
them or between their successors.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """Next state and log10 probability per state and symbol. The last symbol is end-of-string."""

    successors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute the log10 probability of each range of `symbols`, vectorized across ranges."""
        result = np.empty(len(starts))
        active = np.arange(len(starts))
        states = np.zeros_like(starts)
        scores = np.zeros(len(starts))
        while len(active):
            finished = starts == ends
            if finished.any():
                result[active[finished]] = (
                    scores[finished] + self.log_probabilities[states[finished], -1]
                )
                remaining = np.flatnonzero(~finished)
                active = active[remaining]
                states = states[remaining]
                scores = scores[remaining]
                starts, ends = starts[remaining], ends[remaining]
            transitions = states * self.successors.shape[1] + symbols[starts]
            scores += self.log_probabilities.take(transitions)
            states = self.successors.take(transitions)
            starts = starts + 1
        return result


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict = field(default_factory=dict)


def infer_automaton(
    examples: Mapping[bytes, int], alphabet_size: int, significance: float = 0.05
) -> Automaton:
    """Learn an automaton from strings and their counts. Symbols must be below `alphabet_size`.

    A lower `significance` merges more states. Smoothing gives every string a non-zero probability.
    """
    root = _State()
    for example, weight in sorted(examples.items()):
        state = root
        for symbol in example:
            state.counts[symbol] += weight
            state = state.children.get(symbol) or state.children.setdefault(
                symbol, _State()
            )
        state.counts[alphabet_size] += weight

    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    while frontier := [
        (parent, symbol, child)
        for parent in state_ids
        for symbol, child in parent.children.items()
        if child not in state_ids
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].counts.total())
        merge_target = next(
            (
                other
                for other in state_ids
                if _are_compatible(other, state, bound_factor)
            ),
            None,
        )
        if merge_target is None:
            state_ids[state] = len(state_ids)
        else:
            parent.children[symbol] = merge_target
            _merge_states(merge_target, state)
    return _build_smoothed_automaton(state_ids, alphabet_size)


def _are_compatible(merge_target: _State, subtree: _State, bound_factor: float) -> bool:
    pairs = [(merge_target, subtree)]
    while pairs:
        left, right = pairs.pop()
        left_total = left.counts.total()
        right_total = right.counts.total()
        bound = bound_factor * (left_total**-0.5 + right_total**-0.5)
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(
                    left.counts[symbol] / left_total
                    - right.counts[symbol] / right_total
                )
                > bound
            ):
                return False
        shared_symbols = left.children.keys() & right.children.keys()
        pairs += [
            (left.children[symbol], right.children[symbol]) for symbol in shared_symbols
        ]
    return True


def _merge_states(merge_target: _State, subtree: _State) -> None:
    pairs = [(merge_target, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))


def _build_smoothed_automaton(
    state_ids: dict[_State, int], alphabet_size: int
) -> Automaton:
    """Build a smoothed automaton that routes unseen transitions to a unigram backoff state."""
    shape = (len(state_ids) + 1, alphabet_size + 1)
    counts = np.zeros(shape)
    successors = np.full(shape, len(state_ids))
    for state, state_id in state_ids.items():
        for symbol, count in state.counts.items():
            counts[state_id, symbol] = count
        for symbol, child in state.children.items():
            successors[state_id, symbol] = state_ids[child]
    unigram_counts = counts.sum(axis=0) + 1
    counts += unigram_counts / unigram_counts.sum()
    return Automaton(successors, np.log10(counts / counts.sum(axis=1, keepdims=True)))
